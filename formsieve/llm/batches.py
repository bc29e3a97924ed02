"""Apply Python functions to text columns in Arrow batches bounded by byte size as well as row count."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from formsieve.session import unless_configured

SLICE_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to about ``SLICE_BYTES`` for jobs run in this context, unless the session sets a limit.

    A worker holds the entire batch in memory regardless of slicing, and a task has one worker per Python operator.
    """
    return unless_configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    )


def slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``column``, not counting each slice's first row."""
    for batch in batches:
        slice_ids = (
            np.cumsum(
                pc.binary_length(batch.column(column)).fill_null(0).to_numpy(),
                dtype=np.int64,
            )
            // max_bytes
        )
        for start, stop in pairwise(
            [*np.unique(slice_ids, return_index=True)[1], batch.num_rows]
        ):
            yield batch.slice(start, stop - start)


def derive_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable],
    ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``input_cols``, the first of which must be a text column, with the columns declared in ``ddl``.

    ``func`` takes one Arrow array per input column and returns one array or list of the same length per new column.
    """
    fields = StructType.fromDDL(ddl).fields
    schema = StructType(
        [field for field in df.schema if field.name not in input_cols] + fields
    )
    names = schema.names
    types = [to_arrow_type(field.dataType) for field in fields]

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, input_cols[0], max_bytes):
            outputs = func(*(batch.column(name) for name in input_cols))
            yield pa.record_batch(
                [
                    *batch.drop_columns(input_cols).columns,
                    *map(pa.array, outputs, types),
                ],
                names,
            )

    return df.mapInArrow(transform_batches, schema)


def to_batch_function(row_func: Callable[..., tuple]) -> Callable[..., Iterable]:
    """Wrap a row-wise function that returns a tuple as a batch function for :func:`derive_columns`."""
    return lambda *columns: zip(
        *map(row_func, *(column.to_pylist() for column in columns))
    )


def list_array(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
