"""Compress vectors to a few bytes each using product quantisation, with codebooks trained by dual-tree k-means.

Vectors are quantised to integers and split into subvectors (parts), with one codebook per part. Each block of
vectors gets one kd-tree per part, built once and stored with its bounding boxes and sums. In each Lloyd iteration,
a task traverses those trees against the codebook trees and emits one sum and count per centroid. Every vector
therefore contributes to every iteration without being shuffled, and only the codebooks reach the driver. Integer
arithmetic makes the result independent of partitioning.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from formsieve.functions.hashing import hash_bucket
from formsieve.llm.batches import list_array
from formsieve.llm.dual_tree import Codebook, KdTree
from formsieve.sources.scratch import checkpoint

# Each centroid index must fit in one byte of the code.
MAX_ENTRIES = 256

_BLOCK_ROWS, _LEAF_SIZE = 2**14, 64
_ID_BUCKETS = 4 * MAX_ENTRIES
_TREE_FIELDS = [field.name for field in fields(KdTree)]
_PER_DIMENSION_FIELDS = {"points", "low", "high", "sums"}


@dataclass(frozen=True)
class CompressedVectors:
    """Trained codebooks and the vectors encoded with them.

    ``codebooks`` is indexed by part, entry and dimension, in units of 1 / ``scale``. ``codes`` has one row per
    vector: ``code`` holds a one-byte centroid index per part, and ``error`` is the squared distance to those centroids.
    """

    codebooks: np.ndarray
    codes: DataFrame
    scale: int

    def restored(self, code_col: str = "code") -> Column:
        """Return a column that reconstructs the approximate vector from its code."""
        hex_code, parts = F.hex(code_col), []
        for part, centroids in enumerate(self.codebooks / self.scale):
            lookup = F.from_json(F.lit(str(centroids.tolist())), "array<array<double>>")
            parts.append(
                lookup[
                    F.conv(F.substring(hex_code, 2 * part + 1, 2), 16, 10).cast("int")
                ]
            )
        return F.concat(*parts)


def compress_vectors(
    vectors: DataFrame,
    keep_cols: Sequence[Column | str] = ("vec_id",),
    parts: int = 4,
    entries: int = MAX_ENTRIES,
    rounds: int = 4,
    scale: int = 1024,
) -> CompressedVectors:
    """Train codebooks on the ``embedding`` column and encode each vector, passing ``keep_cols`` through.

    Each component x is quantised to floor(``scale`` * x). Codebooks are initialised from the subvectors of the
    ``entries`` rows with the smallest ``vec_id``. Each iteration assigns subvectors to their nearest centroid
    (lowest index on ties) and updates each non-empty cluster's centroid to the floor of its mean.

    Rows are dropped if their vector is null or has a null or non-finite component. All other rows, including
    duplicates, are used for training and encoded. Null ids sort last, and ties on id are broken by vector. Vectors
    are zero-padded to the maximum length, rounded up to a multiple of ``parts``. With fewer rows than ``entries``,
    each codebook has one entry per row; empty input gives empty codebooks and no codes. Other columns are ignored
    regardless of name. Raises ``ValueError`` if a squared distance could overflow 64 bits.
    """
    if parts < 1 or not 0 < entries <= MAX_ENTRIES:
        raise ValueError(f"parts must be positive and entries from 1 to {MAX_ENTRIES}")
    df = vectors.select(
        F.struct(*keep_cols).alias("kept"),
        "vec_id",
        F.col("embedding").cast("array<double>"),
    )
    df = df.filter(F.forall("embedding", lambda value: F.abs(value) < math.inf))
    max_length, max_abs, min_ids = _collect_vector_stats(df)
    width = max(1, math.ceil(max_length / parts))
    if max_abs * scale + 1 >= math.sqrt(2**63 / (parts * width)) / 2:
        raise ValueError(
            f"a component of {max_abs} is too large for 64-bit distances; lower the scale of {scale}"
        )
    quantize = partial(_quantize_subvectors, parts=parts, width=width, scale=scale)

    # Without an upper bound on the ids, every partition would send its own top rows to the driver.
    seed_candidates = (
        df.filter(F.col("vec_id") <= min_ids[entries - 1])
        if len(min_ids) >= entries
        else df
    )
    seeds = (
        seed_candidates.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .select("embedding")
        .take(entries)
    )
    codebooks = quantize(
        pa.array([seed.embedding for seed in seeds], pa.list_(pa.float64()))
    )
    # A checkpoint is read one block at a time, whereas a Parquet scan would buffer thousands of these large rows.
    blocks = checkpoint(_build_kd_trees(df.select("kept", "embedding"), quantize))
    for _ in range(rounds):
        codebooks = _run_lloyd_iteration(blocks, codebooks)
    return CompressedVectors(codebooks, _encode(blocks, codebooks), scale)


def _collect_vector_stats(df: DataFrame) -> tuple[int, float, list]:
    """Return the maximum vector length, maximum absolute component, and sorted minimum ids of the hash buckets."""
    max_abs = F.greatest(
        F.array_max("embedding"), -F.array_min("embedding"), F.lit(0.0)
    )
    agg_exprs = F.max(F.array_size("embedding")), F.max(max_abs), F.min("vec_id")
    buckets = df.groupBy(hash_bucket(["vec_id"], _ID_BUCKETS)).agg(
        *agg_exprs
    ).collect() or [(0, 0, 0.0, None)]
    _, lengths, magnitudes, ids = zip(*buckets)
    return (
        max(lengths),
        max(magnitudes),
        sorted(vec_id for vec_id in ids if vec_id is not None),
    )


def _quantize_subvectors(
    vectors: pa.ListArray, parts: int, width: int, scale: int
) -> np.ndarray:
    """Quantise vectors into a zero-padded integer array indexed by part, row and dimension."""
    padded = np.zeros((len(vectors), parts * width), np.int64)
    value_mask = np.arange(parts * width) < vectors.value_lengths().to_numpy()[:, None]
    padded[value_mask] = np.floor(vectors.flatten().to_numpy() * scale)
    return np.ascontiguousarray(
        padded.reshape(len(vectors), parts, width).swapaxes(0, 1)
    )


def _build_kd_trees(
    df: DataFrame, quantize: Callable[[pa.ListArray], np.ndarray]
) -> DataFrame:
    """Return one row per block of vectors, with passthrough columns in ``kept`` and a kd-tree per part in ``trees``."""

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(start, _BLOCK_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BLOCK_ROWS)
        )
        for block in blocks:
            trees = [
                KdTree.build(points, _LEAF_SIZE)
                for points in quantize(block["embedding"])
            ]
            columns = [
                pa.array([getattr(tree, name).ravel() for tree in trees])
                for name in _TREE_FIELDS
            ]
            serialized = list_array(
                pa.StructArray.from_arrays(columns, _TREE_FIELDS), [len(trees)]
            )
            yield pa.record_batch(
                {"kept": list_array(block["kept"], [len(block)]), "trees": serialized}
            )

    tree_type = StructType(
        [StructField(name, ArrayType(LongType())) for name in _TREE_FIELDS]
    )
    schema = (
        StructType()
        .add("kept", ArrayType(df.schema["kept"].dataType))
        .add("trees", ArrayType(tree_type))
    )
    return df.mapInArrow(build_blocks, schema)


def _deserialize_trees(serialized: pa.ListScalar, width: int) -> Iterator[KdTree]:
    for tree in serialized.values:
        arrays = ((name, tree[name].values.to_numpy()) for name in _TREE_FIELDS)
        yield KdTree(
            *(
                values.reshape(-1, width) if name in _PER_DIMENSION_FIELDS else values
                for name, values in arrays
            )
        )


def _run_lloyd_iteration(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Return the codebooks after one Lloyd iteration. Only one sum vector and count per centroid is collected."""
    parts, entries, width = codebooks.shape

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for serialized in (
            serialized for batch in batches for serialized in batch["trees"]
        ):
            for part, tree in enumerate(_deserialize_trees(serialized, width)):
                assignment = Codebook(codebooks[part]).assign(tree)
                totals[part] += np.column_stack([assignment.sums, assignment.counts])
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals.ravel()[cells]})

    cells = (
        blocks.select("trees")
        .mapInArrow(aggregate_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros((parts, entries, width + 1), np.int64)
    totals.ravel()[cells[0].to_numpy()] = cells[1].to_numpy()
    sums = totals[..., :width]
    counts = totals[..., width:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passthrough, serialized in (
            block for batch in batches for block in zip(batch["kept"], batch["trees"])
        ):
            codes, errors = np.empty(
                (len(passthrough), len(codebooks)), np.uint8
            ), np.zeros(len(passthrough), np.int64)
            for part, tree in enumerate(
                _deserialize_trees(serialized, codebooks.shape[2])
            ):
                codes[:, part] = Codebook(codebooks[part]).assign(tree).entries
                errors[tree.order] += np.square(
                    tree.points - codebooks[part, codes[tree.order, part]]
                ).sum(axis=1)
            yield pa.record_batch(
                {
                    "kept": passthrough.values,
                    "code": [code.tobytes() for code in codes],
                    "error": errors,
                }
            )

    passthrough_type = blocks.schema["kept"].dataType.elementType
    schema = (
        StructType()
        .add("kept", passthrough_type)
        .add("code", "binary")
        .add("error", "long")
    )
    return blocks.mapInArrow(encode_partition, schema).select("kept.*", "code", "error")
