"""Load spreadsheet exports into tables and delete rows from the workbook files.

``exports`` has one row per file with ``file_id``, ``site_id``, ``file_name`` and ``file_bytes``. It is
read either from an archive table, which works best for millions of small files, or from a directory.
Files are decoded in parallel, each by a single task; the format limits a sheet to about a million rows.
Serial dates use the 1899-12-30 epoch, as do all exports except those from old Macintosh programs.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from formsieve.functions.columns import (
    SchemaError,
    col,
    columns_except,
    quote_columns,
    quoted,
)
from formsieve.functions.comparing import name_array
from formsieve.functions.labels import recode
from formsieve.operators.cells import (
    BAD_COLUMNS,
    narrowest_type,
    compatible_type_mask,
    cast_cells,
)
from formsieve.operators.joins import anti_join, left_join
from formsieve.operators.key_filter import KeyFilter
from formsieve.sources import xlsx_reader, xlsx_writer
from formsieve.sources.scratch import new_scratch_dir, stash
from formsieve.sources.tables import store
from formsieve.sources.xlsx_reader import HEADER_ROW, MAX_COLUMNS

FILE_ID = "file_id"
FILE_NAME = "file_name"
FILE_BYTES = "file_bytes"
SHEET_ROW = "sheet_row"

cloudpickle.register_pickle_by_value(xlsx_reader)
cloudpickle.register_pickle_by_value(xlsx_writer)


@dataclass(frozen=True)
class LoadedExports:
    """Decoded exports that expose their sheets, headers and rejected files without being decoded again."""

    decoded: DataFrame
    schemas: Mapping[str, StructType]
    file_columns: Sequence[str]
    archive: DataFrame | None = None

    def columns(self, sheet: str) -> list[str]:
        """Return the expected columns of ``sheet``, excluding file metadata columns."""
        return columns_except(self.schemas[sheet].names, self.file_columns)

    def files(self) -> DataFrame:
        """Return one row per file, with ``problem`` set if it could not be opened."""
        return restore_file_names(
            self.decoded.where("sheet IS NULL").select(*self.file_columns, "problem"),
            self.archive,
        )

    def headers(self) -> DataFrame:
        """Return one row per file and expected sheet present in it, with the sheet's column ``names``."""
        names = F.transform("cells", lambda header: F.substring_index(header, "/", -1))
        return self.decoded.where(col(SHEET_ROW) == HEADER_ROW).select(
            FILE_ID, "sheet", names.alias("names")
        )

    def data_rows(self) -> DataFrame:
        """Return the untyped data rows of all expected sheets."""
        return self.decoded.where(col(SHEET_ROW) > HEADER_ROW)

    def sheet(self, name: str, file_columns: Sequence[str] = ()) -> DataFrame:
        """Return a sheet's typed rows from all files: ``file_id``, ``sheet_row``, schema columns, ``file_columns``."""
        schema = self.schemas[name]
        columns = self.columns(name)
        cell_exprs = (
            f"cells[{index}] AS {quoted(column)}"
            for index, column in enumerate(columns)
        )
        raw_df = (
            self.data_rows()
            .where(col("sheet") == name)
            .selectExpr(*self.file_columns, SHEET_ROW, *cell_exprs)
        )
        typed_df = cast_cells(
            raw_df, {column: schema[column].dataType for column in columns}
        ).drop(BAD_COLUMNS)
        return typed_df.select(
            FILE_ID, SHEET_ROW, *quote_columns(schema.names), *file_columns
        )

    def rejected(self, required_sheet: str | None = None) -> DataFrame:
        """Return the files that could not be opened or are missing ``required_sheet``, with the ``reason``."""
        rejected_df = self.files().where("problem IS NOT NULL")
        if required_sheet:
            rejected_df = anti_join(
                self.files(),
                self.headers().where(col("sheet") == required_sheet),
                [FILE_ID],
            )
        reason = F.coalesce(
            "problem", F.lit(f"there is no sheet named {required_sheet}")
        )
        return rejected_df.select(FILE_ID, FILE_NAME, reason.alias("reason"))


def restore_file_names(df: DataFrame, archive: DataFrame | None) -> DataFrame:
    """Restore the original names of files that were extracted from ``archive``."""
    if archive is None:
        return df
    joined_df = left_join(
        df, archive.select(FILE_ID, col(FILE_NAME).alias("__name")), [FILE_ID]
    )
    return joined_df.withColumn(FILE_NAME, F.coalesce("__name", FILE_NAME)).drop(
        "__name"
    )


def load_exports(
    exports: DataFrame,
    schemas: Mapping[str, StructType],
    archive: DataFrame | None = None,
    path: str | None = None,
) -> LoadedExports:
    """Decode the sheets listed in ``schemas`` in a single pass. A corrupt file never fails the job.

    Columns are matched by name, not position; missing columns are null and unknown columns are ignored.
    Schema columns already in ``exports``, such as ``site_id``, are taken from there. Decoded rows are written
    to ``path``, or to a scratch directory by default. See :func:`restore_file_names` for ``archive``.
    """
    file_columns = columns_except(exports.columns, [FILE_BYTES])
    wanted = {
        name: columns_except(schema.names, file_columns)
        for name, schema in schemas.items()
    }
    return LoadedExports(
        decode_sheets(exports, wanted, path), schemas, file_columns, archive
    )


def load_every_column(
    exports: DataFrame,
    base_schemas: Mapping[str, StructType],
    reserved: Iterable[str],
    archive: DataFrame | None = None,
) -> tuple[LoadedExports, DataFrame]:
    """Load exports like :func:`load_exports`, adding columns missing from ``base_schemas`` as strings.

    Also returns one row per file and column with a header: ``file_id``, ``sheet``, ``column_no``, ``column_name``
    and ``stored_as``. A new column keeps its name unless it collides (case-insensitively) with another column or a
    ``reserved`` name, or is duplicated in the file. It then gets a numeric suffix, as in ``remark_2``.
    """
    spark = exports.sparkSession
    file_columns = columns_except(exports.columns, [FILE_BYTES])
    decoded_df = decode_sheets(exports, dict.fromkeys(base_schemas))
    columns_df = stash(_extract_header_columns(decoded_df))
    distinct_df = columns_df.groupBy("sheet", "column_name", "use").agg(
        F.avg("column_no").alias("position")
    )
    used_names = {
        name.lower() for name in (*reserved, *file_columns, SHEET_ROW, BAD_COLUMNS)
    }
    source_columns = _collect_columns(
        distinct_df.orderBy("position", "column_name", "use")
    )
    schemas, name_mappings = _extend_schemas(
        base_schemas, source_columns, used_names, file_columns
    )
    mapping_df = spark.createDataFrame(
        name_mappings, "sheet string, column_name string, use int, stored_as string"
    )
    # The mapping is small enough to broadcast: one row per output column.
    columns_df = columns_df.join(
        F.broadcast(mapping_df), ["sheet", "column_name", "use"]
    ).drop("use")
    wanted = {
        name: columns_except(schema.names, file_columns)
        for name, schema in schemas.items()
    }
    return (
        LoadedExports(
            _align_cells(decoded_df, columns_df, wanted), schemas, file_columns, archive
        ),
        columns_df,
    )


def _align_cells(
    decoded_df: DataFrame, columns_df: DataFrame, wanted: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Reorder each data row's cells from the file's column order to the sheet's ``wanted`` column order."""
    names = recode(
        "sheet", {sheet: name_array(columns) for sheet, columns in wanted.items()}
    )
    column_numbers = F.map_from_entries(
        F.collect_list(F.struct("stored_as", "column_no"))
    )
    layouts_df = columns_df.groupBy(FILE_ID, "sheet").agg(
        column_numbers.alias("numbers")
    )
    layouts_df = layouts_df.withColumn(
        "numbers", F.transform(names, lambda name: col("numbers")[name])
    )
    cells = F.transform(
        "numbers", lambda column_number: F.get("cells", column_number - 1)
    )
    joined_df = decoded_df.join(stash(layouts_df), [FILE_ID, "sheet"], "left")
    return joined_df.withColumn(
        "cells",
        F.when(col(SHEET_ROW) > HEADER_ROW, cells).otherwise(F.array_compact("cells")),
    )


def _extract_header_columns(decoded_df: DataFrame) -> DataFrame:
    """Return the columns of each file's sheets. ``use`` numbers duplicate names, headers with no group prefix first."""
    headers_df = decoded_df.where(col(SHEET_ROW) == HEADER_ROW).select(
        FILE_ID, "sheet", F.posexplode("cells")
    )
    columns_df = headers_df.where("col IS NOT NULL").withColumn(
        "column_name", F.substring_index("col", "/", -1)
    )
    name_window = Window.partitionBy(FILE_ID, "sheet", "column_name").orderBy(
        F.expr("col != column_name"), "pos"
    )
    occurrence = F.row_number().over(name_window).alias("use")
    return columns_df.select(
        FILE_ID, "sheet", F.expr("pos + 1 AS column_no"), "column_name", occurrence
    )


def _extend_schemas(
    base_schemas: Mapping[str, StructType],
    source_columns: Sequence[Row],
    used_names: set[str],
    file_columns: Sequence[str],
) -> tuple[dict[str, StructType], list[tuple]]:
    """Return the schemas extended with any new ``source_columns``, and the stored name of each source column."""
    schemas = {
        sheet: StructType(list(schema)) for sheet, schema in base_schemas.items()
    }
    used_names = (
        used_names
        | {name.lower() for schema in base_schemas.values() for name in schema.names}
        | {""}
    )
    new_names, name_mappings = {}, []
    for sheet, name, occurrence, _ in source_columns:
        stored_name = name
        if occurrence > 1 or name not in columns_except(
            base_schemas[sheet].names, file_columns
        ):
            if (name, occurrence) not in new_names:
                candidates = (
                    f"{name}_{suffix}" if suffix > 1 else name
                    for suffix in count(occurrence)
                )
                new_names[name, occurrence] = next(
                    candidate
                    for candidate in candidates
                    if candidate.lower() not in used_names
                )
            stored_name = new_names[name, occurrence]
            used_names.add(stored_name.lower())
            schemas[sheet].add(stored_name, StringType())
        name_mappings.append((sheet, name, occurrence, stored_name))
    return schemas, name_mappings


def describe_columns(
    exports: DataFrame, sheets: Sequence[str] | None = None
) -> DataFrame:
    """Profile each ``header`` in ``sheets`` (default: all): number of ``files``, mean ``position`` and ``data_type``.

    The inferred type is the narrowest that fits the column's values in all files, so loading with it loses no data.
    """
    decoded_df = decode_sheets(
        exports.select(FILE_ID, FILE_BYTES),
        None if sheets is None else dict.fromkeys(sheets),
    )
    cells_df = decoded_df.select(
        FILE_ID, "sheet", SHEET_ROW, F.posexplode("cells").alias("place", "cell")
    )
    is_header = col(SHEET_ROW) == HEADER_ROW
    per_file_df = cells_df.groupBy(FILE_ID, "sheet", "place").agg(
        F.max(F.when(is_header, col("cell"))).alias("header"),
        F.bit_and(F.when(~is_header, compatible_type_mask("cell"))).alias("types"),
    )
    return (
        per_file_df.where("header IS NOT NULL")
        .groupBy("sheet", "header")
        .agg(
            F.count_distinct(FILE_ID).alias("files"),
            (F.avg("place") + 1).alias("position"),
            narrowest_type(F.bit_and("types")).alias("data_type"),
        )
    )


def infer_schemas(
    exports: DataFrame, sheets: Sequence[str], timestamp_columns: Sequence[str] = ()
) -> dict[str, StructType]:
    """Infer :func:`load_exports` schemas covering every column of undeclared sheets, using full headers as names.

    Serial dates are indistinguishable from other numbers, so their columns must be listed in ``timestamp_columns``.
    """
    schemas = {sheet: StructType() for sheet in sheets}
    for column in _collect_columns(
        describe_columns(exports, sheets).orderBy("position", "header")
    ):
        data_type = (
            "timestamp_ntz" if column.header in timestamp_columns else column.data_type
        )
        schemas[column.sheet].add(column.header, DataType.fromDDL(data_type))
    return schemas


def remove_rows(exports: DataFrame, rows_to_delete: DataFrame) -> DataFrame:
    """Delete rows, identified by ``file_id``, ``sheet`` and ``sheet_row``, from readable ``exports``.

    Everything else in a file is preserved, including headers, formats, unparseable cells and unknown columns and sheets.
    Files with no deletions bypass the join, so their bytes are neither shuffled nor opened.
    """
    deletions_df = stash(
        rows_to_delete.groupBy(FILE_ID).agg(
            F.collect_list(F.struct("sheet", SHEET_ROW)).alias("__rows")
        )
    )
    reordered_df = _move_bytes_column_last(exports)
    key = [col(FILE_ID).cast("string")]
    affected_df, unaffected_df = KeyFilter.build(deletions_df, key).split(
        reordered_df, key
    )
    rewritten_df = left_join(affected_df, deletions_df, [FILE_ID]).mapInArrow(
        xlsx_writer.shorten_files, reordered_df.schema
    )
    return unaffected_df.unionByName(rewritten_df)


def decode_sheets(
    exports: DataFrame, wanted: xlsx_reader.SheetColumns, path: str | None = None
) -> DataFrame:
    """Materialize the rows from :func:`~formsieve.sources.xlsx_reader.decode_file` with their file metadata columns."""
    reordered_df = _move_bytes_column_last(exports)
    output_schema = StructType(
        reordered_df.schema.fields[:-1]
        + from_arrow_schema(xlsx_reader.DECODED_FIELDS).fields
    )
    decoded_df = reordered_df.mapInArrow(
        partial(xlsx_reader.decode_files, wanted=wanted), output_schema
    )
    return store(decoded_df, path or new_scratch_dir(exports.sparkSession, "decoded"))


def _collect_columns(columns_df: DataFrame) -> list[Row]:
    columns = columns_df.take(MAX_COLUMNS + 1)
    if len(columns) > MAX_COLUMNS:
        raise SchemaError(
            f"the files have over {MAX_COLUMNS} different headers; they cannot be exports of one form"
        )
    return columns


def _move_bytes_column_last(exports: DataFrame) -> DataFrame:
    return exports.select(*columns_except(exports.columns, [FILE_BYTES]), FILE_BYTES)
