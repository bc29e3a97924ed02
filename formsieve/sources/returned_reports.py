"""Read reports that users return as CSV files or workbooks.

Reports determine which records are deleted, so unlike an export, a report that cannot be fully read fails the job.
Values are read as strings, and each row includes its source ``file_name`` and a unique ``__line`` ID.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from formsieve.functions.columns import SchemaError, col, quote_columns, require_columns
from formsieve.functions.comparing import name_array
from formsieve.functions.parsing import cell_text
from formsieve.operators.cells import BAD_COLUMNS, cast_cells
from formsieve.sources import files
from formsieve.sources.export_folder import ExportFolder
from formsieve.sources.scratch import stash
from formsieve.sources.tables import Bundle
from formsieve.sources.text_files import read_edited_csv
from formsieve.sources.workbooks import FILE_BYTES, FILE_NAME, SHEET_ROW, decode_sheets
from formsieve.sources.xlsx_reader import HEADER_ROW

LINE_ID = "__line"


def read_report(
    spark: SparkSession, path: str, sheet_name: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` from a report file or directory, using workbooks if present and CSV otherwise.

    For workbooks, read the sheet ``sheet_name``. If a workbook has only one sheet, read it regardless of its name.
    """
    if not files.exists(spark, path):
        raise SchemaError(f"there is no report at {path}")
    if ExportFolder(spark, path).holds_any():
        return read_report_workbooks(
            spark, path, {sheet_name: columns}, any_single_sheet=True
        )[sheet_name]
    report_df = read_edited_csv(spark, path)
    require_columns(report_df.columns, columns, f"the report {path}")
    return _with_line_ids(
        report_df.select(F.input_file_name().alias(FILE_NAME), *quote_columns(columns))
    )


def read_report_workbooks(
    spark: SparkSession,
    path: str,
    columns_by_sheet: Mapping[str, Sequence[str]],
    any_single_sheet: bool = False,
) -> Bundle:
    """Read the given sheets and columns from all workbooks at ``path``, matching by name rather than position.

    Raises :class:`SchemaError` with the file name if a workbook is unreadable or is missing a sheet or column.
    """
    if not files.exists(spark, path):
        raise SchemaError(f"there is no report at {path}")
    reports_df = ExportFolder(spark, path).read().select(FILE_NAME, FILE_BYTES)
    decoded_df = decode_sheets(
        reports_df, None if any_single_sheet else dict.fromkeys(columns_by_sheet)
    )
    headers_df = decoded_df.filter(col(SHEET_ROW) == HEADER_ROW).select(
        FILE_NAME, "sheet", col("cells").alias("headers")
    )
    headers_df = headers_df.withColumn(
        "sheets", F.count("*").over(Window.partitionBy(FILE_NAME))
    )

    tables = {}
    for sheet_name, columns in columns_by_sheet.items():
        sheet_headers_df = headers_df.filter(
            (col("sheet") == sheet_name) | (col("sheets") == 1) & any_single_sheet
        )
        _validate_report_columns(
            decoded_df.filter("sheet IS NULL").select(FILE_NAME, "problem"),
            sheet_headers_df,
            sheet_name,
            columns,
        )
        column_indices = F.transform(
            name_array(columns),
            lambda column: F.array_position("headers", column).cast("int") - 1,
        )
        layouts_df = sheet_headers_df.select(
            FILE_NAME, "sheet", column_indices.alias("places")
        )
        rows_df = decoded_df.filter(col(SHEET_ROW) > HEADER_ROW).join(
            layouts_df, [FILE_NAME, "sheet"]
        )
        cells = (
            cell_text(F.expr(f"cells[places[{index}]]")).alias(column)
            for index, column in enumerate(columns)
        )
        tables[sheet_name] = _with_line_ids(rows_df.select(FILE_NAME, *cells))
    return tables


def cast_key_columns(
    report_df: DataFrame, key_types: Mapping[str, DataType]
) -> DataFrame:
    """Cast key columns to ``key_types`` so that, for example, ``3.0`` matches room 3. Blank cells become null.

    An invalid key raises :class:`SchemaError` with its file, column and value, because casting it to null
    would match the wrong rows.
    """
    if not key_types:
        return report_df
    typed_df = cast_cells(
        report_df.withColumn("as_typed", F.struct(*quote_columns(key_types))), key_types
    )
    for invalid_row in (
        typed_df.filter(F.size(BAD_COLUMNS) > 0).orderBy(FILE_NAME, LINE_ID).take(1)
    ):
        column = invalid_row[BAD_COLUMNS][0]
        expected = (
            "a number" if isinstance(key_types[column], NumericType) else "a value"
        )
        raise SchemaError(
            f"the report {invalid_row[FILE_NAME]} has {invalid_row['as_typed'][column]!r} in the column {column},"
            f" which must be blank or {expected} of the type {key_types[column].simpleString()}"
        )
    return typed_df.drop("as_typed", BAD_COLUMNS)


def _validate_report_columns(
    reports_df: DataFrame,
    headers_df: DataFrame,
    sheet_name: str,
    columns: Sequence[str],
) -> None:
    missing = F.array_join(F.array_except(name_array(columns), "headers"), ", ")
    error_expr = (
        F.when(F.isnotnull("problem"), F.concat(F.lit("cannot be read: "), "problem"))
        .when(F.isnull("headers"), F.lit(f"lacks the sheet {sheet_name}"))
        .when(
            missing != "",
            F.concat(
                F.lit("lacks the column(s) "), missing, F.lit(" in the sheet "), "sheet"
            ),
        )
    )
    errors_df = (
        reports_df.join(headers_df, FILE_NAME, "left")
        .select(FILE_NAME, error_expr.alias("complaint"))
        .dropna()
    )
    for path, message in errors_df.orderBy(FILE_NAME).take(1):
        raise SchemaError(f"the report {path} {message}")


def _with_line_ids(df: DataFrame) -> DataFrame:
    return stash(df.withColumn(LINE_ID, F.monotonically_increasing_id()))
