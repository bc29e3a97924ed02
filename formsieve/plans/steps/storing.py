"""Steps that read and write tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import CHECKLIST
from formsieve.operators.cells import normalize_text
from formsieve.operators.reshape import stack_tables
from formsieve.operators.rooms import combine_children
from formsieve.plans.inputs import read_checklists, read_labelled
from formsieve.sources.scratch import resolve_output_dir
from formsieve.sources.tables import (
    Bundle,
    extend_bundle,
    read_sheets,
    write_bundle,
    write_table,
)


def tidy_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the checklists, trimming strings and converting blanks to null as a spreadsheet import would."""
    return normalize_text(read_checklists(spark, data_dir))


def store_labelled_checklists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the checklists with their labels, visit date and upload time, and read them back."""
    target_dir = resolve_output_dir(
        spark, "store_labelled_checklists", data_dir, output_dir
    )
    return write_table(read_labelled(spark, data_dir), target_dir, CHECKLIST.sheet)


def store_tidy_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all four sheets as one bundle with normalized text, and return row counts per table and site."""
    target_dir = resolve_output_dir(spark, "store_tidy_dataset", data_dir, output_dir)
    tables = read_sheets(spark, data_dir, CHECKLIST, CHECKLIST.all_sheets)
    return _count_rows(
        write_bundle(
            {name: normalize_text(table) for name, table in tables.items()}, target_dir
        )
    )


def store_dataset_with_rooms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four sheets plus the combined ``rooms`` table, and return row counts per table and site."""
    target_dir = resolve_output_dir(
        spark, "store_dataset_with_rooms", data_dir, output_dir
    )
    tables = read_sheets(spark, data_dir, CHECKLIST, CHECKLIST.all_sheets)
    return _count_rows(
        extend_bundle(
            tables, {"rooms": combine_children(tables, CHECKLIST)}, target_dir
        )
    )


def _count_rows(tables: Bundle) -> DataFrame:
    return (
        stack_tables(tables, "table_name")
        .groupBy("table_name", "site_id")
        .agg(F.count("*").alias("row_count"))
    )
