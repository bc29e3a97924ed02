"""Submission ingestion: type casting, labelling, timestamp parsing and CSV exchange."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import CHECKLIST, EXPORT_SCHEMAS, PLOTTED_YEARS, VISIT_KEY
from formsieve.functions.columns import col, column_range, columns_except
from formsieve.functions.comparing import name_array
from formsieve.functions.dates import display_time, week_midpoint, week_of_year
from formsieve.functions.labels import recode
from formsieve.functions.parsing import cell_text, parse_timestamp, serial_to_timestamp
from formsieve.operators.cells import BAD_COLUMNS, infer_types, cast_cells
from formsieve.operators.edits import EDIT_ID, IS_DELETED
from formsieve.operators.reshape import stack_tables, union_by_name, unpivot_columns
from formsieve.operators.submissions import build_parent_lookup
from formsieve.plans.inputs import read_checklists, read_labelled
from formsieve.sources import files
from formsieve.sources.scratch import resolve_output_dir, stash
from formsieve.sources.tables import read_bundle, read_table, write_bundle
from formsieve.sources.text_files import read_csv, write_csv
from formsieve.spec import SHEET, UPLOAD_TIME, VISIT_DAY

# Columns of sheet_rows that identify a row's source. All other columns hold cell values.
_LINEAGE_COLUMNS = ["row_id", "site_id", "file_name"]


def scan_sheet_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Give spreadsheet rows that arrive as text their types, and name the cells that cannot be read.

    Stores all rows as ``typed_rows``, and those with a bad cell also in ``quarantine``, as they came.
    """
    target_dir = resolve_output_dir(spark, "scan_sheet_rows", data_dir, output_dir)
    raw_rows = read_table(spark, data_dir, "sheet_rows")
    cell_columns = columns_except(raw_rows.columns, _LINEAGE_COLUMNS)
    typed_rows = cast_cells(
        raw_rows.withColumn("original", F.struct(*cell_columns)),
        {name: EXPORT_SCHEMAS[CHECKLIST.sheet][name].dataType for name in cell_columns},
    )
    staged = stash(
        typed_rows.withColumn(
            "original", F.when(F.size(BAD_COLUMNS) > 0, col("original"))
        )
    )
    quarantine = staged.filter("original IS NOT NULL").select(
        *_LINEAGE_COLUMNS, "original.*", BAD_COLUMNS
    )
    return write_bundle(
        {"typed_rows": staged.drop("original"), "quarantine": quarantine}, target_dir
    )["typed_rows"]


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each schemaless spreadsheet, along with each column's most common type across files."""
    raw_rows = read_table(spark, data_dir, "sheet_rows")
    return infer_types(
        raw_rows, "file_name", columns_except(raw_rows.columns, _LINEAGE_COLUMNS)
    )


def exchange_checklists_as_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the checklists through CSV, returning what a partner without Parquet support would read."""
    path = files.join(
        resolve_output_dir(spark, "exchange_checklists_as_csv", data_dir, output_dir),
        "checklists_csv",
    )
    checklists = read_checklists(spark, data_dir)
    write_csv(checklists, path)
    return read_csv(spark, path, checklists.schema)


def label_checklists(
    spark: SparkSession, data_dir: str, years: Collection[int] | None = PLOTTED_YEARS
) -> DataFrame:
    """Label each submission with its ward names, visit day and, within ``years``, the week midpoint for plotting."""
    with_sites = read_labelled(spark, data_dir).join(
        read_table(spark, data_dir, "sites"), "site_id", "left"
    )
    return with_sites.select(
        "_index",
        *VISIT_KEY,
        recode(
            "hospital_code", {1: col("hospital_a_name"), 2: col("hospital_b_name")}
        ).alias("hospital_name"),
        F.year(VISIT_DAY).alias("visit_year"),
        week_of_year(VISIT_DAY).alias("visit_week"),
        week_midpoint(VISIT_DAY, years).alias("week_visit_mid"),
    )


def parse_upload_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format submission timestamps and report the parse outcome for each row."""
    time_column = CHECKLIST.submission_time
    outcome = (
        F.when(F.isnull(cell_text(time_column)), "blank")
        .when(F.isnull(UPLOAD_TIME), "bad")
        .when(col(time_column).contains(":"), "date_time")
        .otherwise("date_only")
    )
    parsed = read_checklists(spark, data_dir).withColumn(
        UPLOAD_TIME, parse_timestamp(time_column)
    )
    return parsed.select("_index", UPLOAD_TIME, outcome.alias("outcome"))


def convert_serial_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the Excel serial dates in all three room sheets to timestamps and formatted strings."""
    rooms = stack_tables(
        read_bundle(
            spark, data_dir, [*CHECKLIST.room_sheet_names, *CHECKLIST.other_sheets]
        ),
        SHEET,
    )
    timestamps = rooms.select(
        SHEET,
        "_index",
        serial_to_timestamp(CHECKLIST.parent_submission_time).alias("submitted_at"),
    )
    return timestamps.withColumn("submitted_text", display_time("submitted_at"))


def parent_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visit date lookup for room rows from the earliest version of each (index, UUID) pair."""
    edits = read_table(spark, data_dir, "checklist_edits").filter(f"NOT {IS_DELETED}")
    versions = union_by_name([read_checklists(spark, data_dir), edits])
    projected = versions.select(*CHECKLIST.needed_columns(CHECKLIST.sheet), EDIT_ID)
    lookup = build_parent_lookup(
        projected, CHECKLIST, order_by=[F.isnotnull(EDIT_ID), EDIT_ID]
    )
    visit_columns = [
        "site_id",
        "hospital_code",
        "hospital",
        "unit_code",
        "unit",
        "visit_time",
        VISIT_DAY,
    ]
    return lookup.select(CHECKLIST.parent_index, CHECKLIST.parent_uuid, *visit_columns)


def unpivot_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the checklists to one row per submission and question, with the answer label."""
    checklists = read_labelled(spark, data_dir)
    questions = column_range(
        checklists.columns, "running_water", "standing_water_shower"
    )
    answers = unpivot_columns(
        checklists, ["_index", *VISIT_KEY], questions, "question", "answer", "string"
    )
    labels = (
        read_table(spark, data_dir, "form_choices")
        .filter(col("sheet_name") == CHECKLIST.sheet)
        .groupBy("question", col("answer_code").cast("string").alias("answer"))
        .agg(F.min_by("answer_label", "choice_id").alias("answer_label"))
    )
    question_no = F.array_position(name_array(questions), col("question")).cast("int")
    return answers.join(labels, ["question", "answer"], "left").select(
        "_index",
        "question",
        question_no.alias("question_no"),
        *VISIT_KEY,
        "answer",
        "answer_label",
    )
