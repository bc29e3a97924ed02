"""Data quality checks to run before cleaning, which assumes that keys, parent links and timestamps are valid."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import CHECKLIST
from formsieve.functions.columns import col, quoted
from formsieve.functions.labels import first_label
from formsieve.operators.joins import anti_join, left_join, semi_join
from formsieve.operators.profile import profile_table
from formsieve.operators.reshape import stack_tables
from formsieve.operators.rooms import stack_rooms, with_parent
from formsieve.operators.submissions import label_submissions
from formsieve.plans.inputs import read_checklists
from formsieve.sources.scratch import resolve_output_dir
from formsieve.sources.tables import read_bundle, read_sheets, write_bundle, write_table
from formsieve.spec import SHEET, UPLOAD_TIME, VISIT_DAY

_REQUIRED_COLUMNS = ["hospital_code", "unit_code", "visit_time", "_uuid"]
_ERROR_TYPES_WITH_VALUE = ["unknown_code", "unknown_site", "bad_time"]


def validate_checklists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find missing keys, unknown codes and invalid timestamps that would break grouping or ranking during cleaning.

    Writes the errors to ``faults``, one row per submission and column, and splits the submissions into
    ``accepted`` and ``quarantine``.
    """
    output_path = resolve_output_dir(spark, "validate_checklists", data_dir, output_dir)
    checklists = read_checklists(spark, data_dir)
    choices, sites = read_bundle(spark, data_dir, ["form_choices", "sites"]).values()
    rules = [
        *((name, "missing", f"{name} IS NULL") for name in _REQUIRED_COLUMNS),
        *(
            (
                name,
                "unknown_code",
                f"{quoted(name)} NOT IN ({', '.join(map(str, codes))})",
            )
            for name, codes in _collect_allowed_codes(
                choices, checklists.columns
            ).items()
        ),
        ("site_id", "unknown_site", "is_registered IS NULL"),
        ("_submission_time", "bad_time", f"{UPLOAD_TIME} IS NULL"),
        ("visit_time", "after_upload", f"{VISIT_DAY} > date({UPLOAD_TIME})"),
    ]
    registered_sites = sites.selectExpr("site_id", "true AS is_registered")
    submissions = left_join(
        label_submissions(checklists, CHECKLIST), registered_sites, ["site_id"]
    )
    results = submissions.withColumn(
        "found", F.explode(F.array(*(_build_error_struct(*rule) for rule in rules)))
    )
    columns = [
        "_index",
        "found.column_name",
        "site_id",
        "found.fault",
        "found.raw_value",
    ]
    errors = write_table(
        results.filter("found IS NOT NULL").select(*columns), output_path, "faults"
    )
    quarantine = semi_join(checklists, errors, ["_index"])
    accepted = anti_join(checklists, errors, ["_index"])
    write_bundle({"quarantine": quarantine, "accepted": accepted}, output_path)
    return errors


def _collect_allowed_codes(
    choices: DataFrame, columns: list[str]
) -> dict[str, list[int]]:
    """Return the allowed codes per coded column. Safe to collect: the size depends on the form, not the data."""
    sheet_choices = choices.filter(
        (col("sheet_name") == CHECKLIST.sheet) & col("question").isin(columns)
    )
    return dict(
        sheet_choices.groupBy("question")
        .agg(F.sort_array(F.collect_set("answer_code")))
        .collect()
    )


def _build_error_struct(column: str, error_type: str, condition: str) -> Column:
    value = col(column) if error_type in _ERROR_TYPES_WITH_VALUE else F.lit(None)
    fields = (
        F.lit(column).alias("column_name"),
        F.lit(error_type).alias("fault"),
        value.cast("string").alias("raw_value"),
    )
    return F.when(F.expr(condition), F.struct(*fields))


def check_room_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return room rows that are orphaned or inconsistent with their submission, each with its first failed check."""
    tables = read_sheets(spark, data_dir, CHECKLIST)
    room_tables = {
        sheet.name: tables[sheet.name].withColumn(
            "rooms_filled",
            F.expr(
                " + ".join(f"int({column} IS NOT NULL)" for column in sheet.branches)
            ),
        )
        for sheet in CHECKLIST.room_sheets
    }
    parents = label_submissions(tables[CHECKLIST.sheet], CHECKLIST)
    joined = with_parent(
        stack_rooms(room_tables, CHECKLIST),
        parents,
        CHECKLIST,
        ["_uuid", "hospital", "unit"],
    )
    rules = {
        "no_parent": "_parent_index IS NULL",
        "unknown_parent": "parent IS NULL",
        "wrong_uuid": "NOT _submission__uuid <=> parent._uuid",
        "no_room": "rooms_filled = 0",
        "several_rooms": "rooms_filled > 1",
        "wrong_ward": "NOT (hospital <=> parent.hospital AND unit <=> parent.unit)",
    }
    error = first_label((F.expr(condition), name) for name, condition in rules.items())
    return joined.select(
        SHEET, "_index", "site_id", "_parent_index", error.alias("fault")
    ).filter("fault IS NOT NULL")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four sheets, to help choose keys and ignore lists and to detect skew."""
    tables = read_bundle(spark, data_dir, CHECKLIST.all_sheets)
    return stack_tables(
        {name: profile_table(table) for name, table in tables.items()}, SHEET
    )
