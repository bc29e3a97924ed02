"""Steps that parse and extract dates and numbers from column values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import CHECKLIST, HYGIENE_ROOMS
from formsieve.functions.columns import col
from formsieve.functions.dates import week_midpoint, week_of_year
from formsieve.functions.parsing import (
    parse_number,
    parse_timestamp,
    serial_to_timestamp,
    to_integer,
)
from formsieve.operators.reshape import LIST_SEPARATOR
from formsieve.operators.rooms import room_number
from formsieve.plans.inputs import read_checklists
from formsieve.sources.tables import read_table
from formsieve.spec import ROOM_NUMBER, UPLOAD_TIME, VISIT_DAY


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar date of each visit."""
    return read_checklists(spark, data_dir).select(
        "_index", F.to_date("visit_time").alias(VISIT_DAY)
    )


def visit_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar year of each visit, which helps detect devices whose clock was reset."""
    return read_checklists(spark, data_dir).select(
        "_index", F.year("visit_time").alias("visit_year")
    )


def visit_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's week of the year, counted in seven-day blocks from 1 January."""
    return read_checklists(spark, data_dir).select(
        "_index", week_of_year("visit_time").alias("visit_week")
    )


def visit_week_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week midpoint used to plot each visit, with no restriction on the year."""
    return read_checklists(spark, data_dir).select(
        "_index", week_midpoint("visit_time").alias("week_visit_mid")
    )


def edit_upload_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the submission upload time in each edit, returning null for invalid timestamps."""
    edits = read_table(spark, data_dir, "checklist_edits")
    return edits.select(
        "edit_id",
        "_index",
        parse_timestamp(CHECKLIST.submission_time).alias(UPLOAD_TIME),
    )


def flagged_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each room flag's parent index, returning null unless it references exactly one submission."""
    return read_table(spark, data_dir, "room_flags").select(
        "flag_id", to_integer("index_list").alias("_parent_index")
    )


def numbers_in_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first number from each room flag's text, as a hint when the text is not a plain id."""
    return read_table(spark, data_dir, "room_flags").select(
        "flag_id", parse_number("index_list").alias("first_number")
    )


def lists_with_several_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each review list has multiple items. Cleaning skips lists that do not."""
    has_several_items = (
        col("index_list").rlike(LIST_SEPARATOR).alias("has_several_items")
    )
    return read_table(spark, data_dir, "review_lists").select(
        "list_id", has_several_items
    )


def room_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hygiene room's number from its first non-null room column."""
    rooms = read_table(spark, data_dir, HYGIENE_ROOMS.name)
    return rooms.select("_index", room_number(HYGIENE_ROOMS).alias(ROOM_NUMBER))


def rooms_with_real_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hygiene rooms with their submission time converted from an Excel serial date to a timestamp."""
    time_col = CHECKLIST.parent_submission_time
    return read_table(spark, data_dir, HYGIENE_ROOMS.name).withColumn(
        time_col, serial_to_timestamp(time_col)
    )
