"""Steps that select, rename and derive columns, or filter rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import CHECKLIST, HYGIENE_ROOMS
from formsieve.functions.columns import col
from formsieve.functions.labels import recode
from formsieve.operators.projection import (
    derive_column,
    drop_column_range,
    drop_leading_columns,
    select_columns,
    select_except,
)
from formsieve.operators.rooms import room_labels
from formsieve.plans.inputs import read_checklists, read_rooms
from formsieve.sources.tables import read_table
from formsieve.spec import ROOM_NUMBER, SHEET


def compared_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each submission's ids and the range of columns that the audit compares."""
    return select_columns(
        read_checklists(spark, data_dir), "_index", "_uuid", CHECKLIST.compared
    )


def rooms_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hygiene rooms without the metadata columns copied from their parent submission."""
    rooms = read_table(spark, data_dir, HYGIENE_ROOMS.name)
    return drop_column_range(
        rooms, CHECKLIST.room_metadata.first, CHECKLIST.room_metadata.last
    )


def edited_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checklist versions from non-delete edits, without the leading edit metadata columns."""
    edits = read_table(spark, data_dir, "checklist_edits").filter("NOT is_deleted")
    return drop_leading_columns(edits, edits.columns.index(CHECKLIST.index))


def checklists_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the form and observer identifiers so the checklists can be shared."""
    return select_except(
        read_checklists(spark, data_dir), ["_index", "_id", "_uuid", "observer_id"]
    )


def ids_as_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each submission's ids, renamed to match the foreign key columns in the room sheets."""
    column_mapping = {
        "_index": "_parent_index",
        "_id": "_submission__id",
        "_uuid": "_submission__uuid",
    }
    return (
        read_checklists(spark, data_dir)
        .select(*column_mapping)
        .withColumnsRenamed(column_mapping)
    )


def labels_beside_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hospital and unit labels to the checklists, each directly after its code column."""
    checklists = read_checklists(spark, data_dir)
    for label in CHECKLIST.labels:
        checklists = derive_column(
            checklists,
            label.name,
            recode(label.column, label.codes),
            after=label.column,
        )
    return checklists


def ward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's hospital and unit labels, or null where the code is missing or unknown."""
    labels = (
        recode(label.column, label.codes).alias(label.name)
        for label in CHECKLIST.labels
    )
    return read_checklists(spark, data_dir).select("_index", *labels)


def wards_from_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each hygiene room's hospital and unit from its first non-null room column."""
    labels = room_labels(HYGIENE_ROOMS, CHECKLIST)
    return (
        read_table(spark, data_dir, HYGIENE_ROOMS.name)
        .withColumns(labels)
        .select("_index", *labels)
    )


def flags_claiming_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room flags that report two or more entries and reference a submission. Null counts are excluded."""
    return read_table(spark, data_dir, "room_flags").filter(
        (col("submissions") >= 2) & F.isnotnull("index_list")
    )


def numbered_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room rows with a non-null room number."""
    return (
        read_rooms(spark, data_dir)
        .select(SHEET, "_index", *CHECKLIST.ward, ROOM_NUMBER)
        .dropna(subset=ROOM_NUMBER)
    )
