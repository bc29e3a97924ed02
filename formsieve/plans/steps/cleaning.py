"""Audit and deduplication steps. None of them writes an output table."""

from pyspark.sql import DataFrame, SparkSession

from formsieve.checklist import CHECKLIST, ROOM_ANSWER_COLUMNS, VISIT_KEY
from formsieve.operators import rooms as room_ops
from formsieve.operators.audit import (
    summarize_discrepancies,
    build_duplicate_report,
    index_list,
    uuid_list,
)
from formsieve.operators.joins import anti_join
from formsieve.operators.resolve import cascade_delete, get_superseded_rows
from formsieve.operators.review import find_child_candidates, expand_report
from formsieve.operators.submissions import (
    compared_columns,
    keep_latest,
    label_submissions,
    submission_report,
    get_superseded_ids,
)
from formsieve.plans.inputs import (
    read_checklists,
    read_labelled,
    read_room_sheets,
    read_rooms,
)
from formsieve.plans.stages import clean_sheets
from formsieve.sources.scratch import checkpoint
from formsieve.sources.tables import read_sheets, read_table
from formsieve.spec import ROOM_NUMBER, SHEET, UPLOAD_TIME

_ROOM_ENTRY_COLUMNS = [
    SHEET,
    "_index",
    "_parent_index",
    *CHECKLIST.ward,
    ROOM_NUMBER,
    *ROOM_ANSWER_COLUMNS,
]


def visit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submission count and ids for each ward and visit date."""
    id_lists = [uuid_list("_uuid"), index_list("_index")]
    return build_duplicate_report(
        read_labelled(spark, data_dir), VISIT_KEY, id_lists, ["_index"]
    )


def discrepant_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit keys with conflicting submissions, along with the columns that differ."""
    checklists = read_labelled(spark, data_dir)
    return summarize_discrepancies(
        checklists, VISIT_KEY, compared_columns(checklists, CHECKLIST)
    )


def visit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unsorted, unnumbered submission report in a single shuffle."""
    return submission_report(read_checklists(spark, data_dir), CHECKLIST)


def submissions_behind_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode multi-submission room flags, which cleaning skips, into one row per referenced submission."""
    flags = read_table(spark, data_dir, "room_flags").select(
        "flag_id", ROOM_NUMBER, "index_list"
    )
    submissions = read_labelled(spark, data_dir).select(
        "_index", *VISIT_KEY, UPLOAD_TIME
    )
    return expand_report(flags, "index_list", submissions, CHECKLIST)


def kept_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checklists retained by deduplication."""
    return keep_latest(read_checklists(spark, data_dir), CHECKLIST)


def superseded_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checklists removed by deduplication, with all their original columns."""
    checklists = read_checklists(spark, data_dir)
    superseded = get_superseded_rows(
        label_submissions(checklists, CHECKLIST), VISIT_KEY, UPLOAD_TIME, "_index"
    )
    return superseded.select(*checklists.columns)


def collapsed_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room rows with their branch columns coalesced into hospital, unit and room number."""
    return read_rooms(spark, data_dir).select(*_ROOM_ENTRY_COLUMNS)


def cascaded_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room rows left after the cascade delete, including their answer columns."""
    tables = read_sheets(spark, data_dir, CHECKLIST)
    superseded_ids = checkpoint(
        get_superseded_ids(tables.pop(CHECKLIST.sheet), CHECKLIST)
    )
    cascaded = {
        name: cascade_delete(rooms, superseded_ids, CHECKLIST.parent_link)
        for name, rooms in tables.items()
    }
    return room_ops.stack_rooms(cascaded, CHECKLIST).select(*_ROOM_ENTRY_COLUMNS)


def dated_remaining_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room audit's grouping key (room and visit date) for each row left after the cascade delete."""
    cleaned = clean_sheets(read_sheets(spark, data_dir, CHECKLIST), CHECKLIST)
    return room_ops.combine_children(cleaned, CHECKLIST).select(
        SHEET, "_index", "_parent_index", *CHECKLIST.room_key
    )


def remaining_room_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the submissions for each room and visit date after the cascade delete, including null room numbers."""
    return room_ops.build_room_duplicate_report(
        _load_remaining_rooms(spark, data_dir), CHECKLIST
    )


def raw_room_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the rooms before cleaning, so discrepancies between duplicate submissions are also reported."""
    rooms = room_ops.combine_children(
        read_sheets(spark, data_dir, CHECKLIST), CHECKLIST
    )
    return room_ops.room_report(rooms, CHECKLIST)


def repeated_room_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage four's candidate entries for each room duplicated within a retained submission."""
    duplicate_keys = checkpoint(
        room_ops.find_duplicate_slots(
            _load_remaining_rooms(spark, data_dir), CHECKLIST
        ).distinct()
    )
    return find_child_candidates(duplicate_keys, read_rooms(spark, data_dir), CHECKLIST)


def raw_rooms_without_oldest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the drop-oldest policy: remove the oldest entry of each duplicated room, with no cascade delete."""
    tables = read_sheets(spark, data_dir, CHECKLIST)
    rooms = room_ops.stack_rooms(tables, CHECKLIST).select(*_ROOM_ENTRY_COLUMNS)
    duplicate_keys = room_ops.find_duplicate_slots(
        room_ops.combine_children(tables, CHECKLIST), CHECKLIST
    )
    return anti_join(
        rooms,
        room_ops.find_oldest_entries(rooms, duplicate_keys, CHECKLIST),
        CHECKLIST.room_id,
    )


def raw_rooms_latest_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the keep-latest policy: keep the latest entry per submission and room, with no cascade delete."""
    latest = room_ops.keep_latest_entries(read_room_sheets(spark, data_dir), CHECKLIST)
    return room_ops.stack_rooms(latest, CHECKLIST).select(*_ROOM_ENTRY_COLUMNS)


def _load_remaining_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_sheets(spark, data_dir, CHECKLIST)
    return room_ops.get_remaining_rooms(
        tables, room_ops.compute_parent_status(tables, CHECKLIST), CHECKLIST
    )
