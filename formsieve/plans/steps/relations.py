"""Steps that join, group, rank and reshape. All key comparisons are null-safe."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import CHECKLIST, VISIT_KEY, WARD_COLUMNS
from formsieve.functions.comparing import count_distinct_with_null
from formsieve.operators.audit import flag_discrepancies
from formsieve.operators.groups import (
    distinct_keep_first,
    find_duplicate_rows,
    earliest_per_group,
    latest_per_group,
)
from formsieve.operators.joins import anti_join, exclude_keys, inner_join, left_join
from formsieve.operators.lists import ValueList, collect_sorted
from formsieve.operators.reshape import split_rows, union_by_name, unpivot_columns
from formsieve.operators.rooms import combine_children
from formsieve.operators.skew import salted_left_join
from formsieve.operators.sorting import descending, number_rows
from formsieve.operators.submissions import compared_columns
from formsieve.plans.inputs import (
    read_checklists,
    read_labelled,
    read_room_sheets,
    read_rooms,
)
from formsieve.sources.scratch import stash
from formsieve.sources.tables import read_sheets, read_table
from formsieve.spec import ROOM_NUMBER, SHEET, UPLOAD_TIME, VISIT_DAY

_VISIT_COLUMNS = ["_index", *VISIT_KEY, "visit_time", "observer_id"]


def submissions_per_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the submissions per visit key (ward and visit date)."""
    return (
        read_labelled(spark, data_dir)
        .groupBy(*VISIT_KEY)
        .agg(F.count("*").alias("submissions"))
    )


def visits_with_room_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the submissions and room rows per visit key. The room count is null if no rooms match."""
    rooms = combine_children(read_sheets(spark, data_dir, CHECKLIST), CHECKLIST)
    room_counts = rooms.groupBy(*VISIT_KEY).agg(F.count("*").alias("room_rows"))
    return left_join(submissions_per_visit(spark, data_dir), room_counts, VISIT_KEY)


def visits_with_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each visit key to its room rows. The join is salted because null dates can cause unbounded skew."""
    rooms = combine_children(read_sheets(spark, data_dir, CHECKLIST), CHECKLIST)
    rooms = stash(rooms.select(*CHECKLIST.room_id, *CHECKLIST.room_key))
    return salted_left_join(
        submissions_per_visit(spark, data_dir), rooms, VISIT_KEY, CHECKLIST.room_id
    )


def rooms_with_observer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join room rows to their parent submission on index and uuid to add the observer."""
    rooms = read_rooms(spark, data_dir).select(
        SHEET, "_index", "_parent_index", "_submission__uuid", ROOM_NUMBER
    )
    observers = read_checklists(spark, data_dir).select(
        "_index", "_uuid", "observer_id"
    )
    return inner_join(
        rooms, observers, {"_parent_index": "_index", "_submission__uuid": "_uuid"}
    )


def checklists_without_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions that no room row references."""
    parent_ids = read_rooms(spark, data_dir).select("_parent_index").distinct()
    return anti_join(
        read_labelled(spark, data_dir).select(*_VISIT_COLUMNS),
        parent_ids,
        {"_index": "_parent_index"},
    )


def rooms_of_unedited_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room rows whose parent submission has no edits, including rows without a parent."""
    rooms = read_rooms(spark, data_dir).select(SHEET, "_index", "_parent_index")
    edited_ids = (
        read_table(spark, data_dir, "checklist_edits").select("_index").distinct()
    )
    return exclude_keys(rooms, "_parent_index", edited_ids, "_index")


def forms_per_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct uuids per visit key, treating null as a value."""
    return (
        read_labelled(spark, data_dir)
        .groupBy(*VISIT_KEY)
        .agg(count_distinct_with_null("_uuid").alias("uuid_count"))
    )


def observers_per_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct observers per visit key, ordered by their first submission."""
    observers = ValueList("observer_id", "observer_count", "observers")
    return collect_sorted(
        read_labelled(spark, data_dir), VISIT_KEY, [observers], ["_index"]
    )


def first_copy_of_each_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate submissions by uuid, keeping all columns of the first row. Null uuids form a single group."""
    return distinct_keep_first(read_checklists(spark, data_dir), ["_uuid"], ["_index"])


def upload_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the submissions in upload order, which may differ from sheet order."""
    uploads = read_labelled(spark, data_dir).select("_index", UPLOAD_TIME)
    return number_rows(uploads, [UPLOAD_TIME, "_index"], "upload_no")


def repeated_room_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all room rows with a duplicate room and visit date, before any cleaning."""
    rooms = combine_children(read_sheets(spark, data_dir, CHECKLIST), CHECKLIST)
    return find_duplicate_rows(
        rooms.select(*CHECKLIST.room_id, *CHECKLIST.room_key),
        CHECKLIST.room_key,
        CHECKLIST.room_id,
    )


def last_visit_per_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ward's latest visit, to identify wards that have stopped reporting."""
    return latest_per_group(
        read_labelled(spark, data_dir).select(*_VISIT_COLUMNS),
        WARD_COLUMNS,
        "visit_time",
        "_index",
    )


def first_visit_per_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ward's earliest visit, to show when it started using the checklist."""
    return earliest_per_group(
        read_labelled(spark, data_dir).select(*_VISIT_COLUMNS),
        WARD_COLUMNS,
        "visit_time",
        "_index",
    )


def visits_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the visit keys by descending submission count, then by date, and add a row number."""
    order_by = [descending("submissions"), VISIT_DAY, *WARD_COLUMNS]
    return number_rows(
        submissions_per_visit(spark, data_dir), order_by, "sort_position"
    )


def appended_room_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both raw room sheets by column name, filling missing columns with null."""
    return union_by_name(read_room_sheets(spark, data_dir).values())


def discrepancies_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per duplicate visit key and compared column, flagging whether the values differ."""
    checklists = read_labelled(spark, data_dir)
    value_columns = compared_columns(checklists, CHECKLIST)
    flags = flag_discrepancies(checklists.select(*VISIT_KEY, *value_columns), VISIT_KEY)
    return unpivot_columns(
        flags, VISIT_KEY, value_columns, "column_name", "is_discrepant"
    )


def review_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each review list into one row per item, preserving the raw text."""
    review_lists = read_table(spark, data_dir, "review_lists").selectExpr(
        "list_id", "index_list AS item"
    )
    return split_rows(review_lists, "item", "item_no")
