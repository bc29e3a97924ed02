"""Room sheet jobs: reports on the effects of cleaning, and alternative deduplication strategies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import (
    CHECKLIST,
    CLEANLINESS_ANSWER_COLUMNS,
    CLEANLINESS_ROOMS,
    LINK_COLUMNS,
    ROOM_ANSWER_COLUMNS,
    VISIT_KEY,
)
from formsieve.functions.columns import col
from formsieve.functions.parsing import timestamp_to_serial
from formsieve.operators import rooms as room_ops
from formsieve.operators.groups import distinct_keep_last
from formsieve.operators.joins import anti_join, inner_join, left_join
from formsieve.operators.lists import collect_in_order
from formsieve.operators.repeated_deletion import with_deletion_pass
from formsieve.operators.reshape import stack_tables, union_by_name
from formsieve.operators.resolve import KEPT, SUPERSEDED, cascade_delete
from formsieve.operators.submissions import (
    mark_superseded_submissions,
    get_latest_visits,
    get_superseded_ids,
)
from formsieve.sources import files
from formsieve.sources.scratch import checkpoint, resolve_output_dir
from formsieve.sources.tables import read_sheets, write_bundle, write_table
from formsieve.sources.text_files import read_json_lines, write_json_lines
from formsieve.spec import ROOM_NUMBER, SHEET, UPLOAD_TIME, VISIT_DAY

_ROOM_ID_COLUMNS = [SHEET, "_index", "site_id", "_parent_index"]


def combine_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both room sheets, adding each row's ward, room number and its submission's visit day."""
    rooms = room_ops.combine_children(
        read_sheets(spark, data_dir, CHECKLIST), CHECKLIST
    )
    return rooms.select(
        SHEET, "_index", *CHECKLIST.room_key, *ROOM_ANSWER_COLUMNS, *LINK_COLUMNS
    )


def report_raw_room_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the entry count and parent submissions per numbered room and day, before any cleaning."""
    rooms = room_ops.combine_children(
        read_sheets(spark, data_dir, CHECKLIST), CHECKLIST
    )
    return room_ops.build_room_duplicate_report(
        rooms.filter(F.isnotnull(ROOM_NUMBER)), CHECKLIST
    )


def reconcile_cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile input, removed and output row counts per sheet and site for the full cleaning workflow."""
    tables = read_sheets(spark, data_dir, CHECKLIST, CHECKLIST.all_sheets)
    parent_status = room_ops.compute_parent_status(tables, CHECKLIST)
    oldest = room_ops.find_oldest_duplicates(
        tables, parent_status, CHECKLIST
    ).withColumn("oldest", F.lit(True))
    rooms = left_join(
        room_ops.mark_superseded_rooms(tables, parent_status, CHECKLIST),
        oldest,
        CHECKLIST.room_id,
    )
    non_room_df = stack_tables(
        {CHECKLIST.sheet: parent_status}
        | {name: tables[name] for name in CHECKLIST.other_sheets},
        SHEET,
    )
    status_columns = [SHEET, "site_id", SUPERSEDED]
    counts = (
        union_by_name(
            [
                rooms.select(*status_columns, "oldest"),
                non_room_df.select(*status_columns),
            ]
        )
        .groupBy(SHEET, "site_id")
        .agg(
            F.count("*").alias("rows_in"),
            F.count_if(SUPERSEDED).alias("removed_stage_two"),
            F.count("oldest").alias("removed_stage_four"),
        )
    )
    return counts.withColumn(
        "rows_out", F.expr("rows_in - removed_stage_two - removed_stage_four")
    )


def rooms_without_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in the final dataset that have no room number, with their visit and observer for follow-up."""
    tables = read_sheets(spark, data_dir, CHECKLIST)
    parent_status = room_ops.compute_parent_status(tables, CHECKLIST, ["observer_id"])
    # Deduplication is scoped to a room number, so filtering out numbered rows first does not change the result.
    unnumbered = {
        sheet.name: tables[sheet.name].filter(
            " AND ".join(f"{column} IS NULL" for column in sheet.branches)
        )
        for sheet in CHECKLIST.room_sheets
    }
    oldest = room_ops.find_oldest_duplicates(unnumbered, parent_status, CHECKLIST)
    rooms = anti_join(
        room_ops.stack_rooms(unnumbered, CHECKLIST), oldest, CHECKLIST.room_id
    )
    visit_columns = ["hospital", "unit", VISIT_DAY]
    joined_df = room_ops.with_parent(
        rooms, parent_status, CHECKLIST, [*visit_columns, "observer_id", SUPERSEDED]
    )
    return joined_df.filter(f"parent.{SUPERSEDED} IS NOT TRUE").selectExpr(
        *_ROOM_ID_COLUMNS,
        *(f"parent.{name} AS parent_{name}" for name in visit_columns),
        "parent.observer_id",
    )


def compare_room_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room rows kept by only one of the two room policies, to help choose between them."""
    tables = read_sheets(spark, data_dir, CHECKLIST)
    remaining_rooms = room_ops.get_remaining_rooms(
        tables, room_ops.compute_parent_status(tables, CHECKLIST), CHECKLIST
    )
    rooms = checkpoint(
        remaining_rooms.select(SHEET, "_index", "_parent_index", *CHECKLIST.room_key)
    )
    oldest = room_ops.find_oldest_entries(
        rooms, room_ops.find_duplicate_slots(rooms, CHECKLIST), CHECKLIST
    )
    marked_df = left_join(
        room_ops.mark_latest(rooms, CHECKLIST, "is_latest"),
        oldest.withColumn("oldest", F.lit(True)),
        CHECKLIST.room_id,
    )
    return marked_df.filter("is_latest = (oldest IS NOT NULL)").selectExpr(
        *_ROOM_ID_COLUMNS,
        ROOM_NUMBER,
        "IF(is_latest, 'keep_latest', 'drop_oldest') AS kept_by",
    )


def drop_oldest_until_stable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the drop-oldest policy until it converges, since a single pass only reduces three entries to two.

    Writes both final room sheets. Returns every row left after the cascade delete with its deletion pass, if any.
    """
    target_dir = resolve_output_dir(
        spark, "drop_oldest_until_stable", data_dir, output_dir
    )
    tables = read_sheets(spark, data_dir, CHECKLIST)
    rooms = room_ops.get_remaining_rooms(
        tables, room_ops.compute_parent_status(tables, CHECKLIST), CHECKLIST
    )
    status_df = write_table(
        with_deletion_pass(rooms, CHECKLIST, "deleted_in_round"),
        target_dir,
        "room_deletions",
    )
    write_bundle(
        room_ops.keep_entries(
            tables, status_df.filter("deleted_in_round IS NULL"), CHECKLIST
        ),
        target_dir,
    )
    return status_df


def clean_cleanliness_rooms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cascade deletes to the spot checks, which the workflow copies unchanged, and keep each room's latest entry."""
    target_dir = resolve_output_dir(
        spark, "clean_cleanliness_rooms", data_dir, output_dir
    )
    checklists, rooms = read_sheets(
        spark, data_dir, CHECKLIST, [CHECKLIST.sheet, CLEANLINESS_ROOMS.name]
    ).values()
    remaining_rooms = cascade_delete(
        rooms, get_superseded_ids(checklists, CHECKLIST), CHECKLIST.parent_link
    )
    latest = checkpoint(
        room_ops.keep_latest_entry(
            remaining_rooms, CLEANLINESS_ROOMS, CHECKLIST, replaced=F.count("*") - 1
        )
    )
    write_table(latest.drop("replaced"), target_dir, CLEANLINESS_ROOMS.name)
    return latest.select(
        "_index",
        "site_id",
        "_parent_index",
        "room_vc",
        *CLEANLINESS_ANSWER_COLUMNS,
        "replaced",
    )


def rooms_lost_in_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rooms recorded only by superseded submissions, which the cascade delete removes for that day."""
    tables = read_sheets(spark, data_dir, CHECKLIST)
    parent_status = mark_superseded_submissions(tables[CHECKLIST.sheet], CHECKLIST)
    rooms = (
        room_ops.stack_rooms(tables, CHECKLIST)
        .select(SHEET, "_index", *CHECKLIST.room_slot)
        .dropna()
    )
    room_stats = (
        inner_join(rooms, parent_status, CHECKLIST.parent_link)
        .groupBy(
            col(KEPT)["_index"].alias("kept_index"), SHEET, ROOM_NUMBER, *VISIT_KEY
        )
        .agg(
            F.count("*").alias("lost_rows"),
            F.max("_index").alias("last_lost_index"),
            F.bool_and(SUPERSEDED).alias("is_lost"),
        )
    )
    return room_stats.filter("is_lost").drop("is_lost")


def reparent_rooms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassign the rooms of superseded submissions to the retained submission instead of deleting them.

    For each room, the retained submission's own entry takes precedence; otherwise the latest entry is kept. Writes
    both room sheets with all parent references updated and the previous parent in ``old_parent_index``.
    """
    target_dir = resolve_output_dir(spark, "reparent_rooms", data_dir, output_dir)
    tables = read_sheets(spark, data_dir, CHECKLIST)
    parent_status = mark_superseded_submissions(
        tables[CHECKLIST.sheet],
        CHECKLIST,
        kept_columns=["_id", "_uuid", "_tags", UPLOAD_TIME],
    )
    new_parent = col(KEPT)
    parent_refs = F.struct(
        new_parent["_index"].alias("_parent_index"),
        new_parent["_id"].alias("_submission__id"),
        new_parent["_uuid"].alias("_submission__uuid"),
        timestamp_to_serial(new_parent[UPLOAD_TIME]).alias(
            "_submission__submission_time"
        ),
        new_parent["_tags"].alias("_submission__tags"),
    )
    parent_mapping = checkpoint(
        parent_status.select(
            "_index", F.when(col(SUPERSEDED), parent_refs).alias("links")
        )
    )
    outputs = write_bundle(
        {
            sheet.name: room_ops.reparent(
                tables[sheet.name], parent_mapping, sheet, CHECKLIST
            )
            for sheet in CHECKLIST.room_sheets
        },
        target_dir,
    )
    return room_ops.stack_rooms(outputs, CHECKLIST).select(
        SHEET,
        "_index",
        "_parent_index",
        "_submission__uuid",
        room_ops.OLD_PARENT,
        "hospital",
        "unit",
        ROOM_NUMBER,
    )


def nest_cleaned_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON document per retained submission, nesting each room's latest entry, and read them back."""
    path = files.join(
        resolve_output_dir(spark, "nest_cleaned_submissions", data_dir, output_dir),
        "documents",
    )
    tables = read_sheets(spark, data_dir, CHECKLIST)
    answers = {
        name: F.coalesce(f"{name}_phh", f"{name}_kmc")
        for name in ("running_water", "soap_available")
    }
    rooms = (
        room_ops.stack_rooms(tables, CHECKLIST)
        .filter("_parent_index IS NOT NULL")
        .withColumns(answers)
    )
    entries = rooms.select(
        SHEET, "_index", "_parent_index", "hospital", "unit", ROOM_NUMBER, *answers
    )
    latest = checkpoint(
        distinct_keep_last(
            entries, list(room_ops.entry_key(CHECKLIST).values()), "_index"
        )
    )
    entry_struct = F.struct(SHEET, "_index", ROOM_NUMBER, *answers)
    nested = collect_in_order(
        latest, ["_parent_index"], CHECKLIST.room_id, entry_struct, "rooms"
    )

    visits = get_latest_visits(tables[CHECKLIST.sheet], CHECKLIST, ["_uuid"]).select(
        "_index", "_uuid", *VISIT_KEY
    )
    documents = left_join(visits, nested, {"_index": "_parent_index"}).withColumn(
        "rooms", F.coalesce("rooms", F.array())
    )
    write_json_lines(documents, path)
    return read_json_lines(spark, path, documents.schema)
