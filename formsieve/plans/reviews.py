"""Cleaning jobs driven by manual review: lists of duplicate submissions and flags on duplicate rooms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import CHECKLIST, VISIT_KEY
from formsieve.operators import rooms as room_ops
from formsieve.operators.joins import left_join
from formsieve.operators.review import (
    ITEM_NO,
    deduplicate_by_lists,
    find_child_candidates,
    expand_report,
    get_flagged_slots,
)
from formsieve.plans.inputs import read_labelled, read_room_sheets, read_rooms
from formsieve.sources.scratch import checkpoint, resolve_output_dir
from formsieve.sources.tables import read_sheets, read_table, write_bundle
from formsieve.spec import ROOM_NUMBER, SHEET, UPLOAD_TIME


def expand_review_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the manually entered duplicate lists and join each item to its submission."""
    lists_df = read_table(spark, data_dir, "review_lists").select(
        "list_id", "index_list"
    )
    submissions = read_labelled(spark, data_dir).select(
        "_index", "_uuid", *VISIT_KEY, UPLOAD_TIME
    )
    return expand_report(lists_df, "index_list", submissions, CHECKLIST).select(
        "list_id", ITEM_NO, *submissions.columns
    )


def apply_review_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run stage two from review lists: keep the latest upload in each list and cascade-delete the rest.

    Overlapping lists are not merged: a submission is kept once for every list in which it is the latest,
    and its rooms are deleted if any list supersedes it. ``rooms_left`` exposes these cases. Writes the
    checklists and both room sheets.
    """
    target_dir = resolve_output_dir(spark, "apply_review_lists", data_dir, output_dir)
    tables = read_sheets(spark, data_dir, CHECKLIST)
    lists_df = read_table(spark, data_dir, "review_lists")
    deduped_df, superseded_ids = deduplicate_by_lists(
        lists_df, "list_id", "index_list", tables[CHECKLIST.sheet], CHECKLIST
    )
    room_tables = room_ops.cascade_delete_rooms(tables, superseded_ids, CHECKLIST)
    outputs = write_bundle(
        {CHECKLIST.sheet: deduped_df.drop("list_id"), **room_tables}, target_dir
    )

    room_counts = (
        room_ops.stack_rooms(outputs, CHECKLIST).groupBy("_parent_index").count()
    )
    joined_df = left_join(deduped_df, room_counts, {"_index": "_parent_index"})
    return joined_df.select(
        "_index",
        "list_id",
        "site_id",
        "_uuid",
        F.zeroifnull("count").alias("rooms_left"),
    )


def room_flag_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room rows matching each flag, marking the oldest and latest in each sheet."""
    candidates = find_child_candidates(
        _read_flags(spark, data_dir), read_rooms(spark, data_dir), CHECKLIST
    )
    return candidates.select(
        "flag_id", SHEET, "_index", *CHECKLIST.room_slot, "is_oldest", "is_latest"
    )


def apply_room_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run stage four from review flags: delete the oldest entry of each flagged room and write both sheets.

    Flags are not verified, so the entry is deleted even if it is the room's only one.
    """
    target_dir = resolve_output_dir(spark, "apply_room_flags", data_dir, output_dir)
    sheets = read_room_sheets(spark, data_dir)
    flagged_slots = checkpoint(_read_flags(spark, data_dir).drop("flag_id").distinct())
    oldest = room_ops.find_oldest_entries(
        room_ops.stack_rooms(sheets, CHECKLIST), flagged_slots, CHECKLIST
    )
    outputs = write_bundle(
        room_ops.remove_entries(sheets, oldest, CHECKLIST), target_dir
    )
    return room_ops.stack_rooms(outputs, CHECKLIST).select(
        SHEET, "_index", "site_id", "_parent_index", ROOM_NUMBER
    )


def _read_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    flags_df = get_flagged_slots(
        read_table(spark, data_dir, "room_flags"), "index_list", CHECKLIST
    )
    return flags_df.select("flag_id", *CHECKLIST.room_slot)
