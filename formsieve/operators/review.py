"""Data cleaning driven by a report, which may have been edited or created manually."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsieve.functions.columns import col, quote_columns
from formsieve.functions.parsing import first_whole_number, to_integer
from formsieve.operators.groups import recency_rank, with_group_aggregates
from formsieve.operators.joins import anti_join, inner_join, prune_to_batch_keys
from formsieve.operators.reshape import LIST_SEPARATOR, split_rows, union_by_name
from formsieve.operators.submissions import label_submissions
from formsieve.sources.scratch import stash
from formsieve.spec import SHEET, UPLOAD_TIME, FormSpec

ITEM_NO = "item_no"


def parse_listed_ids(report_df: DataFrame, column: str, index: str) -> DataFrame:
    """Explode ``column`` into one row per item containing a number, with its ``item_no`` and the id as ``index``."""
    items_df = split_rows(report_df, column, ITEM_NO).withColumnRenamed(column, index)
    return items_df.withColumn(index, first_whole_number(index)).filter(
        F.isnotnull(col(index))
    )


def expand_report(
    report_df: DataFrame, column: str, submissions_df: DataFrame, spec: FormSpec
) -> DataFrame:
    """Explode report rows that list multiple items, and join each item to the submission it references."""
    items_df = parse_listed_ids(
        report_df.filter(col(column).rlike(LIST_SEPARATOR)), column, spec.index
    )
    return inner_join(items_df, submissions_df, spec.row_id)


def deduplicate_by_lists(
    lists_df: DataFrame,
    list_id: str,
    column: str,
    submissions_df: DataFrame,
    spec: FormSpec,
) -> tuple[DataFrame, DataFrame]:
    """Keep the latest upload in each list, or the first listed on a tie. Return the retained rows and superseded ids.

    Overlapping lists are applied independently. A submission is retained once per list in which it is the latest, with
    that ``list_id``, or once with a null ``list_id`` if unlisted. It counts as superseded if any list supersedes it.
    """
    index = col(spec.index)
    row_id = quote_columns(spec.row_id)
    uploads_df = label_submissions(submissions_df, spec).select(*row_id, UPLOAD_TIME)
    items_df = expand_report(
        lists_df.select(*quote_columns([*spec.scope, list_id, column])),
        column,
        uploads_df,
        spec,
    )
    latest_aggregate = {"__winner": F.max_by(index, recency_rank(UPLOAD_TIME, ITEM_NO))}
    with_latest_df = with_group_aggregates(
        items_df, [list_id], latest_aggregate, row_id=[ITEM_NO]
    )
    status_df = stash(
        with_latest_df.select(
            *row_id, F.when(index == col("__winner"), col(list_id)).alias(list_id)
        ).distinct()
    )

    unlisted_df = anti_join(
        submissions_df, status_df.select(*row_id).distinct(), spec.row_id
    )
    latest_df = inner_join(
        submissions_df, status_df.filter(F.isnotnull(col(list_id))), spec.row_id
    )
    return union_by_name([unlisted_df, latest_df]), status_df.filter(
        F.isnull(col(list_id))
    ).select(*row_id)


def get_flagged_slots(report_df: DataFrame, column: str, spec: FormSpec) -> DataFrame:
    """Return room report rows that show duplicates within a single submission, adding its id as the parent index."""
    duplicates_df = report_df.filter("submissions >= 2").withColumn(
        spec.parent_index, to_integer(column)
    )
    return duplicates_df.filter(F.isnotnull(col(spec.parent_index)))


def find_child_candidates(
    slots_df: DataFrame, rooms_df: DataFrame, spec: FormSpec
) -> DataFrame:
    """Join each row of ``slots_df`` to its room rows, flagging the oldest and latest row per sheet and slot."""
    index = col(spec.index)
    matched_df = prune_to_batch_keys(
        rooms_df.select(SHEET, index, *quote_columns(spec.room_slot)),
        slots_df,
        spec.room_slot,
    )
    bounds = {"is_oldest": F.min(index), "is_latest": F.max(index)}
    bounds_df = with_group_aggregates(
        matched_df, [SHEET, *spec.room_slot], bounds, row_id=[spec.index]
    )
    return inner_join(
        bounds_df.withColumns({name: col(name) == index for name in bounds}),
        slots_df,
        spec.room_slot,
    )
