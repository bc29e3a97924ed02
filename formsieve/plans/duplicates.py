"""Duplicate submission analysis and alternatives to keep-latest deduplication."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsieve.checklist import (
    ANSWER_COLUMNS,
    CHECKLIST,
    LONG_FORM,
    PLOTTED_YEARS,
    VISIT_KEY,
    WARD_COLUMNS,
)
from formsieve.functions.columns import col
from formsieve.functions.comparing import count_differences
from formsieve.functions.dates import seconds_between, week_midpoint
from formsieve.operators.audit import audit_duplicates, index_list
from formsieve.operators.components import build_group_edges, with_component
from formsieve.operators.groups import (
    find_duplicate_rows,
    recency_rank,
    with_group_aggregates,
)
from formsieve.operators.joins import inner_join
from formsieve.operators.resolve import KEPT, SUPERSEDED, merge_answers
from formsieve.operators.review import ITEM_NO, parse_listed_ids
from formsieve.operators.sorting import number_rows
from formsieve.operators.submissions import (
    mark_superseded_submissions,
    keep_earliest,
    submission_report,
)
from formsieve.plans.inputs import read_checklists, read_labelled
from formsieve.sources.scratch import checkpoint
from formsieve.sources.tables import read_submissions, read_table
from formsieve.spec import UPLOAD_TIME, VISIT_DAY


def audit_long_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stage 1 audit on the wide version of the form, resolving the compared columns at runtime."""
    return submission_report(read_submissions(spark, data_dir, LONG_FORM), LONG_FORM)


def duplicate_submission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all submissions with a duplicate ward and day, numbered by week and ward for review."""
    checklists = read_labelled(spark, data_dir).select(
        "_index", "_uuid", *VISIT_KEY, *ANSWER_COLUMNS
    )
    duplicates = find_duplicate_rows(checklists, VISIT_KEY, row_id=["_index"])
    with_week = duplicates.withColumn(
        "week_visit_mid", week_midpoint(VISIT_DAY, PLOTTED_YEARS)
    )
    numbered = number_rows(
        with_week, ["week_visit_mid", *WARD_COLUMNS, "_index"], "sort_position"
    )
    return numbered.select(
        "_index",
        "_uuid",
        *VISIT_KEY,
        "week_visit_mid",
        "submissions",
        "sort_position",
        *ANSWER_COLUMNS,
    )


def superseded_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission dropped by deduplication, with its replacement, reason and changed answer count."""
    checklists = read_checklists(spark, data_dir).withColumn(
        "answers", F.struct(*ANSWER_COLUMNS)
    )
    flagged = mark_superseded_submissions(
        checklists, CHECKLIST, ["_uuid"], kept_columns=[UPLOAD_TIME, "answers"]
    )
    kept_time = col(KEPT)[UPLOAD_TIME]
    reason = F.when(kept_time.eqNullSafe(col(UPLOAD_TIME)), "tie").when(
        F.isnull(UPLOAD_TIME), "no_time"
    )
    superseded = flagged.filter(SUPERSEDED).withColumn(
        "kept_answers", col(KEPT)["answers"]
    )
    return superseded.select(
        "_index",
        "_uuid",
        *VISIT_KEY,
        UPLOAD_TIME,
        col(KEPT)["_index"].alias("kept_index"),
        kept_time.alias("kept_upload_time"),
        reason.otherwise("older").alias("reason"),
        count_differences("answers", "kept_answers", ANSWER_COLUMNS).alias(
            "changed_answers"
        ),
    )


def keep_earliest_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest upload per ward and day, preserving the visit as originally reported."""
    return keep_earliest(read_checklists(spark, data_dir), CHECKLIST)


def merge_duplicate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest upload per ward and day, filling null answers from its superseded duplicates."""
    checklists = read_labelled(spark, data_dir)
    return merge_answers(
        checklists,
        VISIT_KEY,
        UPLOAD_TIME,
        "_index",
        ANSWER_COLUMNS,
        ids=["_index", "_uuid"],
    )


def audit_reused_uuids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report UUIDs submitted more than once. Copies with different visit keys can all survive deduplication."""
    flagged = mark_superseded_submissions(
        read_checklists(spark, data_dir), CHECKLIST, ["_uuid"]
    )
    submissions = checkpoint(flagged.filter("_uuid IS NOT NULL").drop(UPLOAD_TIME))
    # Each visit key has exactly one kept submission, so counting distinct kept indexes counts the keys.
    uuid_counts = submissions.groupBy("_uuid").agg(
        F.count("*").alias("copies"),
        F.count_distinct(f"{KEPT}._index").alias("visit_keys"),
        F.count_if(~col(SUPERSEDED)).alias("kept_copies"),
    )
    duplicates = inner_join(
        submissions, checkpoint(uuid_counts.filter("copies > 1")), ["_uuid"]
    )
    group_keys = ["_uuid", "visit_keys", "kept_copies"]
    return audit_duplicates(
        duplicates, group_keys, [index_list("_index")], VISIT_KEY, ["_index"]
    ).selectExpr(
        "_uuid",
        "submissions",
        "indexes",
        "visit_keys",
        "col_discrep AS key_discrep",
        "kept_copies",
    )


def midnight_duplicates(
    spark: SparkSession, data_dir: str, max_gap_seconds: int = 3 * 3600
) -> DataFrame:
    """Find likely duplicates that have different visit keys because they fall on either side of midnight.

    Consecutive visits that span midnight are always the last of one day and the first of a later day.
    Aggregating to those two limits each ward's window partition to one row per day, regardless of duplicates.
    """
    visit = F.struct("visit_time", "_index", *ANSWER_COLUMNS)
    visits = read_labelled(spark, data_dir).dropna(subset=VISIT_KEY)
    daily_bounds = visits.groupBy(*VISIT_KEY).agg(
        F.min(visit).alias("first"), F.max(visit).alias("last")
    )
    with_previous = daily_bounds.withColumn(
        "previous",
        F.lag("last").over(Window.partitionBy(*WARD_COLUMNS).orderBy(VISIT_DAY)),
    )
    gap_seconds = seconds_between(
        col("previous")["visit_time"], col("first")["visit_time"]
    )
    return with_previous.filter(gap_seconds <= max_gap_seconds).select(
        "first._index",
        *VISIT_KEY,
        col("previous")["_index"].alias("previous_index"),
        gap_seconds.cast("bigint").alias("gap_seconds"),
        count_differences("first", "previous", ANSWER_COLUMNS).alias("changed_answers"),
    )


def cluster_duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster submissions that share a visit key, UUID or review list, and flag the latest per cluster as kept.

    Each visit key is first collapsed into one node, so the iterative connected components step only
    processes edges between keys.
    """
    submissions = read_labelled(spark, data_dir).select(
        "_index", "_uuid", UPLOAD_TIME, *VISIT_KEY
    )
    with_visit_id = with_group_aggregates(
        submissions, VISIT_KEY, {"visit": F.min("_index")}, row_id=["_index"]
    )
    visits = checkpoint(with_visit_id.drop(*VISIT_KEY))

    review_lists = read_table(spark, data_dir, "review_lists").select(
        "list_id", "index_list"
    )
    review_items = inner_join(
        parse_listed_ids(review_lists, "index_list", "_index"), visits, ["_index"]
    )
    edges = [
        build_group_edges(
            visits.filter("_uuid IS NOT NULL"), ["_uuid"], "visit", row_id=["_index"]
        ),
        build_group_edges(review_items, ["list_id"], "visit", row_id=[ITEM_NO]),
    ]
    members = with_component(visits, "visit", edges, "cluster_id")
    aggregates = {
        "cluster_size": F.count("*"),
        KEPT: F.max_by("_index", recency_rank(UPLOAD_TIME, "_index")),
    }
    clusters = with_group_aggregates(
        members, ["cluster_id"], aggregates, row_id=["_index"]
    )
    return clusters.selectExpr(
        "_index", "cluster_id", "cluster_size", f"_index = {KEPT} AS is_kept"
    )
