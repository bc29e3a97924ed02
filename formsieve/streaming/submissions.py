"""Streaming audit and cleaning of submissions, independent of arrival order and micro-batch boundaries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formsieve.checklist import (
    ANSWER_COLUMNS,
    CHECKLIST,
    EDIT_SCHEMA,
    TABLE_SCHEMAS,
    VISIT_KEY,
)
from formsieve.functions.columns import col
from formsieve.operators.audit import compare_groups, summarize_discrepancy_flags
from formsieve.operators.edits import EDIT_ID, IS_DELETED, LAST_EDIT_ID
from formsieve.operators.groups import distinct_keep_last, latest_per_group
from formsieve.operators.skew import deduplicate_skewed_stream
from formsieve.operators.submissions import compared_columns, label_submissions
from formsieve.sources import files
from formsieve.sources.keyed_table import KeyedTable
from formsieve.sources.scratch import resolve_state_dir
from formsieve.spec import UPLOAD_TIME, FormSpec
from formsieve.streaming.replay import replay
from formsieve.streaming.running import append_to, upsert_into

_CHECKLIST_SCHEMAS = {CHECKLIST.sheet: TABLE_SCHEMAS[CHECKLIST.sheet]}


def duplicate_groups(submissions: DataFrame, spec: FormSpec) -> DataFrame:
    """Return each duplicated visit key with its index range and the columns that have conflicting values."""
    compared_cols = compared_columns(submissions, spec)
    index_col = col(spec.index)
    labelled = label_submissions(submissions, spec)
    groups = compare_groups(
        labelled,
        spec.visit_key,
        compared_cols,
        first_index=F.min(index_col),
        last_index=F.max(index_col),
    )
    return summarize_discrepancy_flags(groups.filter("submissions > 1"), compared_cols)


def get_latest_submissions(submissions: DataFrame, spec: FormSpec) -> DataFrame:
    """Return the latest labelled submission per visit key, with a count of the ``superseded`` submissions."""
    labelled = label_submissions(submissions, spec)
    return latest_per_group(
        labelled, spec.visit_key, UPLOAD_TIME, spec.index, superseded=F.count("*") - 1
    )


def get_current_versions(edits: DataFrame, spec: FormSpec) -> DataFrame:
    """Return the latest edit per submission, including deletions, with a count of its distinct edits."""
    latest = distinct_keep_last(
        deduplicate_skewed_stream(edits, [EDIT_ID]),
        spec.row_id,
        EDIT_ID,
        edit_count=F.count("*"),
    )
    return latest.withColumnRenamed(EDIT_ID, LAST_EDIT_ID)


def write_deduplicated_submissions(
    submissions: DataFrame, spec: FormSpec, state_dir: str
) -> list[DataStreamWriter]:
    """Append the first row per uuid and visit key to ``passed``, and rows with a null uuid to ``without_uuid``."""
    has_uuid = F.isnotnull(col(spec.uuid))
    deduplicated = deduplicate_skewed_stream(
        label_submissions(submissions.filter(has_uuid), spec),
        [spec.uuid, *spec.visit_key],
    )
    return [
        append_to(deduplicated, files.join(state_dir, "passed")),
        append_to(submissions.filter(~has_uuid), files.join(state_dir, "without_uuid")),
    ]


def replay_checklists(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Replay checklists through a streaming aggregation, upsert into ``<state_dir>/current`` and return that table."""
    table = KeyedTable(spark, files.join(state_dir, "current"), keys)
    replay(
        spark,
        data_dir,
        _CHECKLIST_SCHEMAS,
        state_dir,
        lambda streams: [upsert_into(aggregate(streams[CHECKLIST.sheet]), table)],
    )
    return table.read()


def stream_audit_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live report of duplicate groups and their conflicting columns."""
    state_dir = resolve_state_dir(
        spark, "stream_audit_submissions", data_dir, output_dir
    )
    return replay_checklists(
        spark,
        data_dir,
        state_dir,
        lambda df: duplicate_groups(df, CHECKLIST),
        VISIT_KEY,
    )


def stream_keep_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the cleaned checklists, keeping the latest upload for each ward and visit day."""
    state_dir = resolve_state_dir(spark, "stream_keep_latest", data_dir, output_dir)
    latest = replay_checklists(
        spark,
        data_dir,
        state_dir,
        lambda df: get_latest_submissions(df, CHECKLIST),
        VISIT_KEY,
    )
    return latest.select(
        *VISIT_KEY, "_index", "_uuid", UPLOAD_TIME, *ANSWER_COLUMNS, "superseded"
    )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each form once on arrival and drop all resent duplicates, no matter how late they arrive."""
    state_dir = resolve_state_dir(spark, "stream_drop_resends", data_dir, output_dir)
    replay(
        spark,
        data_dir,
        _CHECKLIST_SCHEMAS,
        state_dir,
        lambda streams: write_deduplicated_submissions(
            streams[CHECKLIST.sheet], CHECKLIST, state_dir
        ),
    )
    return spark.read.parquet(files.join(state_dir, "passed")).select(
        "_uuid", *VISIT_KEY, "_index", "_submission_time"
    )


def stream_apply_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current state of each edited submission, handling late, duplicate and out-of-order edits."""
    state_dir = resolve_state_dir(spark, "stream_apply_edits", data_dir, output_dir)
    table = KeyedTable(spark, files.join(state_dir, "current"), CHECKLIST.row_id)
    replay(
        spark,
        data_dir,
        {"checklist_edits": EDIT_SCHEMA},
        state_dir,
        lambda streams: [
            upsert_into(
                get_current_versions(streams["checklist_edits"], CHECKLIST), table
            )
        ],
    )
    versions = label_submissions(table.read(), CHECKLIST)
    return versions.select(
        "_index",
        LAST_EDIT_ID,
        "edit_count",
        IS_DELETED,
        "_uuid",
        *VISIT_KEY,
        *ANSWER_COLUMNS
    )
