"""Change data capture (CDC) for submissions.

An edit contains ``edit_id`` (higher is newer), ``is_deleted`` and the full new version of one submission.
Edits may be duplicated or arrive out of order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsieve.functions.columns import col, quote_columns, quoted
from formsieve.operators.groups import distinct_keep_last, row_struct, with_previous
from formsieve.operators.joins import (
    anti_join,
    bloom_anti_joins,
    left_join,
    prune_to_batch_keys,
    semi_join,
)
from formsieve.operators.reshape import union_by_name, unpivot_array
from formsieve.operators.resolve import SUPERSEDED
from formsieve.operators.rooms import cascade_delete_rooms
from formsieve.operators.submissions import (
    compared_columns,
    mark_superseded_submissions,
    label_submissions,
    submission_report,
    get_superseded_ids,
)
from formsieve.sources.scratch import checkpoint, stash
from formsieve.spec import FormSpec

EDIT_ID = "edit_id"
IS_DELETED = "is_deleted"
LAST_EDIT_ID = "last_edit_id"
CHANGE_KIND = "change_kind"


def get_latest_edits(edits: DataFrame, spec: FormSpec) -> DataFrame:
    """Return the latest edit for each submission."""
    return distinct_keep_last(edits, spec.row_id, EDIT_ID)


def apply_dataset_edits(
    tables: Mapping[str, DataFrame], edits: DataFrame, spec: FormSpec
) -> dict[str, DataFrame]:
    """Apply ``edits`` to the dataset, cascading submission deletes to their room rows."""
    submissions = tables[spec.sheet]
    latest_edits = stash(get_latest_edits(edits, spec))
    new_versions = latest_edits.filter(f"NOT {IS_DELETED}").select(
        *quote_columns(submissions.columns)
    )
    edited = stash(
        bloom_anti_joins([submissions], latest_edits, spec.row_id)[0].unionByName(
            new_versions
        )
    )
    return {
        **tables,
        spec.sheet: edited,
        **cascade_delete_rooms(tables, latest_edits.filter(IS_DELETED), spec),
    }


def init_edit_state(submissions: DataFrame) -> DataFrame:
    """Build the initial state table. Deleted rows will remain as tombstones so that stale edits are ignored."""
    return submissions.withColumns(
        {LAST_EDIT_ID: F.lit(None).cast("bigint"), IS_DELETED: F.lit(False)}
    )


def get_upsert_rows(state: DataFrame, edits: DataFrame, spec: FormSpec) -> DataFrame:
    """Return the rows to upsert into ``state``, skipping ``edits`` that are stale or already applied."""
    applied_edits = state.filter(F.isnotnull(LAST_EDIT_ID)).select(
        *quote_columns(spec.row_id), LAST_EDIT_ID
    )
    joined = left_join(
        get_latest_edits(edits, spec),
        prune_to_batch_keys(applied_edits, edits, spec.row_id),
        spec.row_id,
    )
    newer_edits = joined.filter(f"{LAST_EDIT_ID} IS NULL OR {EDIT_ID} > {LAST_EDIT_ID}")
    return newer_edits.withColumn(LAST_EDIT_ID, col(EDIT_ID)).select(
        *quote_columns(state.columns)
    )


@dataclass(frozen=True)
class AffectedGroups:
    """Submissions of the affected visit keys before and after a batch of edits, plus the deleted ids.

    Audit and cleaning results cannot change for other keys, so an incremental refresh recomputes only these rows.
    """

    before: DataFrame
    after: DataFrame
    deleted: DataFrame


def find_affected_groups(
    submissions: DataFrame, edits: DataFrame, spec: FormSpec
) -> AffectedGroups:
    """Find the groups that contain the old or new version of an edited submission."""
    columns = quote_columns(submissions.columns)
    latest_edits = checkpoint(get_latest_edits(edits, spec))
    new_versions = latest_edits.filter(f"NOT {IS_DELETED}").select(*columns)
    versions = semi_join(submissions, latest_edits, spec.row_id).unionByName(
        new_versions
    )
    affected = prune_to_batch_keys(
        label_submissions(submissions, spec),
        label_submissions(versions, spec),
        spec.visit_key,
    )
    before = checkpoint(affected.select(*columns))
    return AffectedGroups(
        before=before,
        after=anti_join(before, latest_edits, spec.row_id).unionByName(new_versions),
        deleted=latest_edits.filter(IS_DELETED).select(*quote_columns(spec.row_id)),
    )


def find_changed_rows(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose row differs between snapshots, with ``before`` and ``after`` structs (null if absent)."""
    snapshots = {"before": before, "after": after}
    combined = union_by_name(
        df.select(*quote_columns(keys), row_struct(df).alias(name))
        for name, df in snapshots.items()
    )
    paired = combined.groupBy(*quote_columns(keys)).agg(
        *(F.first(name, True).alias(name) for name in snapshots)
    )
    return paired.filter("NOT before <=> after")


def diff_cleaned_submissions(groups: AffectedGroups, spec: FormSpec) -> DataFrame:
    """Return the last known version of each submission added to, removed from or updated in the cleaned table.

    ``change_kind`` is added, restored, updated, superseded or deleted; ``is_kept`` is true for the first three.
    """
    columns = groups.before.columns
    before, after = (
        mark_superseded_submissions(snapshot, spec, columns).select(
            *quote_columns(columns), SUPERSEDED
        )
        for snapshot in (groups.before, groups.after)
    )
    was_kept, is_kept = (
        F.expr(f"{snapshot}.{SUPERSEDED} IS FALSE") for snapshot in ("before", "after")
    )
    change_kind = (
        F.when(was_kept & is_kept, "updated")
        .when(F.isnull("before"), "added")
        .when(F.isnull("after"), "deleted")
        .when(is_kept, "restored")
        .otherwise("superseded")
    )
    changes = find_changed_rows(before, after, spec.row_id).filter(was_kept | is_kept)
    classified = changes.withColumns(
        {
            "row": F.coalesce("after", "before"),
            CHANGE_KIND: change_kind,
            "is_kept": is_kept,
        }
    )
    return classified.select("row.*", CHANGE_KIND, "is_kept").drop(SUPERSEDED)


def diff_submission_report(groups: AffectedGroups, spec: FormSpec) -> DataFrame:
    """Return the changed rows of the submission report, in the format of :func:`find_changed_rows`."""
    return find_changed_rows(
        submission_report(groups.before, spec),
        submission_report(groups.after, spec),
        spec.visit_key,
    )


def diff_cascade_deletes(groups: AffectedGroups, spec: FormSpec) -> DataFrame:
    """Return the ids of submissions whose room rows are ``removed`` or ``restored``, as given by ``change_kind``."""
    removed_after = get_superseded_ids(groups.after, spec).unionByName(groups.deleted)
    changes = find_changed_rows(
        get_superseded_ids(groups.before, spec), removed_after, spec.row_id
    )
    return changes.selectExpr(
        *quote_columns(spec.row_id),
        f"IF(before IS NULL, 'removed', 'restored') AS {CHANGE_KIND}",
    )


def build_change_log(
    submissions: DataFrame,
    edits: DataFrame,
    spec: FormSpec,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per edit and changed compared column, with old and new string values and the edit's ``columns``.

    A deleted row or a missing previous version is treated as null in every column.
    """
    compared = compared_columns(submissions, spec)
    values_sql = "array({})".format(
        ", ".join(f"CAST({quoted(name)} AS string)" for name in compared)
    )
    id_columns = [EDIT_ID, *spec.row_id, *columns]

    edited_versions = edits.selectExpr(
        *quote_columns(id_columns),
        f"IF({IS_DELETED}, NULL, {values_sql}) AS new",
        "true AS is_edit",
    )
    original = prune_to_batch_keys(submissions, edits, spec.row_id)
    initial_versions = original.selectExpr(
        *quote_columns(spec.row_id), f"{values_sql} AS new", "false AS is_edit"
    )
    versions = union_by_name([edited_versions.distinct(), initial_versions])
    transitions = with_previous(
        versions, spec.row_id, ["is_edit", EDIT_ID], "new", "old"
    ).filter("is_edit")

    change_kind = (
        F.when(F.isnull("new"), "delete")
        .when(F.isnull("old"), "insert")
        .otherwise("update")
    )
    value_pairs = F.zip_with(
        F.coalesce("old", F.array()),
        F.coalesce("new", F.array()),
        lambda old, new: F.struct(old.alias("old_value"), new.alias("new_value")),
    )
    classified = transitions.withColumn(CHANGE_KIND, change_kind)
    cells = unpivot_array(
        classified,
        [*id_columns, CHANGE_KIND],
        value_pairs,
        compared,
        "column_name",
        "cell",
    )
    return (
        cells.select("*", "cell.*").drop("cell").filter("NOT old_value <=> new_value")
    )
