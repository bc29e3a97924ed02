"""Incremental table updates for submissions that later exports insert, update or delete.

Each job persists its table as a :class:`~formsieve.sources.keyed_table.KeyedTable` and then writes only
the changed rows. Changes are merged by key, so applying them is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formsieve.checklist import CHECKLIST, VISIT_KEY
from formsieve.functions.columns import col
from formsieve.functions.hashing import hash_bucket
from formsieve.operators import edits as edit_ops
from formsieve.operators.edits import CHANGE_KIND, EDIT_ID, IS_DELETED, AffectedGroups
from formsieve.operators.joins import inner_join
from formsieve.operators.reshape import stack_tables
from formsieve.operators.submissions import (
    keep_latest,
    label_submissions,
    submission_report,
)
from formsieve.plans.inputs import read_checklists
from formsieve.plans.stages import cascaded_rooms
from formsieve.sources import files
from formsieve.sources.keyed_table import KeyedTable
from formsieve.sources.scratch import checkpoint, resolve_state_dir
from formsieve.sources.tables import read_sheets, read_table, run_concurrently
from formsieve.spec import SHEET, FormSpec

EDITS_TABLE = "checklist_edits"


def merge_edits(table: KeyedTable, edits: DataFrame, spec: FormSpec) -> None:
    """Upsert a batch of edits into a table initialised with :func:`~formsieve.operators.edits.init_edit_state`."""
    table.merge(edit_ops.get_upsert_rows(table.read(), edits, spec))


def refresh_cleaned(
    table: KeyedTable, groups: AffectedGroups, spec: FormSpec
) -> DataFrame:
    """Incrementally update the cleaned submissions table and return the changes."""
    changes = checkpoint(edit_ops.diff_cleaned_submissions(groups, spec))
    table.merge(
        changes.filter("is_kept").drop(CHANGE_KIND, "is_kept"),
        removals=changes.filter("NOT is_kept"),
    )
    return changes


def refresh_report(
    table: KeyedTable, groups: AffectedGroups, spec: FormSpec
) -> DataFrame:
    """Incrementally update the submission report table and return the changes."""
    changes = checkpoint(edit_ops.diff_submission_report(groups, spec))
    table.merge(
        changes.filter("after IS NOT NULL").select("after.*"),
        removals=changes.filter("after IS NULL"),
    )
    return changes


def refresh_rooms(
    table: KeyedTable, raw_rooms: DataFrame, parent_changes: DataFrame, spec: FormSpec
) -> DataFrame:
    """Cascade the deletes and restores in ``parent_changes`` to a room table and return the affected rows."""
    changes = checkpoint(inner_join(raw_rooms, parent_changes, spec.parent_link))
    is_restored = col(CHANGE_KIND) == "restored"
    table.merge(
        changes.filter(is_restored).drop(CHANGE_KIND),
        removals=changes.filter(~is_restored),
    )
    return changes


def upsert_checklist_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert edits into the checklists table in batches and return the non-deleted rows.

    Pass the ``output_dir`` of a previous or interrupted run to resume from its saved state.
    """
    state_dir = resolve_state_dir(spark, "upsert_checklist_edits", data_dir, output_dir)
    table = KeyedTable(spark, files.join(state_dir, CHECKLIST.sheet), CHECKLIST.row_id)
    if not table.exists():
        table.replace(edit_ops.init_edit_state(read_checklists(spark, data_dir)))
    edits = read_table(spark, data_dir, EDITS_TABLE)
    for batch in range(batches):
        merge_edits(
            table, edits.filter(hash_bucket([EDIT_ID], batches) == batch), CHECKLIST
        )
    return table.read().filter(f"NOT {IS_DELETED}").drop(IS_DELETED)


def refresh_cleaned_checklists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply edits to the cleaned checklists and return the changes, including superseded rows that are restored."""
    state_dir = resolve_state_dir(
        spark, "refresh_cleaned_checklists", data_dir, output_dir
    )
    checklists = read_checklists(spark, data_dir)
    table = KeyedTable(spark, files.join(state_dir, CHECKLIST.sheet), CHECKLIST.row_id)
    table.replace(keep_latest(checklists, CHECKLIST))
    changes = refresh_cleaned(
        table, _load_affected_groups(checklists, data_dir), CHECKLIST
    )
    return label_submissions(changes, CHECKLIST).select(
        "_index", CHANGE_KIND, *VISIT_KEY
    )


def refresh_audit_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the submission report after edits and return the added, changed and removed groups."""
    state_dir = resolve_state_dir(spark, "refresh_audit_report", data_dir, output_dir)
    checklists = read_checklists(spark, data_dir)
    table = KeyedTable(spark, files.join(state_dir, "submission_report"), VISIT_KEY)
    table.replace(submission_report(checklists, CHECKLIST))
    changes = refresh_report(
        table, _load_affected_groups(checklists, data_dir), CHECKLIST
    )

    diff_columns = ["submissions", "indexes", "col_discrep"]
    changed_groups = changes.filter(
        " OR ".join(f"NOT before.{name} <=> after.{name}" for name in diff_columns)
    )
    diff_exprs = (
        f"{state}.{name} AS {name}_{state}"
        for name in diff_columns
        for state in ("before", "after")
    )
    return changed_groups.selectExpr(*VISIT_KEY, *diff_exprs).fillna(
        0, ["submissions_before", "submissions_after"]
    )


def refresh_room_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cascade submission edits to the room tables and return the removed and restored rows."""
    state_dir = resolve_state_dir(spark, "refresh_room_cascade", data_dir, output_dir)
    tables = read_sheets(spark, data_dir, CHECKLIST)
    cascaded = cascaded_rooms(tables, CHECKLIST)
    parent_changes = checkpoint(
        edit_ops.diff_cascade_deletes(
            _load_affected_groups(tables[CHECKLIST.sheet], data_dir), CHECKLIST
        )
    )

    def refresh_sheet(sheet: str) -> DataFrame:
        table = KeyedTable(spark, files.join(state_dir, sheet), CHECKLIST.row_id)
        table.replace(cascaded[sheet])
        return refresh_rooms(table, tables[sheet], parent_changes, CHECKLIST)

    changes = run_concurrently(
        spark, {sheet: partial(refresh_sheet, sheet) for sheet in cascaded}
    )
    return stack_tables(changes, SHEET).select(
        SHEET, "_index", "site_id", "_parent_index", CHANGE_KIND
    )


def edit_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the answers changed by each edit, with old and new values."""
    edits = read_table(spark, data_dir, EDITS_TABLE)
    change_log = edit_ops.build_change_log(
        read_checklists(spark, data_dir), edits, CHECKLIST, ["edited_at"]
    )
    return change_log.select(
        EDIT_ID,
        "column_name",
        "_index",
        "edited_at",
        CHANGE_KIND,
        "old_value",
        "new_value",
    )


def _load_affected_groups(checklists: DataFrame, data_dir: str) -> AffectedGroups:
    return edit_ops.find_affected_groups(
        checklists,
        read_table(checklists.sparkSession, data_dir, EDITS_TABLE),
        CHECKLIST,
    )
