"""Publish the cleaned dataset for downstream readers, atomically replacing the previous version."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formsieve.checklist import CHECKLIST
from formsieve.operators.differences import table_changes
from formsieve.operators.edits import apply_dataset_edits
from formsieve.operators.reshape import stack_tables
from formsieve.operators.rooms import keep_latest_entries
from formsieve.plans import stages
from formsieve.sources.publishing import find_version
from formsieve.sources.scratch import resolve_output_dir
from formsieve.sources.tables import (
    Bundle,
    draft_bundle,
    read_bundle,
    read_table,
    run_concurrently,
)
from formsieve.spec import FormSpec


def publish_cleaned_dataset(
    tables: Mapping[str, DataFrame],
    publish_dir: str,
    spec: FormSpec = CHECKLIST,
    edits: DataFrame | None = None,
) -> Bundle:
    """Apply any ``edits``, clean the dataset, and publish it as the current version in ``publish_dir``.

    Keeps the latest upload per visit and the latest entry for each of that submission's rooms. Output columns match
    the input. If any write fails, the error propagates to the caller and readers still see the complete previous
    version. No cleanup is needed before the next run. See :mod:`formsieve.sources.publishing`.
    """
    stages.validate_dataset(tables, spec)
    cleaned = stages.clean_sheets(
        tables if edits is None else apply_dataset_edits(tables, edits, spec), spec
    )
    with draft_bundle(tables[spec.sheet].sparkSession, publish_dir) as draft:
        # Write submissions before the largest tables to fail fast on bad submissions or storage errors.
        draft.write({spec.sheet: cleaned[spec.sheet]})
        draft.write(
            keep_latest_entries(cleaned, spec)
            | {name: tables[name] for name in spec.other_sheets}
        )
    return draft.published()


def get_changes_since(
    spark: SparkSession,
    publish_dir: str,
    spec: FormSpec = CHECKLIST,
    version: str | None = None,
) -> DataFrame:
    """Return the row-level diff per ``sheet`` between an earlier version and the current one in ``publish_dir``.

    Defaults to the most recently replaced version. Rolling back to that version would undo these changes.
    """
    version_path, names = find_version(spark, publish_dir, version)
    previous = read_bundle(spark, version_path, names)
    current = read_bundle(spark, publish_dir, names)
    diff_tasks = {
        name: partial(table_changes, previous[name], current[name], spec.row_id)
        for name in names
    }
    return stack_tables(run_concurrently(spark, diff_tasks), "sheet")


def list_republished_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dataset before and after applying edits, and return the added, removed and changed rows."""
    publish_dir = resolve_output_dir(
        spark, "list_republished_changes", data_dir, output_dir
    )
    tables = read_bundle(spark, data_dir, CHECKLIST.all_sheets)
    publish_cleaned_dataset(tables, publish_dir)
    publish_cleaned_dataset(
        tables, publish_dir, edits=read_table(spark, data_dir, "checklist_edits")
    )
    return get_changes_since(spark, publish_dir).select(
        "sheet", *CHECKLIST.row_id, "change_kind", "changed_columns"
    )
