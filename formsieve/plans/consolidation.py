"""Consolidate an archive of overlapping exports into one deduplicated dataset.

Row ids restart in every file, so submissions are identified across files by site and server-assigned id.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import CHECKLIST, EXPORT_SCHEMAS
from formsieve.functions.columns import col
from formsieve.operators.groups import distinct_keep_last, with_group_aggregates
from formsieve.operators.reshape import stack_tables
from formsieve.operators.rooms import keep_latest_entries
from formsieve.plans.stages import clean_sheets
from formsieve.plans.workbooks import REJECTED_FILES, read_archive
from formsieve.sources import files
from formsieve.sources.scratch import new_scratch_dir, resolve_output_dir, stash
from formsieve.sources.tables import write_bundle, write_table
from formsieve.sources.workbooks import FILE_ID, SHEET_ROW, load_exports
from formsieve.spec import SHEET

SUBMISSION_ID = "submission_id"

_CROSS_FILE_SPEC = replace(
    CHECKLIST,
    scope=["site_id"],
    account=(),
    index=SUBMISSION_ID,
    parent_index=SUBMISSION_ID,
)


def consolidate_export_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all exports into one dataset, deduplicating submissions and rooms within and across files.

    For each sheet, a submission's rows come from the latest file that contains any. The job then keeps the latest
    upload per ward and date, and the latest entry per room. Writes the ``final`` and ``rows_without_id`` bundles
    and the ``rejected_files`` table, and returns the lineage of each final row.
    """
    spec = _CROSS_FILE_SPEC
    output_path = resolve_output_dir(
        spark, "consolidate_export_archive", data_dir, output_dir
    )
    exports = load_exports(read_archive(spark, data_dir), EXPORT_SCHEMAS)
    write_table(exports.rejected(), output_path, REJECTED_FILES)
    id_cols = {
        name: "_id" if name == spec.sheet else "_submission__id"
        for name in spec.all_sheets
    }
    typed_sheets = {
        name: exports.sheet(name, ["exported_at"]).withColumn(
            SUBMISSION_ID, col(id_cols[name])
        )
        for name in id_cols
    }
    staged = write_bundle(typed_sheets, new_scratch_dir(spark, "sheets"))

    has_id = F.isnotnull(SUBMISSION_ID)
    rows_without_id = {
        name: staged[name]
        .filter(~has_id)
        .withColumn("reason", F.lit(f"no {id_cols[name]}"))
        for name in id_cols
    }
    write_bundle(rows_without_id, files.join(output_path, "rows_without_id"))

    latest_sheets = {
        name: _keep_latest_export(staged[name].filter(has_id))
        for name in id_cols
        if name != spec.sheet
    }
    export_order = F.struct("exported_at", FILE_ID, SHEET_ROW)
    latest_sheets[spec.sheet] = stash(
        distinct_keep_last(staged[spec.sheet].filter(has_id), spec.row_id, export_order)
    )
    final = latest_sheets | clean_sheets(latest_sheets, spec)
    final |= keep_latest_entries(final, replace(spec, index=SHEET_ROW))
    written = write_bundle(
        {name: df.drop("exported_at") for name, df in final.items()},
        files.join(output_path, "final"),
    )
    return stack_tables(written, SHEET).select(FILE_ID, SHEET, SHEET_ROW, *spec.row_id)


def _keep_latest_export(rooms: DataFrame) -> DataFrame:
    """Keep each submission's room rows from the latest export that contains any.

    Structs compare field by field with nulls first, so a file with no export time counts as the oldest.
    """
    export_order = F.struct("exported_at", FILE_ID)
    with_latest = with_group_aggregates(
        rooms,
        _CROSS_FILE_SPEC.row_id,
        {"newest": F.max(export_order)},
        row_id=[FILE_ID, SHEET_ROW],
    )
    return with_latest.filter(col("newest")[FILE_ID] == col(FILE_ID)).drop("newest")
