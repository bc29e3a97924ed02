"""Jobs that run the hygiene checklist cleaning workflow, by stage or end to end.

Each job overwrites its previous output and returns a result read back from the written tables.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import CHECKLIST
from formsieve.functions.columns import require_columns
from formsieve.functions.parsing import as_timestamp
from formsieve.operators import rooms as room_ops
from formsieve.operators.reshape import stack_tables
from formsieve.plans import stages
from formsieve.plans.inputs import read_checklists
from formsieve.sources.scratch import resolve_output_dir, stash
from formsieve.sources.tables import (
    extend_bundle,
    read_sheets,
    write_bundle,
    write_table,
)
from formsieve.spec import ROOM_NUMBER, SHEET


def audit_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage one: report the submissions for each ward and day, and the columns in which they differ.

    Writes ``submission_duplicates`` and ``submission_report``, and returns the latter.
    """
    output_path = resolve_output_dir(spark, "audit_submissions", data_dir, output_dir)
    reports = stages.submission_reports(read_checklists(spark, data_dir), CHECKLIST)
    return write_bundle(reports, output_path)["submission_report"]


def clean_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage two: write the latest upload for each ward and day, unchanged and in sheet order."""
    output_path = resolve_output_dir(spark, "clean_submissions", data_dir, output_dir)
    deduplicated = stages.deduplicate_submissions(
        read_checklists(spark, data_dir), CHECKLIST
    )
    return write_table(deduplicated, output_path, CHECKLIST.sheet)


def cascade_room_deletes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage two: write both room sheets without the rows of superseded submissions, and return their link columns."""
    output_path = resolve_output_dir(
        spark, "cascade_room_deletes", data_dir, output_dir
    )
    written = write_bundle(
        stages.cascaded_rooms(read_sheets(spark, data_dir, CHECKLIST), CHECKLIST),
        output_path,
    )
    link_columns = [
        "_index",
        "site_id",
        "_parent_index",
        "_submission__id",
        "_submission__uuid",
    ]
    return stack_tables(written, SHEET).select(SHEET, *link_columns)


def publish_extended_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four original sheets, plus the three cleaned sheets with submission times parsed as timestamps.

    Returns an inventory of the written bundle per table and site.
    """
    output_path = resolve_output_dir(
        spark, "publish_extended_bundle", data_dir, output_dir
    )
    tables = read_sheets(spark, data_dir, CHECKLIST, CHECKLIST.all_sheets)
    cleaned, time_columns = {}, {}
    for sheet, table in stages.clean_sheets(tables, CHECKLIST).items():
        time_column = (
            CHECKLIST.submission_time
            if sheet == CHECKLIST.sheet
            else CHECKLIST.parent_submission_time
        )
        cleaned[f"{sheet}_cleaned"] = table.withColumn(
            time_column, as_timestamp(table.schema[time_column])
        )
        time_columns[f"{sheet}_cleaned"] = time_column

    inventory_inputs = {
        name: table.selectExpr(
            "site_id", "_index", f"{time_columns.get(name, 'NULL')} AS uploaded"
        )
        for name, table in extend_bundle(tables, cleaned, output_path).items()
    }
    return (
        stack_tables(inventory_inputs, "table_name")
        .groupBy("table_name", "site_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("_index").alias("first_index"),
            F.max("_index").alias("last_index"),
            F.max("uploaded").alias("last_upload"),
        )
    )


def audit_rooms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage three: report each room and day remaining after the cascade delete, with any conflicting answers.

    Writes ``room_duplicates`` and ``room_report``, and returns the latter.
    """
    output_path = resolve_output_dir(spark, "audit_rooms", data_dir, output_dir)
    rooms = room_ops.stack_remaining_rooms(
        read_sheets(spark, data_dir, CHECKLIST), CHECKLIST
    )
    return write_bundle(stages.room_reports(rooms, CHECKLIST), output_path)[
        "room_report"
    ]


def clean_rooms_drop_oldest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage four: after the cascade delete, drop the oldest entry of each room duplicated within a submission.

    A room with three entries keeps two. Writes both room sheets and lists the remaining rows.
    """
    output_path = resolve_output_dir(
        spark, "clean_rooms_drop_oldest", data_dir, output_dir
    )
    tables = read_sheets(spark, data_dir, CHECKLIST)
    to_delete = stash(
        room_ops.find_entries_to_delete(
            tables, room_ops.compute_parent_status(tables, CHECKLIST), CHECKLIST
        )
    )
    return _list_rooms(
        write_bundle(room_ops.remove_entries(tables, to_delete, CHECKLIST), output_path)
    )


def clean_rooms_keep_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage four: after the cascade delete, keep only the latest entry of each room within a submission.

    Writes both room sheets and lists the remaining rows.
    """
    output_path = resolve_output_dir(
        spark, "clean_rooms_keep_latest", data_dir, output_dir
    )
    cascaded = stages.cascaded_rooms(read_sheets(spark, data_dir, CHECKLIST), CHECKLIST)
    return _list_rooms(
        write_bundle(room_ops.keep_latest_entries(cascaded, CHECKLIST), output_path)
    )


def clean_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: str = stages.RoomPolicy.DROP_OLDEST,
) -> DataFrame:
    """Run the full workflow, writing all four reports, the cleaned sheets and the final dataset.

    Returns the ids of every row of the final dataset. See :func:`formsieve.plans.stages.run_workflow`.
    """
    output_path = resolve_output_dir(spark, "clean_dataset", data_dir, output_dir)
    tables = read_sheets(spark, data_dir, CHECKLIST, CHECKLIST.all_sheets)
    for name in CHECKLIST.other_sheets:
        require_columns(
            tables[name].columns,
            ["_index", "site_id", "_parent_index", "_submission__uuid"],
            name,
        )
    return select_final_ids(stages.run_workflow(tables, CHECKLIST, output_path, policy))


def select_final_ids(final_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the sheet name, ids and parent link of every row in a dataset."""
    uuid_expr = "coalesce(_uuid, _submission__uuid) AS uuid"
    return stack_tables(final_tables, SHEET).selectExpr(
        SHEET, "_index", "site_id", "_parent_index", uuid_expr
    )


def _list_rooms(sheets: Mapping[str, DataFrame]) -> DataFrame:
    rooms = room_ops.stack_rooms(sheets, CHECKLIST)
    return rooms.select(
        SHEET, "_index", "site_id", "_parent_index", "hospital", "unit", ROOM_NUMBER
    )
