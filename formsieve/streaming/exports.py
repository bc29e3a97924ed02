"""Streaming ingestion of spreadsheet exports from a watched directory."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from formsieve.checklist import CHECKLIST, EXPORT_SCHEMAS
from formsieve.operators.reshape import stack_tables
from formsieve.plans.workbooks import ARCHIVE_TABLE, REJECTED_FILES
from formsieve.sources import files
from formsieve.sources.export_folder import ExportFolder, write_folder
from formsieve.sources.keyed_table import append_batch, read_batches
from formsieve.sources.scratch import resolve_state_dir
from formsieve.sources.tables import Bundle, read_table, run_concurrently, write_table
from formsieve.sources.workbooks import (
    FILE_ID,
    FILE_NAME,
    load_exports,
    restore_file_names,
)
from formsieve.sources.xlsx_reader import EMPTY_FILE
from formsieve.spec import SHEET
from formsieve.streaming.replay import RUNS, select_delivery
from formsieve.streaming.running import run_available_now, for_each_batch, work_path


def ingest_export_stream(
    inbox: ExportFolder,
    schemas: Mapping[str, StructType],
    folder: str,
    files_per_batch: int = 10_000,
) -> DataStreamWriter:
    """Append the typed rows of each new file in ``inbox`` to one table per sheet, exactly once.

    Files that cannot be opened are recorded in ``rejected_files`` with the reason, without failing the stream.
    """

    def process_batch(batch: Bundle, batch_id: int) -> None:
        loaded = load_exports(
            batch["exports"], schemas, inbox.archive, work_path(folder, "decoded")
        )
        tables = {name: loaded.sheet(name) for name in schemas} | {
            REJECTED_FILES: loaded.rejected()
        }
        writes = {
            name: partial(append_batch, df, files.join(folder, name), batch_id)
            for name, df in tables.items()
        }
        run_concurrently(inbox.spark, writes)

    return for_each_batch(
        {"exports": inbox.stream(files_per_batch)}, process_batch, folder
    )


def reject_empty_files(inbox: ExportFolder, folder: str) -> None:
    """Record zero-byte files, which never appear in a micro-batch, in ``rejected_files``.

    This lists the whole inbox, so call it after a run or on a separate schedule.
    """
    empty_files_df = inbox.empty_files().select(
        FILE_ID, FILE_NAME, F.lit(EMPTY_FILE).alias("reason")
    )
    write_table(
        restore_file_names(empty_files_df, inbox.archive),
        files.join(folder, REJECTED_FILES),
        "empty",
    )


def stream_ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archived exports through a watched directory and summarise the loaded rows per file and sheet."""
    folder = resolve_state_dir(spark, "stream_ingest_workbooks", data_dir, output_dir)
    inbox = ExportFolder(
        spark, files.join(folder, "inbox"), read_table(spark, data_dir, ARCHIVE_TABLE)
    )
    for delivery_ids in RUNS:
        file_counts = [
            write_folder(select_delivery(inbox.archive, delivery_id), inbox.path)
            for delivery_id in delivery_ids
        ]
        run_available_now(
            spark,
            [ingest_export_stream(inbox, EXPORT_SCHEMAS, folder, max(*file_counts, 1))],
        )
    reject_empty_files(inbox, folder)

    file_id_field = StructField(FILE_ID, LongType())
    tables = {
        name: read_batches(
            spark, files.join(folder, name), StructType([file_id_field, *schema])
        )
        for name, schema in EXPORT_SCHEMAS.items()
    }
    ingested_df = stack_tables(tables, SHEET)
    return ingested_df.groupBy(FILE_ID, SHEET, "site_id").agg(
        F.count("*").alias("rows_loaded"),
        F.count_distinct(F.coalesce(CHECKLIST.uuid, CHECKLIST.parent_uuid)).alias(
            "uuid_count"
        ),
        F.max(
            F.coalesce(CHECKLIST.submission_time, CHECKLIST.parent_submission_time)
        ).alias("last_upload"),
    )
