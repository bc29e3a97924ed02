"""Checkpointed streaming sinks and a runner that processes all available data.

A streaming job is a function from streaming DataFrames and an output directory to stream writers, so the
caller chooses the source and trigger. The jobs use no watermark: forms can arrive weeks late or without a date
and must still be processed. State therefore grows with the number of keys and should be stored in RocksDB.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formsieve.functions.columns import col, quoted
from formsieve.operators.groups import row_struct
from formsieve.operators.reshape import union_by_name
from formsieve.session import unless_configured
from formsieve.sources import files
from formsieve.sources.keyed_table import KeyedTable
from formsieve.sources.tables import Bundle

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def upsert_into(updates_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the changed rows of a streaming aggregation into ``table`` on each micro-batch."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.merge(batch_df, batch=batch_id):
            # Force evaluation: Spark only commits aggregation state when it computes the batch, even on a retry.
            batch_df.write.format("noop").mode("append").save()

    return _with_checkpoint(
        updates_df.writeStream.outputMode("update").foreachBatch(merge_batch),
        table.path,
    )


def append_to(df: DataFrame, path: str) -> DataStreamWriter:
    """Append a stream to a Parquet table with exactly-once semantics."""
    return _with_checkpoint(df.writeStream.format("parquet").option("path", path), path)


def for_each_batch(
    streams: Mapping[str, DataFrame],
    process_batch: Callable[[Bundle, int], None],
    folder: str,
) -> DataStreamWriter:
    """Call ``process_batch`` with the new rows of all ``streams`` and the batch id.

    The streams run as a single query, so a retry sees exactly the same rows from each.
    """
    names = list(streams)
    combined_df = union_by_name(
        stream.select(row_struct(stream).alias(name))
        for name, stream in streams.items()
    )

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            {
                name: batch_df.filter(F.isnotnull(col(name))).select(
                    f"{quoted(name)}.*"
                )
                for name in names
            },
            batch_id,
        )

    return _with_checkpoint(
        combined_df.writeStream.foreachBatch(dispatch_batch), folder
    )


def work_path(folder: str, name: str) -> str:
    """Return the path for a stream's intermediate result. Each batch overwrites it, so results do not accumulate."""
    return files.join(folder, "work", name)


def run_available_now(spark: SparkSession, writers: Sequence[DataStreamWriter]) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    queries = []
    try:
        # A query copies the session's settings when it starts.
        with unless_configured(spark, STATE_STORE_SETTINGS):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _with_checkpoint(writer: DataStreamWriter, folder: str) -> DataStreamWriter:
    return writer.option("checkpointLocation", files.join(folder, "_progress"))
