"""Replay stored tables through a streaming job to backfill its state before it goes live.

Rows are written to an inbox directory in three deliveries, in no particular order. The job is stopped
after the second and restarted from its checkpoint for the third, just as it is between scheduled runs.
New files can then be added to the same inbox.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from formsieve.functions.hashing import hash_bucket
from formsieve.session import shuffle_settings, unless_configured
from formsieve.sources import files
from formsieve.sources.tables import Bundle, find_table, read_bundle, run_concurrently
from formsieve.streaming.running import run_available_now

# Ids of the deliveries written before each run of the job.
RUNS = ((0, 1), (2,))

StreamingJob = Callable[[Bundle], Sequence[DataStreamWriter]]


def select_delivery(df: DataFrame, delivery_id: int) -> DataFrame:
    """Return the rows of one delivery. Each row is assigned to exactly one by hashing its first column."""
    return df.filter(hash_bucket(df.columns[:1], sum(map(len, RUNS))) == delivery_id)


def stream_table(
    spark: SparkSession, inbox: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files in ``inbox`` and its subdirectories as a stream."""
    reader = spark.readStream.schema(schema).options(
        **files.ALL_FILES_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(inbox)


def replay(
    spark: SparkSession,
    data_dir: str,
    schemas: Mapping[str, StructType],
    folder: str,
    job: StreamingJob,
) -> None:
    """Stream the tables listed in ``schemas`` to ``job`` through ``<folder>/inbox/<table>``."""
    tables = read_bundle(spark, data_dir, schemas)
    inboxes = {name: files.join(folder, "inbox", name) for name in tables}
    # The number of state partitions cannot change after the first run, so size it for the full tables.
    shuffle_conf = shuffle_settings(
        spark, (find_table(spark, data_dir, name) for name in tables)
    )
    for delivery_ids in RUNS:
        writes = {
            f"{name} {delivery_id}": partial(
                _write_delivery,
                select_delivery(df, delivery_id),
                files.join(inboxes[name], str(delivery_id)),
            )
            for name, df in tables.items()
            for delivery_id in delivery_ids
        }
        file_counts = run_concurrently(spark, writes)
        streams = {
            name: stream_table(
                spark, inbox, schemas[name], file_counts[f"{name} {delivery_ids[0]}"]
            )
            for name, inbox in inboxes.items()
        }
        with unless_configured(spark, shuffle_conf):
            run_available_now(spark, job(streams))


def _write_delivery(rows: DataFrame, path: str) -> int:
    """Write a delivery unless an earlier attempt completed it, and return its file count."""
    spark = rows.sparkSession
    marker_path = files.join(path, "_delivered")
    if not files.exists(spark, marker_path):
        rows.write.mode("overwrite").parquet(path)
        files.write_note(spark, marker_path)
    return sum(name.endswith(".parquet") for name in files.list_names(spark, path))
