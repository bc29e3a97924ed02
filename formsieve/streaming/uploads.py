"""Streaming jobs that monitor late uploads and upload bursts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formsieve.checklist import CHECKLIST, TABLE_SCHEMAS
from formsieve.functions.columns import col
from formsieve.functions.dates import epoch_seconds, seconds_between
from formsieve.operators.edits import find_changed_rows
from formsieve.operators.joins import anti_join, inner_join, prune_to_batch_keys
from formsieve.operators.submissions import label_submissions
from formsieve.sources import files
from formsieve.sources.keyed_table import (
    KeyedTable,
    range_partition_id,
    get_affected_partitions,
)
from formsieve.sources.scratch import resolve_state_dir
from formsieve.sources.tables import Bundle, store
from formsieve.spec import UPLOAD_TIME, VISIT_DAY
from formsieve.streaming.replay import replay
from formsieve.streaming.running import for_each_batch, work_path
from formsieve.streaming.submissions import replay_checklists

BURST_GAP_SECONDS = 600

# Defines the partitioning of the stored tables. Must not change while a stream's state directory is in use.
SECONDS_PER_PARTITION = 28 * 86_400

_SLOT_KEY = ["observer_id", "slot"]
_BURST_KEY = ["observer_id", "burst_start"]


def daily_uploads(checklists: DataFrame) -> DataFrame:
    """Return total, late (after the visit day) and undated upload counts and the maximum lag per site and upload day."""
    uploads = _get_timestamped_uploads(checklists).withColumn(
        "upload_day", col(UPLOAD_TIME).cast("date")
    )
    lag_days = F.datediff("upload_day", VISIT_DAY)
    return uploads.groupBy("site_id", "upload_day").agg(
        F.count("*").alias("uploads"),
        F.count_if(lag_days >= 1).alias("late_uploads"),
        F.count_if(F.isnull(VISIT_DAY)).alias("undated"),
        F.max(lag_days).alias("max_lag_days"),
    )


def with_burst_start(
    uploads: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Sessionize uploads into bursts and add ``burst_start``. A burst may contain a single upload.

    Time is bucketed into slots of ``gap_seconds``, so an observer's uploads in one slot belong to the same burst.
    Each observer's window partition has one row per slot, so its size is bounded by the time range. Spark's
    session windows would need a watermark, which drops late rows and holds back the last burst.
    """
    slotted = uploads.withColumn("slot", _time_slot(gap_seconds))
    observer_window = Window.partitionBy("observer_id").orderBy("slot")
    continues_burst = (
        seconds_between(F.lag("last").over(observer_window), "first") <= gap_seconds
    )
    burst_starts = (
        slotted.groupBy(*_SLOT_KEY)
        .agg(F.min(UPLOAD_TIME).alias("first"), F.max(UPLOAD_TIME).alias("last"))
        .withColumn(
            "burst_start", F.when(continues_burst, None).otherwise(col("first"))
        )
        .select(
            *_SLOT_KEY, F.max("burst_start").over(observer_window).alias("burst_start")
        )
    )
    return inner_join(slotted, burst_starts, _SLOT_KEY).drop("slot")


def bursts(uploads: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`with_burst_start` into bursts of two or more uploads."""
    totals = uploads.groupBy(*_BURST_KEY).agg(
        F.max(UPLOAD_TIME).alias("burst_end"),
        F.count("*").alias("uploads"),
        F.count_distinct("_uuid").alias("uuid_count"),
    )
    return totals.filter("uploads > 1")


def track_bursts(
    checklists: DataFrame, state_dir: str, gap_seconds: int = BURST_GAP_SECONDS
) -> DataStreamWriter:
    """Incrementally update the table returned by :func:`get_burst_table`, merging only changed rows.

    Uploads are stored with their ``burst_start``, partitioned by time. A micro-batch recomputes only the bursts
    that overlap its uploads' slots or the adjacent ones, and reads only the partitions that those span.
    """

    def process_batch(batch_tables: Bundle, batch_id: int) -> None:
        spark = batch_tables[CHECKLIST.sheet].sparkSession
        burst_table = get_burst_table(spark, state_dir)
        partition_expr = _time_partition_id(epoch_seconds(UPLOAD_TIME))
        upload_table = KeyedTable(
            spark,
            files.join(state_dir, "uploads"),
            ["observer_id", CHECKLIST.index],
            partition_expr,
        )
        new_uploads = (
            _get_timestamped_uploads(batch_tables[CHECKLIST.sheet])
            .dropna(subset="observer_id")
            .select(*upload_table.keys, "_uuid", UPLOAD_TIME)
        )
        new_uploads = store(new_uploads, work_path(state_dir, "arrived"))
        schema_template = new_uploads.withColumn("burst_start", col(UPLOAD_TIME))

        slot = _time_slot(gap_seconds)
        nearby_slots = new_uploads.select(
            "observer_id", F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")
        )
        nearby_partitions = _get_partitions_between(
            nearby_slots, col("slot") * gap_seconds, (col("slot") + 1) * gap_seconds
        )
        nearby_uploads = prune_to_batch_keys(
            upload_table.read_before(
                batch_id, schema_template, nearby_partitions
            ).withColumn("slot", slot),
            nearby_slots,
            _SLOT_KEY,
        )
        affected_keys = store(
            nearby_uploads.select(*_BURST_KEY).distinct(),
            work_path(state_dir, "reopened"),
        )
        existing_bursts = burst_table.read_before(
            batch_id,
            bursts(schema_template),
            get_affected_partitions(burst_table.part, affected_keys),
        )
        existing_bursts = store(
            prune_to_batch_keys(existing_bursts, affected_keys, _BURST_KEY),
            work_path(state_dir, "before"),
        )
        partitions = {
            *nearby_partitions,
            *_get_partitions_between(
                existing_bursts,
                epoch_seconds("burst_start"),
                epoch_seconds("burst_end"),
            ),
        }
        existing_uploads = prune_to_batch_keys(
            upload_table.read_before(batch_id, schema_template, sorted(partitions)),
            affected_keys,
            _BURST_KEY,
        )
        existing_uploads = store(existing_uploads, work_path(state_dir, "earlier"))

        regrouped = with_burst_start(
            existing_uploads.drop("burst_start").unionByName(new_uploads), gap_seconds
        )
        regrouped = store(regrouped, work_path(state_dir, "regrouped"))
        changes = store(
            find_changed_rows(existing_bursts, bursts(regrouped), burst_table.keys),
            work_path(state_dir, "changes"),
        )
        upload_table.merge(
            anti_join(regrouped, existing_uploads, [*upload_table.keys, "burst_start"]),
            batch=batch_id,
        )
        burst_table.merge(
            changes.filter("after IS NOT NULL").select("after.*"),
            changes.filter("after IS NULL"),
            batch_id,
        )

    return for_each_batch({CHECKLIST.sheet: checklists}, process_batch, state_dir)


def get_burst_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the burst table that :func:`track_bursts` maintains in ``state_dir``."""
    return KeyedTable(
        spark,
        files.join(state_dir, "bursts"),
        _BURST_KEY,
        _time_partition_id(epoch_seconds("burst_start")),
    )


def stream_late_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count submissions uploaded after their visit day, per site and day. These may affect days already cleaned."""
    state_dir = resolve_state_dir(spark, "stream_late_uploads", data_dir, output_dir)
    return replay_checklists(
        spark, data_dir, state_dir, daily_uploads, ["site_id", "upload_day"]
    )


def stream_upload_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect upload bursts per observer, e.g. when a device reconnects and sends its forms repeatedly."""
    state_dir = resolve_state_dir(spark, "stream_upload_bursts", data_dir, output_dir)
    schemas = {CHECKLIST.sheet: TABLE_SCHEMAS[CHECKLIST.sheet]}
    replay(
        spark,
        data_dir,
        schemas,
        state_dir,
        lambda streams: [track_bursts(streams[CHECKLIST.sheet], state_dir)],
    )
    return get_burst_table(spark, state_dir).read()


def _get_timestamped_uploads(checklists: DataFrame) -> DataFrame:
    return label_submissions(checklists, CHECKLIST).dropna(subset=UPLOAD_TIME)


def _time_slot(gap_seconds: int) -> Column:
    return F.floor(epoch_seconds(UPLOAD_TIME) / gap_seconds)


def _time_partition_id(seconds: Column) -> Column:
    return range_partition_id(seconds, SECONDS_PER_PARTITION)


def _get_partitions_between(
    df: DataFrame, start_seconds: Column, end_seconds: Column
) -> list[int]:
    periods = F.sequence(
        *(
            F.floor(seconds / SECONDS_PER_PARTITION)
            for seconds in (start_seconds, end_seconds)
        )
    )
    return get_affected_partitions(
        _time_partition_id(col("period") * SECONDS_PER_PARTITION),
        df.select(F.explode(periods).alias("period")),
    )
