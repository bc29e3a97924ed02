"""Streaming jobs that add visit dates to, and clean, room rows that arrive before or after their submissions.

These jobs keep their state in tables that are range-partitioned by submission id or visit date, and join
each micro-batch to the affected partitions. A stream-stream join would retain every room row in state
indefinitely and process all rows of one parent in a single task.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formsieve.checklist import CHECKLIST, TABLE_SCHEMAS
from formsieve.functions.columns import col, quote_columns
from formsieve.operators.groups import distinct_keep_last
from formsieve.operators.joins import left_join, prune_to_batch_keys, semi_join
from formsieve.operators.resolve import KEPT, SUPERSEDED, with_dedup_status
from formsieve.operators.rooms import (
    cascade_delete_rooms,
    visit_date_join_key,
    entry_key,
    stack_rooms,
)
from formsieve.operators.submissions import label_submissions, build_parent_lookup
from formsieve.sources import files
from formsieve.sources.keyed_table import (
    KeyedTable,
    append_batch,
    range_partition_id,
    read_batches,
    get_affected_partitions,
)
from formsieve.sources.scratch import resolve_state_dir
from formsieve.sources.tables import Bundle, run_concurrently, store
from formsieve.spec import (
    ROOM_NUMBER,
    SHEET,
    UPLOAD_TIME,
    VISIT_DAY,
    FormSpec,
    RoomSheet,
)
from formsieve.streaming.replay import replay
from formsieve.streaming.running import for_each_batch, work_path

# Partitioning of the state tables. It must not change while a stream's state directory is in use.
IDS_PER_PARTITION = 2**20
DAYS_PER_PARTITION = 64

_SHEET_SCHEMAS = {name: TABLE_SCHEMAS[name] for name in CHECKLIST.linked_sheets}


def date_arriving_rooms(
    streams: Mapping[str, DataFrame],
    spec: FormSpec,
    folder: str,
    columns: Sequence[str] = (),
) -> DataStreamWriter:
    """Append each room row to ``dated`` with its submission's visit date and ``columns`` once both have arrived.

    Until then the row is buffered in ``waiting``, so rows that never match a submission remain there.
    """
    join_key = visit_date_join_key(spec)
    parent_columns = [VISIT_DAY, *columns]
    partition_expr = range_partition_id(spec.parent_index, IDS_PER_PARTITION)

    def process_batch(batch: Bundle, batch_id: int) -> None:
        spark = batch[spec.sheet].sparkSession
        parents_table = KeyedTable(
            spark, files.join(folder, "parents"), spec.parent_id, partition_expr
        )
        waiting_table = KeyedTable(
            spark,
            files.join(folder, "waiting"),
            [*spec.room_id, spec.parent_index],
            partition_expr,
        )
        lookup_df = build_parent_lookup(batch[spec.sheet], spec).select(
            *quote_columns([*join_key, *parent_columns]), F.lit(True).alias("found")
        )
        rooms_df = stack_rooms(batch, spec)
        parents_table.merge(lookup_df, batch=batch_id)

        partitions = get_affected_partitions(partition_expr, lookup_df, rooms_df)
        candidates_df = waiting_table.read_before(
            batch_id, rooms_df, partitions
        ).withColumn("waited", F.lit(True))
        candidates_df = candidates_df.unionByName(rooms_df, allowMissingColumns=True)
        joined_df = left_join(
            candidates_df,
            parents_table.read_before(batch_id + 1, lookup_df, partitions),
            join_key,
        )
        changed_df = store(
            joined_df.filter("found OR waited IS NULL"), work_path(folder, "matched")
        )
        append_batch(
            changed_df.filter("found").drop("found", "waited"),
            files.join(folder, "dated"),
            batch_id,
        )
        unmatched_df = changed_df.filter("found IS NULL").select(
            *quote_columns(rooms_df.columns)
        )
        waiting_table.merge(
            unmatched_df, removals=changed_df.filter("waited"), batch=batch_id
        )

    return for_each_batch(streams, process_batch, folder)


def clean_arriving_rooms(
    streams: Mapping[str, DataFrame], spec: FormSpec, folder: str
) -> DataStreamWriter:
    """Maintain the latest entry for each room whose submission is not superseded. See :func:`read_cleaned_rooms`."""
    partition_expr = range_partition_id(spec.index, IDS_PER_PARTITION)

    def process_batch(batch: Bundle, batch_id: int) -> None:
        spark = batch[spec.sheet].sparkSession
        superseded_table = KeyedTable(
            spark, files.join(folder, SUPERSEDED), spec.row_id, partition_expr
        )
        superseded_df = _upsert_latest_submissions(
            batch[spec.sheet], spec, folder, batch_id
        )
        superseded_table.merge(superseded_df, batch=batch_id)
        partitions = get_affected_partitions(
            partition_expr,
            superseded_df,
            stack_rooms(batch, spec).select(col(spec.parent_index).alias(spec.index)),
        )
        active_rooms = cascade_delete_rooms(
            batch,
            superseded_table.read_before(batch_id + 1, superseded_df, partitions),
            spec,
        )

        def upsert_sheet(sheet: RoomSheet) -> None:
            table = _get_room_table(spark, folder, sheet, spec)
            entries_df = active_rooms[sheet.name].withColumns(entry_key(spec, sheet))
            existing_df = table.read_before(batch_id, entries_df, partitions).select(
                *table.keys, col(spec.index).alias("__held")
            )
            existing_df = store(existing_df, work_path(folder, sheet.name))
            latest_df = left_join(
                distinct_keep_last(entries_df, table.keys, spec.index),
                existing_df,
                table.keys,
            )
            upserts_df = latest_df.filter(
                F.isnull("__held") | (col(spec.index) > col("__held"))
            ).drop("__held")
            table.merge(
                upserts_df,
                removals=semi_join(
                    existing_df, superseded_df, dict(zip(table.keys, spec.row_id))
                ),
                batch=batch_id,
            )

        run_concurrently(
            spark,
            {sheet.name: partial(upsert_sheet, sheet) for sheet in spec.room_sheets},
        )

    return for_each_batch(streams, process_batch, folder)


def read_cleaned_rooms(spark: SparkSession, folder: str, spec: FormSpec) -> Bundle:
    """Read the room sheets that :func:`clean_arriving_rooms` maintains in ``folder``, each with its input columns."""
    tables = {
        sheet.name: _get_room_table(spark, folder, sheet, spec)
        for sheet in spec.room_sheets
    }
    return {name: table.read().drop(*table.keys) for name, table in tables.items()}


def _get_room_table(
    spark: SparkSession, folder: str, sheet: RoomSheet, spec: FormSpec
) -> KeyedTable:
    """Return a room sheet's state table. Its key starts with the parent id: the scope columns, then the index."""
    keys = list(entry_key(spec, sheet))
    return KeyedTable(
        spark,
        files.join(folder, sheet.name),
        keys,
        range_partition_id(keys[len(spec.scope)], IDS_PER_PARTITION),
    )


def _upsert_latest_submissions(
    submissions_df: DataFrame, spec: FormSpec, folder: str, batch_id: int
) -> DataFrame:
    """Upsert the latest submission per visit key and return the ids of the newly superseded submissions.

    A submission is only ever replaced by a later upload, so once superseded it stays superseded.
    """
    partition_expr = range_partition_id(F.unix_date(col(VISIT_DAY)), DAYS_PER_PARTITION)
    latest_table = KeyedTable(
        submissions_df.sparkSession,
        files.join(folder, "winners"),
        spec.visit_key,
        partition_expr,
    )
    incoming_df = label_submissions(submissions_df, spec).select(
        *quote_columns([*spec.visit_key, spec.index, UPLOAD_TIME])
    )
    existing_df = latest_table.read_before(
        batch_id, incoming_df, get_affected_partitions(partition_expr, incoming_df)
    )
    candidates_df = incoming_df.unionByName(
        prune_to_batch_keys(existing_df, incoming_df, spec.visit_key)
    )
    candidates_df = store(candidates_df, work_path(folder, "rivals"))
    status_df = store(
        with_dedup_status(candidates_df, spec.visit_key, UPLOAD_TIME, spec.index),
        work_path(folder, "verdicts"),
    )
    latest_table.merge(
        status_df.filter(f"NOT {SUPERSEDED}").drop(KEPT, SUPERSEDED), batch=batch_id
    )
    return status_df.filter(SUPERSEDED).select(*quote_columns(spec.row_id))


def stream_date_rooms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each room row with its visit date and observer as soon as both it and its submission have arrived."""
    folder = resolve_state_dir(spark, "stream_date_rooms", data_dir, output_dir)
    replay(
        spark,
        data_dir,
        _SHEET_SCHEMAS,
        folder,
        lambda streams: [
            date_arriving_rooms(streams, CHECKLIST, folder, ["observer_id"])
        ],
    )
    dated_df = read_batches(spark, files.join(folder, "dated"))
    return dated_df.select(
        SHEET, "_index", *CHECKLIST.room_key, "_parent_index", "observer_id"
    )


def stream_clean_rooms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean rooms incrementally, removing a row when its submission is superseded or its room gets a newer entry."""
    folder = resolve_state_dir(spark, "stream_clean_rooms", data_dir, output_dir)
    replay(
        spark,
        data_dir,
        _SHEET_SCHEMAS,
        folder,
        lambda streams: [clean_arriving_rooms(streams, CHECKLIST, folder)],
    )
    rooms_df = stack_rooms(read_cleaned_rooms(spark, folder, CHECKLIST), CHECKLIST)
    return rooms_df.select(SHEET, "_index", "site_id", "_parent_index", ROOM_NUMBER)
