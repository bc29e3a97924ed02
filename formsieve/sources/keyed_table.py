"""Parquet tables that are updated incrementally in batches.

A table can be partitioned by an expression over its key. A batch then reads only the partitions returned by
:func:`get_affected_partitions`, so its cost scales with the batch size rather than the table size.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from formsieve.functions.columns import ColumnOrName, col, quote_columns
from formsieve.operators.groups import distinct_keep_last
from formsieve.operators.joins import anti_join
from formsieve.operators.reshape import union_by_name
from formsieve.settings import CHANGE_SETS_PER_SNAPSHOT
from formsieve.sources import files
from formsieve.sources.tables import write_table

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_PARTITION_COLUMN = "__part"
_MAX_PARTITIONS = 4096

PartitionIds = Sequence[int] | None


def range_partition_id(column: ColumnOrName, width: int) -> Column:
    """Map an integer column to partition IDs in ranges of ``width`` values. Nulls get their own partition.

    IDs wrap around at ``_MAX_PARTITIONS``, which bounds the partition count regardless of the input values.
    """
    return F.coalesce(
        F.pmod(F.floor(col(column) / width), F.lit(_MAX_PARTITIONS)), F.lit(-1)
    )


def get_affected_partitions(partition_expr: Column, *batch_dfs: DataFrame) -> list[int]:
    """Return the distinct values of a :func:`range_partition_id` expression across ``batch_dfs``."""
    partitions_df = union_by_name(
        df.select(partition_expr.alias(_PARTITION_COLUMN)) for df in batch_dfs
    )
    return [partition_id for (partition_id,) in partitions_df.distinct().collect()]


class _Commit(NamedTuple):
    batch: int
    kind: str

    def __str__(self) -> str:
        return f"{self.batch:012d}-{self.kind}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent change sets.

    Each batch writes only its changed rows to a new directory, which becomes visible once its commit file exists
    in ``_commits``. An interrupted write therefore leaves the table unchanged. Concurrent writers are not supported.
    Files are never deleted, but directories older than the second-latest snapshot are no longer read.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    part: Column | None = None

    def exists(self) -> bool:
        return bool(self._commits())

    def read(self) -> DataFrame:
        """Read the latest committed state of the table."""
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"{self.path} holds no finished batch")
        return self._resolve(commits)

    def read_before(
        self, batch: int, like: DataFrame, parts: PartitionIds = None
    ) -> DataFrame:
        """Read the partitions ``parts`` as they were before ``batch``, even when that batch is retried.

        If there are no earlier commits, return an empty DataFrame with the schema of ``like``.
        """
        commits = [commit for commit in self._commits() if commit.batch < batch]
        return self._resolve(commits, parts) if commits else like.filter("false")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, _Commit(self._next_batch(), _SNAPSHOT))

    def merge(
        self,
        upserts: DataFrame,
        removals: DataFrame | None = None,
        batch: int | None = None,
    ) -> bool:
        """Apply ``upserts`` and delete the keys in ``removals``. Keys must be unique across both inputs.

        Streams pass their ``batch`` ID for idempotency: replaying a committed batch is a no-op that returns False.
        """
        next_batch = self._next_batch()
        batch = next_batch if batch is None else batch
        if batch < next_batch:
            return False
        if next_batch == 0:
            self._write(upserts, _Commit(batch, _SNAPSHOT))
        else:
            self._write_changes(upserts, removals, batch)
        return True

    def _write_changes(
        self, upserts: DataFrame, removals: DataFrame | None, batch: int
    ) -> None:
        changes_df = upserts.withColumn("__removed", F.lit(False))
        if removals is not None:
            tombstones_df = removals.select(
                *quote_columns(self.keys), F.lit(True).alias("__removed")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(
            changes_df.withColumn("__batch", F.lit(batch).cast("bigint")),
            _Commit(batch, _CHANGES),
        )

        _, *change_sets = _commits_since_snapshot(self._commits())
        if len(change_sets) >= CHANGE_SETS_PER_SNAPSHOT.get(self.spark):
            self._write(self.read(), _Commit(batch, _SNAPSHOT))

    def _resolve(self, commits: list[_Commit], parts: PartitionIds = None) -> DataFrame:
        snapshot, *change_sets = _commits_since_snapshot(commits)
        snapshot_df = self._load([snapshot], parts)
        if not change_sets:
            return snapshot_df
        changes_df = self._load(change_sets, parts)
        latest_changes_df = (
            distinct_keep_last(changes_df, self.keys, "__batch")
            if len(change_sets) > 1
            else changes_df
        )
        upserts_df = latest_changes_df.filter("NOT __removed").drop(
            "__removed", "__batch"
        )
        return anti_join(snapshot_df, changes_df, self.keys).unionByName(upserts_df)

    def _commits(self) -> list[_Commit]:
        commit_entries = (
            name.split("-")
            for name in files.list_metadata_files(
                self.spark, files.join(self.path, "_commits")
            )
        )
        return [_Commit(int(batch), kind) for batch, kind in commit_entries]

    def _next_batch(self) -> int:
        return max((commit.batch + 1 for commit in self._commits()), default=0)

    def _note(self, commit: _Commit) -> str:
        return files.join(self.path, "_commits", str(commit))

    def _load(self, commits: list[_Commit], parts: PartitionIds) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(files.read_metadata_file(self.spark, self._note(commits[-1])))
        )
        return _read_folders(
            self.spark,
            [files.join(self.path, str(commit)) for commit in commits],
            schema,
            parts,
        )

    def _write(self, rows: DataFrame, commit: _Commit) -> None:
        writer = (
            rows.write
            if self.part is None
            else rows.withColumn(_PARTITION_COLUMN, self.part).write.partitionBy(
                _PARTITION_COLUMN
            )
        )
        writer.mode("overwrite").parquet(files.join(self.path, str(commit)))
        files.write_note(self.spark, self._note(commit), rows.schema.json())


def _commits_since_snapshot(commits: list[_Commit]) -> list[_Commit]:
    return commits[
        max(index for index, commit in enumerate(commits) if commit.kind == _SNAPSHOT) :
    ]


def _read_folders(
    spark: SparkSession, folders: list[str], schema: StructType, parts: PartitionIds
) -> DataFrame:
    partitioned_schema = StructType(
        [*schema, StructField(_PARTITION_COLUMN, LongType())]
    )
    df = union_by_name(
        spark.read.schema(partitioned_schema).parquet(folder) for folder in folders
    )
    return (
        df if parts is None else df.filter(F.col(_PARTITION_COLUMN).isin(list(parts)))
    ).drop(_PARTITION_COLUMN)


def append_batch(rows: DataFrame, path: str, batch: int) -> DataFrame:
    """Write a micro-batch to an append-only table and return its rows. A retried batch overwrites its own output."""
    return write_table(rows, path, f"{batch:012d}")


def read_batches(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read all rows written by :func:`append_batch`.

    If ``schema`` is given and the table does not exist yet, return an empty DataFrame.
    """
    if schema and not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.option("recursiveFileLookup", True)
    return (reader.schema(schema) if schema else reader).parquet(path)
