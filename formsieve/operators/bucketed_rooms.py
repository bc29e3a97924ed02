"""Room sheets bucketed by parent submission, so that no stage has to shuffle them on that key.

Rooms are by far the largest tables, and date lookups, cascading deletes and cleaning are all keyed on the
submission. Rooms are shuffled once, when the buckets are written. After that, only narrow rows such as verdicts
and deletions are shuffled to match. This pays off when rooms are cleaned again with another policy or after edits.

The bucket key ``__link`` consists of the submission id and a fragment number that acts as a salt. A non-skewed
submission has all its rooms in fragment 0. Rooms with a hot or null parent key are salted across many fragments,
and therefore many buckets. Rows joined to a salted submission are replicated to each of its fragments.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.functions.columns import (
    ColumnOrName,
    col,
    quote_columns,
    require_no_column_collisions,
)
from formsieve.functions.hashing import hash_bucket
from formsieve.operators import rooms as room_ops
from formsieve.operators.groups import distinct_keep_first, distinct_keep_last
from formsieve.operators.joins import inner_join
from formsieve.operators.reshape import union_by_name
from formsieve.operators.resolve import SUPERSEDED
from formsieve.operators.skew import is_hot_key
from formsieve.operators.submissions import label_submissions
from formsieve.sources import files
from formsieve.sources.bucketed_tables import read_bucketed, write_bucketed
from formsieve.sources.publishing import staged
from formsieve.sources.tables import Bundle, find_table, read_table, run_concurrently
from formsieve.spec import ROOM_NUMBER, FormSpec, RoomSheet

LINK, FRAGMENT = "__link", "__fragment"
FRAGMENTS_TABLE = "room_fragments"

# Without this setting, Spark shuffles a bucketed table when a join has keys in addition to the bucket key.
BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_FRAGMENTS_PER_BUCKET = 4


def bucket_rooms(
    sheets: Mapping[str, DataFrame], spec: FormSpec, folder: str, num_buckets: int
) -> "BucketedRooms":
    """Write bucketed room sheets to ``folder``, atomically replacing any previous ones. One task reads each bucket."""
    spark = sheets[spec.room_sheet_names[0]].sparkSession

    def write_sheet(name: str, staging_dir: str) -> DataFrame:
        rooms = sheets[name]
        path = files.join(staging_dir, name)
        require_no_column_collisions(rooms.columns, [LINK], name)
        needs_salt = F.isnull(col(spec.parent_index)) | is_hot_key(
            rooms, spec.parent_id, [spec.index]
        )
        fragment = F.when(
            needs_salt,
            1 + hash_bucket([spec.index], _FRAGMENTS_PER_BUCKET * num_buckets),
        ).otherwise(0)
        write_bucketed(
            rooms.withColumn(LINK, _build_join_key(spec, fragment)).repartition(
                num_buckets, LINK
            ),
            path,
            LINK,
            num_buckets,
        )
        return read_bucketed(spark, path)[0].select(f"{LINK}.*")

    with staged(spark, folder) as staging_dir:
        bucket_keys = run_concurrently(
            spark,
            {
                name: partial(write_sheet, name, staging_dir)
                for name in spec.room_sheet_names
            },
        )
        salted_keys = union_by_name(bucket_keys.values()).filter(
            (col(FRAGMENT) > 0) & F.isnotnull(col(spec.parent_index))
        )
        salted_keys.distinct().write.parquet(files.join(staging_dir, FRAGMENTS_TABLE))
    return BucketedRooms.open(spark, folder, spec)


@dataclass(frozen=True)
class BucketedRooms:
    """Room ``sheets`` bucketed by ``__link``, and the ``fragments`` that hold the rooms of salted submissions."""

    sheets: Bundle
    fragments: DataFrame
    buckets: int
    spec: FormSpec

    @classmethod
    def open(cls, spark: SparkSession, folder: str, spec: FormSpec) -> "BucketedRooms":
        """Load the tables that :func:`bucket_rooms` wrote to ``folder``, in this session or an earlier one."""
        fragments = read_table(spark, folder, FRAGMENTS_TABLE)
        paths = (
            find_table(spark, folder, name) or files.join(folder, name)
            for name in spec.room_sheet_names
        )
        sheets, bucket_counts = zip(*(read_bucketed(spark, path) for path in paths))
        return cls(
            dict(zip(spec.room_sheet_names, sheets)), fragments, bucket_counts[0], spec
        )

    def plain(self) -> Bundle:
        """Return the sheets without their bucket key."""
        return self.without(LINK).sheets

    def without(self, *columns: str) -> "BucketedRooms":
        return replace(
            self,
            sheets={name: rooms.drop(*columns) for name, rooms in self.sheets.items()},
        )

    def stored_in(self, folder: str) -> "BucketedRooms":
        """Materialize the sheets in the new ``folder``, preserving their bucketing."""
        spark = self.fragments.sparkSession

        def materialize(name: str) -> DataFrame:
            write_bucketed(
                self.sheets[name], files.join(folder, name), LINK, self.buckets
            )
            return read_bucketed(spark, files.join(folder, name))[0]

        return replace(
            self,
            sheets=run_concurrently(
                spark, {name: partial(materialize, name) for name in self.sheets}
            ),
        )

    def combined(self, submissions: DataFrame) -> DataFrame:
        """Union the rooms with their submission dates added, like :func:`formsieve.operators.rooms.combine_children`."""
        keep_all_verdicts = label_submissions(submissions, self.spec).withColumn(
            SUPERSEDED, F.lit(False)
        )
        return room_ops.stack_rooms(
            self.remaining(keep_all_verdicts).plain(), self.spec
        )

    def remaining(self, verdicts: DataFrame) -> "BucketedRooms":
        """Cascade deletes and add submission dates, like :func:`formsieve.operators.rooms.get_remaining_sheets`."""
        return replace(
            self,
            sheets=room_ops.get_remaining_sheets(
                self.sheets, verdicts, self.spec, self._with_parent
            ),
        )

    def without_oldest(self, slots: DataFrame) -> Bundle:
        """Drop each sheet's oldest entry for each of ``slots``. Evaluate the result with :data:`BUCKETED_JOIN_CONF`."""
        spec, remaining = self.spec, {}
        flagged_slots = self._sent_to_fragments(
            slots.select(*quote_columns(spec.room_slot))
        )
        flagged_slots = flagged_slots.selectExpr("__target", f"{ROOM_NUMBER} AS __room")
        for sheet in spec.room_sheets:
            rooms = self.sheets[sheet.name]
            room_number = room_ops.room_number(sheet)
            index = col(spec.index)
            entries = rooms.join(
                flagged_slots,
                _in_same_fragment() & room_number.eqNullSafe(col("__room")),
                "semi",
            )
            per_fragment = entries.groupBy(LINK, room_number.alias(ROOM_NUMBER)).agg(
                F.min(index).alias("__oldest")
            )
            oldest = distinct_keep_first(
                per_fragment.select("*", f"{LINK}.*"), spec.room_slot, ["__oldest"]
            )
            delete_keys = oldest.selectExpr(f"{LINK} AS __target", "__oldest")
            remaining[sheet.name] = rooms.join(
                delete_keys, _in_same_fragment() & (index == col("__oldest")), "anti"
            )
        return replace(self, sheets=remaining).plain()

    def latest_entries(self) -> Bundle:
        """Deduplicate like :func:`formsieve.operators.rooms.keep_latest_entries`, shuffling only rooms with hot keys."""

        def deduplicate(sheet: RoomSheet) -> DataFrame:
            rooms = self.sheets[sheet.name]
            key = list(room_ops.entry_key(self.spec, sheet).values())
            is_colocated = (col(LINK)[FRAGMENT] == 0) | F.isnull(
                col(self.spec.parent_index)
            )
            colocated_latest = distinct_keep_last(
                rooms.filter(is_colocated), [LINK, *key], self.spec.index
            )
            return colocated_latest.unionByName(
                distinct_keep_last(rooms.filter(~is_colocated), key, self.spec.index)
            ).drop(LINK)

        return {sheet.name: deduplicate(sheet) for sheet in self.spec.room_sheets}

    def _with_parent(
        self,
        rooms: DataFrame,
        verdicts: DataFrame,
        spec: FormSpec,
        columns: Sequence[str],
    ) -> DataFrame:
        join_keys = (
            col(parent_col).alias(child_col)
            for child_col, parent_col in spec.parent_link.items()
        )
        parents = self._sent_to_fragments(
            verdicts.select(
                *join_keys, F.struct(*quote_columns(columns)).alias("parent")
            )
        )
        return rooms.join(parents, _in_same_fragment(), "left").drop("__target")

    def _sent_to_fragments(self, df: DataFrame) -> DataFrame:
        """Replicate each row per fragment of its submission, replacing the submission id with the ``__target`` key."""
        unsalted = df.withColumn(FRAGMENT, F.lit(0))
        salted = inner_join(df, self.fragments, self.spec.parent_id)
        replicated = unsalted.unionByName(salted).withColumn(
            "__target", _build_join_key(self.spec, FRAGMENT)
        )
        return replicated.drop(*self.spec.parent_id, FRAGMENT)


def _build_join_key(spec: FormSpec, fragment: ColumnOrName) -> Column:
    """Build a struct join key. Struct equality matches null fields without the shuffle a null-safe join would add."""
    parent_index = col(spec.parent_index).cast("bigint").alias(spec.parent_index)
    return F.struct(
        *quote_columns(spec.scope), parent_index, col(fragment).alias(FRAGMENT)
    )


def _in_same_fragment() -> Column:
    return col(LINK) == col("__target")
