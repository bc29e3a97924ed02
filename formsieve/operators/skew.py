"""Data skew handling that avoids processing an oversized group in a single task.

Most duplicate groups have only a few rows and are best handled with a single shuffle. A few hot keys
grow with the data, such as a shared account, a device resubmitting one form, or null dates. Operators
that need a group's rows co-located therefore have two equivalent implementations, and
:func:`route_by_group_size` selects one for each group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsieve.functions.columns import quote_columns, quoted, text_bytes
from formsieve.functions.hashing import hash_bucket, uniform_hash
from formsieve.operators.joins import (
    JoinKeys,
    inner_join,
    normalize_join_keys,
    left_join,
)
from formsieve.settings import SKEWED_GROUP_ROWS
from formsieve.sources.scratch import stash

Transform = Callable[[DataFrame], DataFrame]

# Expected number of sampled rows for a group at the skew threshold. A group three times that
# size is missed with a probability below one in a billion.
_PROBE_HITS = 20

# Above this many hot keys, route all rows to the hot path instead of filtering with an IN list.
_MAX_LISTED_GROUPS = 50_000

# Bytes of collected text that count as one extra row when estimating group size.
_BYTES_PER_ROW = 256

_SALTS_PER_PARTITION = 4


def route_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: Transform,
    hot: Transform,
    row_id: Sequence[str] = (),
    texts: Sequence[str] = (),
    hot_rows: int | None = None,
) -> DataFrame:
    """Apply ``ordinary`` to groups that fit in one task and ``hot`` to skewed groups, then union the results.

    Group sizes are estimated eagerly by a sampling job that reads only the keys. Sampling only affects routing:
    every row is processed, and a group is never split between paths. ``hot`` must handle any number of groups
    of any size.

    ``row_id`` optionally names columns that uniquely identify rows within a group. Sampling then becomes a
    plain filter that Spark pushes below the joins in ``df``. When ``row_id`` is set, ``texts`` may name the text
    columns that ``ordinary`` collects, so that groups with few rows but many bytes also count as skewed.
    ``hot_rows`` overrides ``spark.formsieve.hotGroupRows`` if it is smaller.
    """
    hot_hashes = _detect_hot_keys(df, keys, row_id, texts, hot_rows)
    if not hot_hashes:
        return ordinary(df)
    if len(hot_hashes) > _MAX_LISTED_GROUPS:
        return hot(df)
    is_hot = _key_hash_in(keys, hot_hashes)
    return ordinary(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))


def route_by_family_size(
    df: DataFrame,
    keys: Sequence[str],
    family: Sequence[str],
    ordinary: Callable[[DataFrame, Sequence[str]], DataFrame],
    hot: Transform,
    **sampling_options,
) -> DataFrame:
    """Route groups like :func:`route_by_group_size`, also passing the shuffle keys to ``ordinary``.

    Groups that share ``family``, a subset of ``keys``, have repeated values that only compress when co-located.
    Rows are therefore partitioned by ``family`` if the whole family fits in one task, and by ``keys`` otherwise.
    """

    def route_groups(family_df: DataFrame) -> DataFrame:
        return route_by_group_size(
            family_df,
            keys,
            lambda unskewed: ordinary(unskewed, keys),
            hot,
            **sampling_options,
        )

    if not family:
        return route_groups(df)
    return route_by_group_size(
        df,
        family,
        lambda unskewed: ordinary(unskewed, family),
        route_groups,
        **sampling_options,
    )


def is_hot_key(df: DataFrame, keys: Sequence[str], row_id: Sequence[str]) -> Column:
    """Return a predicate matching the rows that :func:`route_by_group_size` would route to the hot path."""
    hot_hashes = _detect_hot_keys(df, keys, row_id, ())
    return (
        _key_hash_in(keys, hot_hashes)
        if 0 < len(hot_hashes) <= _MAX_LISTED_GROUPS
        else F.lit(bool(hot_hashes))
    )


def salted_left_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, row_id: Sequence[str]
) -> DataFrame:
    """Left join with salting to handle skew in ``right``, whose rows are identified by ``row_id``.

    Adaptive query execution cannot split the right side of a left join. Instead, right rows with a hot key are
    salted, and matching left rows are replicated only to the salts in use. Every replica therefore has a match,
    and an unmatched left row appears once. All other keys join normally with salt 0.
    """
    key_pairs = normalize_join_keys(on)
    right_keys = list(key_pairs.values())
    salt = F.when(
        is_hot_key(right, right_keys, row_id),
        1 + hash_bucket(row_id, _num_salts(right)),
    ).otherwise(0)
    salted_right = right.withColumn("__fragment", salt)
    used_salts = (
        salted_right.filter("__fragment > 0")
        .select(*quote_columns(right_keys), "__fragment")
        .distinct()
    )
    replicated_left = left_join(left, stash(used_salts), on).withColumn(
        "__fragment", F.zeroifnull("__fragment")
    )
    return left_join(
        replicated_left, salted_right, key_pairs | {"__fragment": "__fragment"}
    ).drop("__fragment")


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'{quoted(key)}, isnull({quoted(key)})' for key in keys)})"


def _key_hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    return F.expr(
        f"{_group_hash(keys)} IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def _num_salts(df: DataFrame) -> int:
    return _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _detect_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    texts: Sequence[str],
    hot_rows: int | None = None,
) -> list[int]:
    """Sample ``df`` and return the hashes of its hot keys, capped at ``_MAX_LISTED_GROUPS + 1``."""
    configured_threshold = SKEWED_GROUP_ROWS.get(df.sparkSession)
    threshold = min(configured_threshold, hot_rows or configured_threshold)
    min_samples = min(_PROBE_HITS, threshold)
    fraction = min_samples / threshold
    weight = 1 + text_bytes(texts) / _BYTES_PER_ROW
    sampled = (
        df.filter(uniform_hash(row_id) < fraction * weight)
        if row_id
        else df.sample(fraction, seed=0)
    )
    hot_groups = (
        sampled.groupBy(F.expr(_group_hash(keys)))
        .count()
        .filter(f"count >= {min_samples}")
    )
    return sorted(row[0] for row in hot_groups.take(_MAX_LISTED_GROUPS + 1))


def join_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    row_id: Sequence[str],
) -> DataFrame:
    """Add group aggregates to each row using a salted join, which distributes skewed groups across tasks.

    Each group's aggregates are replicated only to the salts its rows use, so the replicas never outnumber
    the input rows.
    """
    salted = df.withColumn("__salt", hash_bucket(row_id, _num_salts(df)))
    per_group = salted.groupBy(*quote_columns(keys)).agg(
        F.collect_set("__salt").alias("__salt"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    per_salt = per_group.withColumn("__salt", F.explode("__salt"))
    return inner_join(salted, per_salt, [*keys, "__salt"]).drop("__salt")


def deduplicate_skewed_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream in which a single key may have an unbounded number of duplicates.

    Streaming ``dropDuplicates`` shuffles all rows for a key to one task. To avoid that, rows are first
    deduplicated by key and input partition, at the cost of a second state store.
    """
    partially_deduped = stream.withColumn(
        "__salt", F.spark_partition_id()
    ).dropDuplicates([*keys, "__salt"])
    return partially_deduped.drop("__salt").dropDuplicates(list(keys))


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has too few partitions to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
