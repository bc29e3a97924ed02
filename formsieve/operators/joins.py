"""Null-safe equi-joins: null keys match each other, as they do in ``groupBy``.

``on`` is a list of shared column names, or a mapping from left to right column names. The result has the
left columns, followed by the right non-key columns.

No broadcast hint is applied: Spark broadcasts a side only if it is small enough. Put the side that may be
skewed on the left, where adaptive query execution can split its partitions for every join type. For a
left join with skewed keys on the right, see :func:`formsieve.operators.skew.salted_left_join`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsieve.functions.columns import (
    col,
    columns_except,
    quoted,
    require_columns,
    require_no_column_collisions,
)
from formsieve.operators.key_filter import KeyFilter
from formsieve.sources.scratch import stash

JoinKeys = Sequence[str] | Mapping[str, str]


def inner_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return one row per pair of matching rows."""
    return _join(left, right, on, "inner")


def left_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return every left row joined to its matches, with null right columns if it has none."""
    return _join(left, right, on, "left")


def semi_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the left rows that have a match."""
    return _join(left, right, on, "semi")


def anti_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the left rows that have no match."""
    return _join(left, right, on, "anti")


def bloom_anti_joins(
    tables: Sequence[DataFrame], right: DataFrame, on: JoinKeys
) -> list[DataFrame]:
    """Apply :func:`anti_join` to each table, optimized for wide tables in which most rows have no match.

    If the right keys are too large to broadcast, a Bloom filter of them is broadcast instead. Definite non-matches
    skip the shuffle, at the cost of a second scan, and only possible matches are shuffled and joined. The filter
    is skipped if it is too saturated to rule out most rows. The result is always exact.
    """
    key_mapping = normalize_join_keys(on)
    require_columns(right.columns, key_mapping.values(), "the right table")
    for table in tables:
        require_columns(table.columns, key_mapping, "the left table")
    keys_df = right.select(*map(quoted, key_mapping.values()))
    if (
        not tables
        or can_be_broadcast(keys_df)
        or can_be_broadcast(keys_df := stash(keys_df))
    ):
        return [anti_join(table, keys_df, on) for table in tables]

    # Cast the keys to a common type, since equal numbers of different types can hash differently.
    common_schema = reduce(
        DataFrame.union,
        (table.select(*map(quoted, key_mapping)) for table in tables),
        keys_df,
    ).schema
    left_keys, right_keys = (
        [col(name).cast(field.dataType) for name, field in zip(names, common_schema)]
        for names in zip(*key_mapping.items())
    )
    key_filter = KeyFilter.build(keys_df, right_keys)
    if key_filter.is_full:
        return [anti_join(table, keys_df, on) for table in tables]
    splits = (key_filter.split(table, left_keys) for table in tables)
    return [
        unmatched_df.unionByName(anti_join(candidates_df, keys_df, on))
        for candidates_df, unmatched_df in splits
    ]


def exclude_keys(
    df: DataFrame, column: str, excluded_df: DataFrame, excluded_column: str
) -> DataFrame:
    """Drop rows whose value occurs in another table. Unlike ``NOT IN``, a null only excludes nulls."""
    return bloom_anti_joins([df], excluded_df, {column: excluded_column})[0]


def prune_to_batch_keys(
    history_df: DataFrame, batch_df: DataFrame, on: JoinKeys
) -> DataFrame:
    """Filter a large table to the rows whose join key occurs in a batch.

    Use this before a left or anti join from the batch. Those joins can only broadcast their right side,
    so they would shuffle the whole history however small the batch is. This only scans the history.
    """
    return semi_join(
        history_df,
        batch_df.select(*map(quoted, normalize_join_keys(on).values())).distinct(),
        on,
    )


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    """Return ``on`` as a mapping from left to right column names."""
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def can_be_broadcast(df: DataFrame) -> bool:
    """Check the planner's size estimate against the broadcast threshold. PySpark has no wrapper for the estimate."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _join(left: DataFrame, right: DataFrame, on: JoinKeys, how: str) -> DataFrame:
    key_mapping = normalize_join_keys(on)
    if not key_mapping:
        raise ValueError("a join needs at least one key")
    require_columns(left.columns, key_mapping, "the left table")
    require_columns(right.columns, key_mapping.values(), "the right table")
    right_columns = (
        []
        if how in ("semi", "anti")
        else columns_except(right.columns, key_mapping.values())
    )
    require_no_column_collisions(left.columns, right_columns, "the left table")

    # Alias the right keys to avoid ambiguous references, since both sides often derive from the same table.
    aliases = {name: f"__right_key_{i}" for i, name in enumerate(key_mapping)}
    right_keys = [
        f"{quoted(key_mapping[name])} AS {alias}" for name, alias in aliases.items()
    ]
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in aliases.items()
    )
    joined_df = left.join(
        right.selectExpr(*right_keys, *map(quoted, right_columns)),
        F.expr(condition),
        how,
    )
    return joined_df.drop(*aliases.values())
