"""Skew-tolerant equivalents of window functions that also handle groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsieve.functions.columns import ColumnOrName, col, quote_columns
from formsieve.functions.hashing import fingerprint
from formsieve.operators.joins import left_join
from formsieve.operators.key_filter import KeyFilter
from formsieve.operators.skew import (
    Transform,
    route_by_group_size,
    join_group_aggregates,
)
from formsieve.operators.sorting import number_rows, sort_keys
from formsieve.sources.scratch import stash

# Hashes do not compress, so they are truncated before counting. With a billion keys, about one in a thousand collides.
_COUNTED_HASH_BITS = 40


def recency_rank(value: ColumnOrName, position: ColumnOrName) -> Column:
    """Build a sort key that is highest for the largest ``value``. Nulls rank lowest; ties go to the earlier row."""
    return F.struct(
        col(value).alias("value"),
        F.bitwise_not(col(position).cast("bigint")).alias("earliness"),
    )


def row_struct(df: DataFrame) -> Column:
    """Pack all columns of ``df`` into a struct."""
    return F.struct(*quote_columns(df.columns))


def pick_per_group(
    df: DataFrame, keys: Sequence[ColumnOrName], row: Column, **extra: Column
) -> DataFrame:
    """Return the fields of the struct aggregate ``row`` for each group, followed by the ``extra`` aggregates.

    Partial aggregation leaves one candidate per group and task before the shuffle, so hot keys add no cost.
    """
    group_keys = [col(key).alias(f"__key_{i}") for i, key in enumerate(keys)]
    aggregated = df.groupBy(*group_keys).agg(
        row.alias("__row"), *(agg.alias(name) for name, agg in extra.items())
    )
    return aggregated.select("__row.*", *extra)


def latest_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    value: ColumnOrName,
    position: str,
    **extra: Column,
) -> DataFrame:
    """Return the row with the largest ``value`` in each group. Nulls rank last; ties go to the earlier row."""
    return pick_per_group(
        df, keys, F.max_by(row_struct(df), recency_rank(value, position)), **extra
    )


def earliest_per_group(
    df: DataFrame, keys: Sequence[ColumnOrName], value: ColumnOrName, position: str
) -> DataFrame:
    """Return the row with the smallest ``value`` in each group. Nulls rank last; ties go to the earlier row."""
    return distinct_keep_first(df, keys, [value, position])


def distinct_keep_first(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ascending ``order_by`` order with nulls last."""
    sort_key = F.struct(
        *(part for key in order_by for part in (F.isnull(col(key)), col(key)))
    )
    return pick_per_group(df, keys, F.min_by(row_struct(df), sort_key))


def distinct_keep_last(
    df: DataFrame, keys: Sequence[ColumnOrName], position: ColumnOrName, **extra: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the largest ``position``, which must not be null."""
    return pick_per_group(df, keys, F.max_by(row_struct(df), col(position)), **extra)


def prefiltered_keep_last(
    df: DataFrame, keys: Sequence[ColumnOrName], position: ColumnOrName
) -> DataFrame:
    """Variant of :func:`distinct_keep_last` for a wide table with mostly unique keys. Scans ``df`` three times."""
    return route_by_key_uniqueness(
        df,
        keys,
        lambda rows: rows,
        lambda rows: distinct_keep_last(rows, keys, position),
    )


def route_by_key_uniqueness(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    unique_fn: Transform,
    grouped_fn: Transform,
) -> DataFrame:
    """Apply ``unique_fn`` to rows whose key is known to be unique and ``grouped_fn`` to the rest, then union them.

    Key hashes are counted first, and a Bloom filter of the duplicate hashes is broadcast. Rows that do not match it
    have unique keys and skip the shuffle. ``grouped_fn`` receives complete groups, including single-row false
    positives, and must group by the actual keys so that the result is exact. The filter is skipped if it is too
    saturated to exclude most rows.
    """
    hashed = df.withColumn(
        "__hash", F.shiftrightunsigned(fingerprint(keys), 64 - _COUNTED_HASH_BITS)
    )
    duplicate_hashes = stash(
        hashed.groupBy("__hash").count().filter("count > 1").select("__hash")
    )
    key_filter = KeyFilter.build(duplicate_hashes, ["__hash"])
    if key_filter.is_full:
        return grouped_fn(df)
    candidates, unique_rows = (
        rows.drop("__hash") for rows in key_filter.split(hashed, ["__hash"])
    )
    return unique_fn(unique_rows).unionByName(grouped_fn(candidates))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    row_id: Sequence[str],
) -> DataFrame:
    """Add group-level aggregates to each row. ``row_id`` must be unique within a group."""
    window = Window.partitionBy(*quote_columns(keys))
    return route_by_group_size(
        df,
        keys,
        ordinary=lambda rows: rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        ),
        hot=lambda rows: join_group_aggregates(rows, keys, aggregates, row_id),
        row_id=row_id,
    )


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Return all rows with a duplicate key, adding the group size as ``submissions``."""
    return with_group_aggregates(
        df, keys, {"submissions": F.count("*")}, row_id
    ).filter("submissions > 1")


def number_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order_by``, which must be unique within the group."""

    def number_with_window(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*quote_columns(keys)).orderBy(*sort_keys(order_by))
        return rows.withColumn(output_col, F.row_number().over(window).cast("bigint"))

    return route_by_group_size(
        df,
        keys,
        number_with_window,
        lambda rows: number_by_sorting(rows, keys, order_by, output_col),
        order_by,
    )


def number_by_sorting(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Variant of :func:`number_within_groups` that uses a global sort to spread groups of any size across tasks."""
    numbered = _with_group_bounds(df, keys, order_by)
    return numbered.select(
        *quote_columns(df.columns), F.expr("__place - __first + 1").alias(output_col)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value`` (lag) within each group, ordered by ``order_by``; null for the first row."""

    def lag_with_window(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*quote_columns(keys)).orderBy(*sort_keys(order_by))
        return rows.withColumn(output_col, F.lag(col(value)).over(window))

    def lag_by_sorting(rows: DataFrame) -> DataFrame:
        numbered = number_rows(rows, [*keys, *order_by], "__place")
        shifted = numbered.select(
            *quote_columns(keys),
            F.expr("__place + 1 AS __place"),
            col(value).alias(output_col),
        )
        return left_join(numbered, shifted, [*keys, "__place"]).drop("__place")

    return route_by_group_size(
        df, keys, lag_with_window, lag_by_sorting, row_id=order_by
    )


def median_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    output_col: str,
    row_id: Sequence[str],
) -> DataFrame:
    """Compute the exact median of each group with a non-null value, averaging the middle two for even counts.

    ``row_id`` is a unique tiebreaker that lets the sort spread even a group of identical values across tasks.
    """

    def median_in_memory(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*quote_columns(keys)).agg(
            F.median("__value").alias(output_col)
        )

    def median_by_sorting(rows: DataFrame) -> DataFrame:
        numbered = _with_group_bounds(rows, keys, ["__value", *row_id])
        middle_rows = numbered.filter("abs(2 * __place - __first - __last) <= 1")
        return middle_rows.groupBy(*quote_columns(keys)).agg(
            F.avg("__value").alias(output_col)
        )

    values = df.select(
        *quote_columns([*keys, *row_id]), col(value).cast("double").alias("__value")
    )
    return route_by_group_size(
        values.filter("__value IS NOT NULL"),
        keys,
        median_in_memory,
        median_by_sorting,
        row_id,
    )


def _with_group_bounds(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's position in a global sort, plus the first and last positions of its group."""
    numbered = number_rows(df, [*keys, *order_by], "__place")
    bounds = {"__first": F.min("__place"), "__last": F.max("__place")}
    return join_group_aggregates(numbered, keys, bounds, row_id=["__place"])
