"""Duplicate audit: find rows that share a key and the columns in which they differ.

Works on any flat table. Null keys are grouped together, and a null versus a non-null value counts as a discrepancy.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsieve.functions.columns import (
    col,
    columns_except,
    quote_columns,
    quoted,
    require_columns,
)
from formsieve.functions.comparing import (
    difference_masks,
    disagreement_flags,
    flagged_names,
    unpack_difference_masks,
)
from formsieve.operators.groups import (
    route_by_key_uniqueness,
    distinct_keep_last,
    recency_rank,
)
from formsieve.operators.joins import can_be_broadcast, inner_join, semi_join
from formsieve.operators.lists import (
    MEMBERS,
    NULL_TEXT,
    SEPARATOR,
    ValueList,
    concat_unique_chunked,
    collect_members,
    summarize_members,
    summarize_singleton,
    sorted_members,
)
from formsieve.operators.reshape import unpivot_array, unpivot_columns
from formsieve.operators.skew import route_by_family_size, route_by_group_size
from formsieve.sources.scratch import checkpoint, stash

DISCREPANCY_COLUMNS = ["col_discrep_count", "col_discrep"]

# A callable that accepts the positional arguments of :func:`audit_duplicates` and its ``family`` keyword.
AuditFunction = Callable[..., DataFrame]

# Groups are already sorted when the audit collects their ids. Without this setting, each task sorts them twice more.
SORT_AGGREGATE_CONF = {"spark.sql.execution.replaceHashWithSortAgg": "true"}


def uuid_list(column: str) -> ValueList:
    """Report ``column`` as ``uuid_count`` and ``uuids``."""
    return ValueList(column, "uuid_count", "uuids")


def index_list(column: str) -> ValueList:
    """Report ``column`` as ``index_count`` and ``indexes``."""
    return ValueList(column, "index_count", "indexes")


def compare_groups(
    df: DataFrame, keys: Sequence[str], compared: Sequence[str], **extra: Column
) -> DataFrame:
    """Return one row per key with ``submissions``, ``flags`` and the ``extra`` aggregates.

    ``flags`` marks each compared column whose values differ within the group. The aggregation state per group
    has a fixed size, so this also supports streaming DataFrames.
    """
    aggregates = {
        "submissions": F.count("*"),
        "flags": disagreement_flags(compared),
        **extra,
    }
    return df.groupBy(*quote_columns(keys)).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )


def compare_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str],
    shuffled_by: Sequence[str] = (),
    **extra: Column,
) -> DataFrame:
    """Variant of :func:`compare_groups` for groups that fit in one task, using one bitmask per 32 columns.

    Partial aggregation barely reduces small groups, so their rows are shuffled directly. A column has a discrepancy
    if and only if some row differs from the group's (arbitrary) first row. Each row encodes those differences as
    bitmasks, which ``bit_or`` combines. ``shuffled_by`` optionally names a subset of the keys to partition by.
    """
    first_row = F.first(F.expr(f"struct({', '.join(map(quoted, compared))})")).over(
        Window.partitionBy(*quote_columns(keys))
    )
    masks = difference_masks(compared, "__first")
    with_masks = (
        df.repartition(*quote_columns(shuffled_by or keys))
        .withColumn("__first", first_row)
        .withColumns(masks)
    )
    aggregates = {
        "submissions": F.count("*"),
        **{mask: F.bit_or(mask) for mask in masks},
        **extra,
    }
    groups = with_masks.groupBy(*quote_columns(keys)).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return groups.select(
        *quote_columns(keys),
        "submissions",
        unpack_difference_masks(len(compared)).alias("flags"),
        *extra,
    )


def compare_duplicates(
    df: DataFrame, keys: Sequence[str], compared: Sequence[str]
) -> DataFrame:
    """Return the :func:`compare_groups` result for duplicate keys, choosing the strategy by group size."""
    compare_small, compare_large = (
        partial(fn, keys=keys, compared=compared)
        for fn in (compare_small_groups, compare_groups)
    )
    return route_by_group_size(df, keys, compare_small, compare_large).filter(
        "submissions > 1"
    )


def summarize_discrepancy_flags(
    groups: DataFrame, compared: Sequence[str]
) -> DataFrame:
    """Replace ``flags`` with ``col_discrep_count`` and ``col_discrep``, both null if there are no discrepancies."""
    with_names = groups.withColumn("flags", flagged_names("flags", compared))
    count = F.size("flags").cast("bigint")
    summary = {
        "col_discrep_count": count,
        "col_discrep": F.array_join("flags", SEPARATOR),
    }
    return with_names.withColumns(
        {name: F.when(count > 0, value) for name, value in summary.items()}
    ).drop("flags")


def flag_discrepancies(
    df: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()
) -> DataFrame:
    """Return one row per duplicate key, with a discrepancy flag for each column not in ``keys`` or ``ignore``."""
    compared = columns_except(df.columns, [*keys, *ignore])
    groups = compare_duplicates(df, keys, compared)
    flags = (f"flags[{i}] AS {quoted(name)}" for i, name in enumerate(compared))
    return groups.selectExpr(*map(quoted, keys), *flags)


def summarize_discrepancies(
    df: DataFrame, keys: Sequence[str], compared: Sequence[str]
) -> DataFrame:
    """Return ``submissions`` and the count and names of the differing columns for each key with discrepancies."""
    return summarize_discrepancy_flags(
        compare_duplicates(df, keys, compared).filter(F.array_contains("flags", True)),
        compared,
    )


def build_duplicate_report(
    df: DataFrame,
    keys: Sequence[str],
    ids: Sequence[ValueList],
    order_by: Sequence[str],
    *,
    unique: bool = True,
) -> DataFrame:
    """Run :func:`audit_duplicates` without comparing column values."""
    return audit_duplicates(df, keys, ids, [], order_by, unique=unique).drop(
        *DISCREPANCY_COLUMNS
    )


def audit_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    ids: Sequence[ValueList],
    compared: Sequence[str],
    order_by: Sequence[str],
    *,
    unique: bool = True,
    family: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, including singletons, with its row count, ids and differing columns.

    Non-skewed groups need a single shuffle regardless of how many columns are compared. Only ids are collected
    into lists.

    Args:
        ids: the id columns to count and list; see :func:`uuid_list` and :func:`index_list`.
        order_by: non-null columns that define the order of the listed ids.
        unique: set to ``False`` if ``order_by`` does not uniquely identify rows.
        family: a subset of the keys within which groups tend to list the same ids. Only reduces the shuffle size.
    """
    id_columns = [id_list.column for id_list in ids]
    required = [*keys, *id_columns, *compared, *order_by]
    require_columns(df.columns, required)

    def audit_in_memory(rows: DataFrame, shuffled_by: Sequence[str]) -> DataFrame:
        groups = compare_small_groups(
            rows,
            keys,
            compared,
            shuffled_by,
            **{MEMBERS: sorted_members(order_by, id_columns)},
        )
        return groups.select(
            *quote_columns(keys), "submissions", "flags", *summarize_members(ids)
        )

    def audit_chunked(rows: DataFrame) -> DataFrame:
        if not ids:
            return compare_groups(rows, keys, compared)
        rows = stash(rows.select(*quote_columns(dict.fromkeys(required))))
        # Force a sort-merge join: a few rows can hold very long lists, so this table must not be broadcast.
        id_lists = concat_unique_chunked(rows, keys, ids, order_by).hint("merge")
        return inner_join(compare_groups(rows, keys, compared), id_lists, keys)

    groups = route_by_family_size(
        df,
        keys,
        family,
        audit_in_memory,
        audit_chunked,
        row_id=order_by if unique else (),
    )
    return summarize_discrepancy_flags(groups, compared)


def filtered_audit(
    df: DataFrame,
    keys: Sequence[str],
    ids: Sequence[ValueList],
    compared: Sequence[str],
    order_by: Sequence[str],
    **options,
) -> DataFrame:
    """Variant of :func:`audit_duplicates` for a materialized table with mostly unique keys. Costs two extra scans.

    A row with a unique key cannot have discrepancies, so its report row is built without a shuffle.
    A table small enough to broadcast does not justify the extra scans and is shuffled in full.
    """
    require_columns(
        df.columns, [*keys, *(id_list.column for id_list in ids), *compared, *order_by]
    )

    def audit_singletons(rows: DataFrame) -> DataFrame:
        size = F.lit(1).cast("bigint").alias("submissions")
        flags = unpack_difference_masks(0).alias("flags")
        return summarize_discrepancy_flags(
            rows.select(*quote_columns(keys), size, flags, *summarize_singleton(ids)),
            [],
        )

    audit_groups = partial(
        audit_duplicates,
        keys=keys,
        ids=ids,
        compared=compared,
        order_by=order_by,
        **options,
    )
    return (
        audit_groups(df)
        if can_be_broadcast(df)
        else route_by_key_uniqueness(df, keys, audit_singletons, audit_groups)
    )


def find_conflicting_values(
    df: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str],
    time_col: str,
    index_col: str,
) -> DataFrame:
    """Return one row per key and ``column_name`` with conflicting values, cast to strings.

    ``value_count`` and ``value_list`` give the distinct values ordered by ``index_col``. ``kept_value`` comes
    from the row with the latest ``time_col``, and ``kept_votes`` counts the rows with that value.
    """
    cell_key = [*keys, "column_name"]

    def find_in_memory(rows: DataFrame) -> DataFrame:
        groups = collect_members(rows, keys, [index_col], ["__rank", *compared]).filter(
            f"size({MEMBERS}) > 1"
        )
        kept_position = F.expr(
            f"int(array_position({MEMBERS}.__rank, array_max({MEMBERS}.__rank)))"
        )
        arrays_sql = ", ".join(
            f"CAST({MEMBERS}.{quoted(name)} AS array<string>)" for name in compared
        )
        cells = unpivot_array(
            groups.withColumn("__kept", kept_position),
            [*keys, "__kept"],
            F.expr(f"array({arrays_sql})"),
            compared,
            names_to="column_name",
            values_to="__values",
        )
        distinct_values = F.array_distinct("__values")
        kept_value = F.element_at("__values", col("__kept"))
        return cells.filter(F.size(distinct_values) > 1).select(
            *quote_columns(cell_key),
            F.size(distinct_values).cast("bigint").alias("value_count"),
            F.array_join(distinct_values, SEPARATOR, NULL_TEXT).alias("value_list"),
            kept_value.alias("kept_value"),
            F.size(F.filter("__values", lambda value: value.eqNullSafe(kept_value)))
            .cast("bigint")
            .alias("kept_votes"),
        )

    def find_chunked(rows: DataFrame) -> DataFrame:
        latest_rows = distinct_keep_last(
            rows.select(*quote_columns([*keys, index_col, *compared]), "__rank"),
            keys,
            "__rank",
        )
        cells, latest_cells = (
            unpivot_columns(
                table, [*keys, index_col], compared, "column_name", "value", "string"
            )
            for table in (rows, latest_rows)
        )
        aggregates = F.min(col(index_col)).alias("first"), F.count("*").alias("votes")
        value_counts = checkpoint(
            cells.groupBy(*quote_columns(cell_key), "value").agg(*aggregates)
        )
        kept_values = semi_join(
            value_counts, latest_cells, [*cell_key, "value"]
        ).selectExpr(
            *map(quoted, cell_key), "value AS kept_value", "votes AS kept_votes"
        )
        value_lists = concat_unique_chunked(
            value_counts,
            cell_key,
            [ValueList("value", "value_count", "value_list")],
            ["first"],
        )
        return inner_join(
            value_lists.filter("value_count > 1").hint("merge"), kept_values, cell_key
        )

    ranked = df.withColumn("__rank", recency_rank(time_col, index_col))
    string_columns = [
        name
        for name, data_type in df.dtypes
        if name in compared and data_type == "string"
    ]
    return route_by_group_size(
        ranked,
        keys,
        find_in_memory,
        find_chunked,
        row_id=[index_col],
        texts=string_columns,
    )
