"""Collect each group's values into ordered lists, without truncation.

For a skewed group, deduplication, sorting and chunking are distributed across the cluster. Only
the final concatenation of the chunks into one output value runs in a single task. A list that
exceeds Spark's 2 GB limit per value fails the job; :mod:`formsieve.operators.report_parts` has
no such limit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsieve.functions.columns import ColumnOrName, col, quote_columns, quoted
from formsieve.operators.reshape import unpivot_columns
from formsieve.operators.skew import route_by_group_size
from formsieve.operators.sorting import number_rows
from formsieve.settings import SKEWED_GROUP_ROWS

# Delimiter and null placeholder for lists in reports.
SEPARATOR = ", "
NULL_TEXT = "NA"

MEMBERS = "__members"
LISTED_COLUMN = "listed_column"


@dataclass(frozen=True)
class ValueList:
    """Aggregation spec: count the distinct values of ``column`` as ``count_name`` and list them as ``list_name``."""

    column: str
    count_name: str
    list_name: str


def collect_sorted(
    df: DataFrame,
    keys: Sequence[str],
    list_specs: Sequence[ValueList],
    order_by: Sequence[str],
) -> DataFrame:
    """Count and list each group's distinct values, including null, in order of first occurrence."""

    def collect_in_memory(subset_df: DataFrame) -> DataFrame:
        groups_df = collect_members(
            subset_df, keys, order_by, [spec.column for spec in list_specs]
        )
        return groups_df.select(*quote_columns(keys), *summarize_members(list_specs))

    return route_by_group_size(
        df,
        keys,
        collect_in_memory,
        lambda subset_df: concat_unique_chunked(subset_df, keys, list_specs, order_by),
    )


def collect_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Collect each group's values into the array ``name``, sorted by ``order_by`` (must be unique within a group)."""

    def collect_in_memory(subset_df: DataFrame) -> DataFrame:
        groups_df = collect_members(subset_df, keys, order_by, ["__value"])
        return groups_df.select(
            *quote_columns(keys), col(MEMBERS)["__value"].alias(name)
        )

    def collect_chunked(subset_df: DataFrame) -> DataFrame:
        groups_df = collect_members(
            _chunk_values(subset_df, keys, order_by), keys, ["piece_no"], ["__values"]
        )
        return groups_df.select(
            *quote_columns(keys), F.flatten(col(MEMBERS)["__values"]).alias(name)
        )

    values_df = df.select(
        *quote_columns([*keys, *order_by]), col(value).alias("__value")
    )
    return route_by_group_size(
        values_df, keys, collect_in_memory, collect_chunked, row_id=order_by
    )


def collect_members(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collect each group's rows into a sorted array of structs. Use only for groups known to be small."""
    return df.groupBy(*quote_columns(keys)).agg(
        sorted_members(order_by, columns).alias(MEMBERS)
    )


def sorted_members(order_by: Sequence[str], columns: Sequence[str]) -> Column:
    """Build the aggregate expression for the sorted array of structs in :func:`collect_members`."""
    fields = ", ".join(map(quoted, dict.fromkeys([*order_by, *columns])))
    return F.expr(f"sort_array(collect_list(struct({fields})))")


def member_values(wanted: ValueList) -> Column:
    """Extract a list's distinct values as a string array from the output of :func:`collect_members`."""
    return F.expr(
        f"array_distinct(CAST({MEMBERS}.{quoted(wanted.column)} AS array<string>))"
    )


def summarize_members(list_specs: Sequence[ValueList]) -> list[Column]:
    """Build each list's count and delimited string from the output of :func:`collect_members`."""
    columns = []
    for spec in list_specs:
        values = member_values(spec)
        columns.append(F.size(values).cast("bigint").alias(spec.count_name))
        columns.append(F.array_join(values, SEPARATOR, NULL_TEXT).alias(spec.list_name))
    return columns


def summarize_singleton(list_specs: Sequence[ValueList]) -> list[Column]:
    """Build the same columns as :func:`summarize_members` for a single-row group, without aggregating."""
    columns = []
    for spec in list_specs:
        columns.append(F.lit(1).cast("bigint").alias(spec.count_name))
        columns.append(
            F.coalesce(col(spec.column).cast("string"), F.lit(NULL_TEXT)).alias(
                spec.list_name
            )
        )
    return columns


def concat_unique_chunked(
    df: DataFrame,
    keys: Sequence[str],
    list_specs: Sequence[ValueList],
    order_by: Sequence[str],
) -> DataFrame:
    """Compute :func:`collect_sorted` in chunks, to support groups of any size."""
    chunks_df = _chunk_values(
        get_first_occurrences(df, keys, list_specs, order_by),
        [*keys, LISTED_COLUMN],
        ["__order"],
    )
    return chunks_df.groupBy(*quote_columns(keys)).agg(
        *(expr for spec in list_specs for expr in _concat_chunks(spec))
    )


def get_first_occurrences(
    df: DataFrame,
    keys: Sequence[str],
    list_specs: Sequence[ValueList],
    order_by: Sequence[str],
) -> DataFrame:
    """Return one row per group, ``listed_column`` and distinct string ``__value``, with its earliest ``__order``."""
    with_order_df = df.withColumn("__order", F.struct(*quote_columns(order_by)))
    value_columns = list(dict.fromkeys(spec.column for spec in list_specs))
    values_df = unpivot_columns(
        with_order_df,
        [*keys, "__order"],
        value_columns,
        LISTED_COLUMN,
        "__value",
        "string",
    )
    return values_df.groupBy(*quote_columns(keys), LISTED_COLUMN, "__value").agg(
        F.min("__order").alias("__order")
    )


def _concat_chunks(wanted: ValueList) -> list[Column]:
    """Build the aggregate expressions that merge one list's chunks into a count and a delimited string."""
    is_target_column = col(LISTED_COLUMN) == wanted.column
    chunk = F.struct(
        "piece_no", F.array_join("__values", SEPARATOR, NULL_TEXT).alias("text")
    )
    chunk_texts = F.sort_array(F.collect_list(F.when(is_target_column, chunk)))["text"]
    count = F.sum(F.when(is_target_column, F.size("__values")))
    return [
        count.alias(wanted.count_name),
        F.array_join(chunk_texts, SEPARATOR).alias(wanted.list_name),
    ]


def _chunk_values(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Split each group's sorted ``__value`` column into numbered arrays of bounded length."""
    chunk_number = F.expr(f"__place div {SKEWED_GROUP_ROWS.get(df.sparkSession)}")
    numbered_df = number_rows(df, [*keys, *order_by], "__place").withColumn(
        "piece_no", chunk_number
    )
    chunks_df = collect_members(
        numbered_df, [*keys, "piece_no"], ["__place"], ["__value"]
    )
    return chunks_df.select(
        *quote_columns(keys), "piece_no", col(MEMBERS)["__value"].alias("__values")
    )
