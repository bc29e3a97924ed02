"""Projections that select columns by range, position or exclusion."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from formsieve.functions.columns import (
    column_range,
    columns_except,
    quote_columns,
    require_columns,
    require_no_column_collisions,
)
from formsieve.spec import ColumnRange


def select_columns(df: DataFrame, *wanted: str | ColumnRange) -> DataFrame:
    """Select columns and column ranges in the given order, ignoring duplicates."""
    names = []
    for selector in wanted:
        names += (
            [selector] if isinstance(selector, str) else selector.resolve(df.columns)
        )
    require_columns(df.columns, names)
    return df.select(*quote_columns(dict.fromkeys(names)))


def select_except(df: DataFrame, ignore: Iterable[str]) -> DataFrame:
    """Select all columns not in ``ignore``, which may contain duplicate or unknown names."""
    return df.select(*quote_columns(columns_except(df.columns, ignore)))


def drop_column_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Drop the columns from ``first`` through ``last``."""
    return select_except(df, column_range(df.columns, first, last))


def drop_leading_columns(df: DataFrame, count: int) -> DataFrame:
    """Drop the first ``count`` columns."""
    if not 0 <= count <= len(df.columns):
        raise ValueError(f"cannot drop {count} of {len(df.columns)} columns")
    return df.select(*quote_columns(df.columns[count:]))


def derive_column(
    df: DataFrame,
    name: str,
    value: Column,
    *,
    before: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Insert a column before or after an existing column, or at the end by default."""
    if before and after:
        raise ValueError("give before or after, not both")
    require_no_column_collisions(df.columns, [name])
    position = len(df.columns)
    if anchor_column := before or after:
        require_columns(df.columns, [anchor_column])
        position = df.columns.index(anchor_column) + bool(after)
    columns = quote_columns(df.columns)
    return df.select(*columns[:position], value.alias(name), *columns[position:])
