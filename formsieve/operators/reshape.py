"""Union tables, unpivot columns and explode delimited strings into rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, NumericType

from formsieve.functions.columns import (
    ColumnOrName,
    SchemaError,
    col,
    quote_columns,
    quoted,
)
from formsieve.functions.comparing import name_array

# Manually entered lists are delimited by a comma or semicolon, followed by optional whitespace.
LIST_SEPARATOR = r"[,;]\s*"


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicate rows and filling missing columns with null.

    A column must not be numeric in one table and a string in another, which Spark would silently coerce.
    """
    tables = list(tables)
    seen_types: dict[str, DataType] = {}
    for field in (
        field
        for table in tables
        for field in table.schema
        if field.dataType != NullType()
    ):
        first_type = seen_types.setdefault(field.name, field.dataType)
        current_type = field.dataType
        both_numeric = isinstance(first_type, NumericType) and isinstance(
            current_type, NumericType
        )
        if (
            not both_numeric
            and first_type.simpleString() != current_type.simpleString()
        ):
            raise SchemaError(
                f"{field.name} is both {first_type.simpleString()} and {current_type.simpleString()}"
            )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def stack_tables(tables: Mapping[str, DataFrame], names_to: str) -> DataFrame:
    """Apply :func:`union_by_name`, adding a leading column with each row's source table name."""
    return union_by_name(
        table.select(F.lit(name).alias(names_to), "*") for name, table in tables.items()
    )


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    names_to: str,
    values_to: str,
    value_type: str | None = None,
) -> DataFrame:
    """Unpivot to one row per input row and column, keeping nulls. Columns of mixed types require ``value_type``."""
    values = (
        f"CAST({name} AS {value_type})" if value_type else name
        for name in map(quoted, columns)
    )
    return unpivot_array(
        df, ids, F.expr(f"array({', '.join(values)})"), columns, names_to, values_to
    )


def unpivot_array(
    df: DataFrame,
    ids: Sequence[str],
    values: ColumnOrName,
    names: Sequence[str],
    names_to: str,
    values_to: str,
) -> DataFrame:
    """Explode the array ``values`` into name/value rows. The array must have one element per entry in ``names``."""
    exploded_df = df.select(
        *quote_columns(ids), F.posexplode(col(values)).alias("__place", values_to)
    )
    name = F.get(name_array(names), col("__place"))
    return exploded_df.select(
        *quote_columns(ids), name.alias(names_to), quoted(values_to)
    )


def split_rows(
    df: DataFrame, column: str, position_column: str, separator: str = LIST_SEPARATOR
) -> DataFrame:
    """Explode the delimited string ``column`` into one row per item, adding a 1-based ``position_column``.

    Empty items are kept, and a null string produces one row with a null item and position.
    """
    exploded_df = df.select(
        "*",
        F.posexplode_outer(F.split(col(column), separator)).alias("__place", "__item"),
    )
    return exploded_df.withColumns(
        {column: col("__item"), position_column: col("__place") + 1}
    ).drop("__place", "__item")
