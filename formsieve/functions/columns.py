"""Helpers for column name quoting, column ranges and schema validation.

Exported forms have column names such as ``hand washing/water.ok``, so names are always treated as literal identifiers.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


class SchemaError(ValueError):
    """Raised when a required table or column is missing or does not match the expected schema."""


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_columns(columns: Iterable[ColumnOrName]) -> list[ColumnOrName]:
    """Quote column names for ``select`` or ``groupBy``. Expressions pass through unchanged."""
    return [quoted(column) if isinstance(column, str) else column for column in columns]


def col(column: ColumnOrName) -> Column:
    """Reference a column by its literal name. Expressions pass through unchanged."""
    return F.expr(quoted(column)) if isinstance(column, str) else column


def text_bytes(names: Iterable[str]) -> Column:
    """Return the total size in bytes of the given string columns for each row."""
    return sum(
        (F.zeroifnull(F.octet_length(col(name))) for name in names),
        F.lit(0).cast("bigint"),
    )


def require_columns(
    columns: Sequence[str], required: Iterable[str], table: str = "the table"
) -> None:
    """Raise a :class:`SchemaError` listing any required columns that are missing from ``columns``."""
    missing = [name for name in dict.fromkeys(required) if name not in columns]
    if missing:
        raise SchemaError(
            f"{table} lacks the column(s) {', '.join(missing)}; it has {', '.join(columns)}"
        )


def require_no_column_collisions(
    columns: Sequence[str], new_columns: Iterable[str], table: str = "the table"
) -> None:
    """Raise a :class:`SchemaError` if a new column would overwrite an existing one. Case-insensitive, like Spark."""
    existing = {name.lower() for name in columns}
    collisions = [name for name in new_columns if name.lower() in existing]
    if collisions:
        raise SchemaError(
            f"{table} already has the column(s) {', '.join(collisions)}; rename them first"
        )


def column_range(columns: Sequence[str], first: str, last: str) -> list[str]:
    """Return the column names from ``first`` to ``last`` inclusive, in schema order."""
    require_columns(columns, [first, last])
    start, stop = sorted([columns.index(first), columns.index(last)])
    return list(columns[start : stop + 1])


def columns_except(columns: Iterable[str], ignore: Iterable[str]) -> list[str]:
    """Return the column names not in ``ignore``, in schema order. ``ignore`` may contain duplicate or unknown names."""
    ignored = set(ignore)
    return [name for name in columns if name not in ignored]
