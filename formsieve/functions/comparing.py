"""Expressions that compare answers within a group or between two rows.

Comparisons are null-safe, so a null differs from any non-null value. NaN equals NaN and 0.0 equals
-0.0. Per-column expressions are generated as a single SQL string, because building them through the
Column API takes seconds on a form with hundreds of questions.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from formsieve.functions.columns import ColumnOrName, col, quoted

_BITS_PER_MASK = 32


def count_distinct_with_null(column: ColumnOrName) -> Column:
    """Aggregate function: return the exact distinct count, treating null as a value."""
    return F.count_distinct(F.struct(col(column)))


def disagreement_flags(names: Sequence[str]) -> Column:
    """Aggregate function: return a boolean array flagging the columns with multiple distinct values in the group.

    Uses only min, max and count per column, so groups of any size are partially aggregated before the
    shuffle. A distinct count per column would instead expand every row once per column.
    """
    return _to_boolean_array(
        f"NOT (min({name}) <=> max({name})) OR (count({name}) > 0 AND count({name}) < count(*))"
        for name in map(quoted, names)
    )


def difference_masks(names: Sequence[str], other_struct: str) -> dict[str, Column]:
    """Return bitmasks keyed by name, with one bit per column, set where the row differs from ``other_struct``."""
    masks = {}
    for index, name in enumerate(map(quoted, names)):
        mask_name, bit = _mask_and_bit(index)
        masks.setdefault(mask_name, []).append(
            f"IF({name} <=> {quoted(other_struct)}.{name}, 0L, {bit})"
        )
    return {mask_name: F.expr(" | ".join(bits)) for mask_name, bits in masks.items()}


def unpack_difference_masks(num_columns: int) -> Column:
    """Unpack the output of :func:`difference_masks` into a boolean array of length ``num_columns``."""
    return _to_boolean_array(
        "{} & {} != 0".format(*_mask_and_bit(index)) for index in range(num_columns)
    )


def non_null_conflict_flags(names: Sequence[str]) -> Column:
    """Aggregate function: like :func:`disagreement_flags`, but ignores nulls."""
    return _to_boolean_array(
        f"NOT (min({name}) <=> max({name}))" for name in map(quoted, names)
    )


def count_differences(
    left_struct: str, right_struct: str, names: Sequence[str]
) -> Column:
    """Count the fields in ``names`` that differ between two struct columns."""
    pairs = (
        (f"{quoted(left_struct)}.{name}", f"{quoted(right_struct)}.{name}")
        for name in map(quoted, names)
    )
    return F.expr(
        " + ".join(f"IF({left} <=> {right}, 0, 1)" for left, right in pairs) or "0"
    )


def name_array(names: Iterable[str]) -> Column:
    """Build an array literal of column names."""
    escaped = (name.replace("\\", "\\\\").replace("'", "\\'") for name in names)
    return F.expr(
        "CAST(array({}) AS array<string>)".format(
            ", ".join(f"'{name}'" for name in escaped)
        )
    )


def flagged_names(flags: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the ``names`` whose corresponding element in the ``flags`` array is true."""
    flagged = F.array_compact(
        F.zip_with(col(flags), name_array(names), lambda flag, name: F.when(flag, name))
    )
    return F.when(F.array_contains(col(flags), True), flagged).otherwise(name_array([]))


def _mask_and_bit(index: int) -> tuple[str, str]:
    return f"__mask_{index // _BITS_PER_MASK}", f"{1 << index % _BITS_PER_MASK}L"


def _to_boolean_array(conditions: Iterable[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(conditions)}) AS array<boolean>)")
