"""Expressions that map coded answers and form branches to readable labels."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from formsieve.functions.columns import ColumnOrName, col


def recode(code: ColumnOrName, labels: Mapping[Any, Any]) -> Column:
    """Map ``code`` to its label. Null and unmapped codes return null."""
    return first_label((col(code) == value, label) for value, label in labels.items())


def label_first_present(labels: Mapping[str, str | None]) -> Column:
    """Return the label of the first non-null column. ``labels`` maps column names to labels."""
    return first_label(
        (F.isnotnull(col(name)), label) for name, label in labels.items()
    )


def first_label(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Return the label of the first matching (condition, label) pair, or null if none matches."""
    case_expr = None
    for condition, label in cases:
        case_expr = (
            F.when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return F.lit(None).cast("string") if case_expr is None else case_expr
