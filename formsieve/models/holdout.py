"""Deterministic train/holdout split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formsieve.functions.columns import quoted

HELD_OUT = "held_out"
_NUM_FOLDS = 5


def is_held_out(index_col: str) -> Column:
    """Flag every fifth submission as held out, based on ``index_col``. Held-out rows are scored like any other."""
    return F.expr(f"pmod({quoted(index_col)}, {_NUM_FOLDS}) <=> 0")
