"""Deterministic, hash-based alternatives to random numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from formsieve.functions.columns import ColumnOrName, col

_DOUBLE_BITS = 53


def fingerprint(columns: Sequence[ColumnOrName]) -> Column:
    """Return a 64-bit hash of the values and their null flags, since ``xxhash64`` alone skips nulls."""
    values = [col(column) for column in columns]
    return F.xxhash64(*values, *map(F.isnull, values))


def uniform_hash(columns: Sequence[ColumnOrName], seed: int = 0) -> Column:
    """Hash the values to a number in [0, 1), independent of row order, partitioning and task retries."""
    bits = F.shiftrightunsigned(fingerprint([F.lit(seed), *columns]), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def hash_bucket(columns: Sequence[ColumnOrName], num_buckets: int) -> Column:
    """Return a bucket id from 0 to ``num_buckets`` - 1, distributing distinct values uniformly."""
    return F.floor(uniform_hash(columns, seed=num_buckets) * num_buckets).cast("int")
