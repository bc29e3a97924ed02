"""Diff two versions of a table.

Most rows are unchanged, so change detection shuffles only keys and 64-bit fingerprints. A Bloom filter of the
changed keys then selects the few full rows that need a column-level comparison.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from formsieve.functions.columns import (
    col,
    columns_except,
    quote_columns,
    require_columns,
    require_no_column_collisions,
)
from formsieve.functions.comparing import flagged_names
from formsieve.functions.hashing import fingerprint
from formsieve.operators.audit import compare_groups
from formsieve.operators.joins import left_join
from formsieve.operators.key_filter import KeyFilter
from formsieve.operators.lists import SEPARATOR
from formsieve.operators.reshape import union_by_name
from formsieve.sources.scratch import stash

_IS_LATER = "__is_later"
_NESTED_TYPES = StructType, ArrayType, MapType
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def table_changes(
    earlier: DataFrame, later: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per ``key`` that differs, with ``change_kind`` set to ``added``, ``removed`` or ``changed``.

    ``changed_columns`` lists, in schema order, the columns in which a changed key has multiple values. Key and value
    comparisons are null-safe, and a column missing from one version is treated as null. Rows with a duplicate key are
    compared as a multiset, so a different row count alone is also a change. Either version may be empty.
    """
    for name, table in {
        "the earlier version": earlier,
        "the later version": later,
    }.items():
        require_columns(table.columns, key, name)
        require_no_column_collisions(table.columns, [_IS_LATER], name)
    combined = union_by_name(
        [
            earlier.withColumn(_IS_LATER, F.lit(False)),
            later.withColumn(_IS_LATER, F.lit(True)),
        ]
    )
    compared = columns_except(combined.columns, [*key, _IS_LATER])
    # Serialize nested columns to JSON: Spark cannot compare maps, and its hash functions skip nested nulls.
    nested_columns = [
        name
        for name in compared
        if isinstance(combined.schema[name].dataType, _NESTED_TYPES)
    ]
    combined = combined.withColumns(
        {
            name: F.to_json(col(name), _TIMESTAMP_FORMAT_OPTIONS)
            for name in nested_columns
        }
    )

    changes = stash(_find_changed_keys(combined, key, compared))
    candidates, _ = KeyFilter.build(
        changes.filter("change_kind = 'changed'"), key
    ).split(combined, key)
    changed_names = F.nullif(
        F.array_join(flagged_names("flags", compared), SEPARATOR), F.lit("")
    )
    column_diffs = compare_groups(candidates, key, compared).select(
        *quote_columns(key), changed_names.alias("changed_columns")
    )
    columns_if_changed = F.expr("IF(change_kind = 'changed', changed_columns, NULL)")
    return left_join(changes, column_diffs, key).withColumn(
        "changed_columns", columns_if_changed
    )


def _find_changed_keys(
    df: DataFrame, key: Sequence[str], compared: Sequence[str]
) -> DataFrame:
    row_hash = fingerprint([*key, *compared]).cast("decimal(20)")
    is_later = F.col(_IS_LATER)
    checksums = F.sum(F.when(~is_later, row_hash)).alias("__earlier"), F.sum(
        F.when(is_later, row_hash)
    ).alias("__later")
    change_kind = F.expr(
        "CASE WHEN __earlier IS NULL THEN 'added' WHEN __later IS NULL THEN 'removed' ELSE 'changed' END"
    )
    changed_keys = (
        df.groupBy(*quote_columns(key))
        .agg(*checksums)
        .filter("NOT (__earlier <=> __later)")
    )
    return changed_keys.select(*quote_columns(key), change_kind.alias("change_kind"))
