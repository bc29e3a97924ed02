"""Multi-row duplicate audit, for groups whose id lists would not fit in a single value.

Each group is split into as many rows (parts) as its longest list needs. Small groups are collected in one shuffle and
split locally. For larger groups, no task ever holds more than one part of a list: deduplication, sorting and
numbering are distributed across the cluster, and group-level values are added to each part with a salted join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsieve.functions.columns import col, quote_columns, require_columns
from formsieve.operators.audit import (
    DISCREPANCY_COLUMNS,
    compare_groups,
    compare_small_groups,
    summarize_discrepancy_flags,
)
from formsieve.operators.groups import number_by_sorting
from formsieve.operators.lists import (
    LISTED_COLUMN,
    MEMBERS,
    NULL_TEXT,
    SEPARATOR,
    ValueList,
    get_first_occurrences,
    member_values,
    sorted_members,
)
from formsieve.operators.reshape import union_by_name
from formsieve.operators.skew import route_by_family_size, join_group_aggregates
from formsieve.sources.scratch import stash

PART = "part"

# Approximate row count above which a group has enough parts to distribute across all tasks.
_MAX_ROWS_PER_TASK = 10_000


def audit_in_parts(
    df: DataFrame,
    keys: Sequence[str],
    ids: Sequence[ValueList],
    compared: Sequence[str],
    order_by: Sequence[str],
    values_per_part: int,
    family: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`formsieve.operators.audit.audit_duplicates` with one row per key and 1-based ``part``.

    Each part holds the next ``values_per_part`` values of each list, or null once that list is exhausted.
    Concatenating a list's parts in order gives its value in the standard report. Every part repeats the
    group-level counts and discrepancies. ``df`` is scanned several times.
    """
    id_columns = [spec.column for spec in ids]
    require_columns(df.columns, [*keys, *id_columns, *compared, *order_by])
    _validate_part_args(ids, values_per_part)

    def audit_small_groups(
        subset_df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        groups_df = compare_small_groups(
            subset_df,
            keys,
            compared,
            partition_keys,
            **{MEMBERS: sorted_members(order_by, id_columns)},
        )
        return _split_members(
            summarize_discrepancy_flags(groups_df, compared), keys, ids, values_per_part
        )

    def audit_large_groups(subset_df: DataFrame) -> DataFrame:
        return _audit_by_sorting(
            subset_df, keys, ids, compared, order_by, values_per_part
        )

    string_columns = [
        name
        for name, data_type in df.dtypes
        if name in id_columns and data_type == "string"
    ]
    return route_by_family_size(
        df,
        keys,
        family,
        audit_small_groups,
        audit_large_groups,
        row_id=order_by,
        texts=string_columns,
        hot_rows=_MAX_ROWS_PER_TASK,
    )


def _split_members(
    groups_df: DataFrame,
    keys: Sequence[str],
    ids: Sequence[ValueList],
    values_per_part: int,
) -> DataFrame:
    """Explode audited groups into one row per part. Requires the ``MEMBERS`` column."""
    arrays_df = groups_df.withColumns(
        {spec.list_name: member_values(spec) for spec in ids}
    )
    max_length = F.array_max(F.array(*(F.size(col(spec.list_name)) for spec in ids)))
    part_numbers = F.sequence(
        F.lit(1).cast("bigint"), F.ceil(max_length / values_per_part)
    )
    start = ((col(PART) - 1) * values_per_part + 1).cast("int")
    list_columns = []
    for spec in ids:
        values = col(spec.list_name)
        length = F.least(F.size(values), F.lit(values_per_part)).cast("int")
        text = F.array_join(F.slice(values, start, length), SEPARATOR, NULL_TEXT)
        list_columns.append(F.size(values).cast("bigint").alias(spec.count_name))
        list_columns.append(F.when(start <= F.size(values), text).alias(spec.list_name))
    parts_df = arrays_df.withColumn(PART, F.explode(part_numbers))
    return parts_df.select(
        *quote_columns(keys), PART, "submissions", *list_columns, *DISCREPANCY_COLUMNS
    )


def _audit_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    ids: Sequence[ValueList],
    compared: Sequence[str],
    order_by: Sequence[str],
    values_per_part: int,
) -> DataFrame:
    """Compute :func:`audit_in_parts` with a distributed sort, to support groups of any size."""
    summary = F.struct("submissions", *DISCREPANCY_COLUMNS).alias("__summary")
    groups_df = summarize_discrepancy_flags(
        compare_groups(df, keys, compared), compared
    ).select(*quote_columns(keys), summary)
    combined_df = stash(
        union_by_name(
            [
                concat_unique_in_parts(df, keys, ids, order_by, values_per_part),
                groups_df,
            ]
        )
    )

    counts = (F.sum(col(spec.count_name)).alias(spec.count_name) for spec in ids)
    group_aggregates = {"__group": F.max("__summary"), "__counts": F.struct(*counts)}
    parts_df = join_group_aggregates(
        combined_df, keys, group_aggregates, row_id=[PART]
    ).filter(F.isnotnull(PART))
    parts_df = parts_df.withColumns(
        {spec.count_name: col("__counts")[spec.count_name] for spec in ids}
    )
    list_columns = quote_columns(
        name for spec in ids for name in (spec.count_name, spec.list_name)
    )
    discrepancies = (f"__group.{name}" for name in DISCREPANCY_COLUMNS)
    return parts_df.select(
        *quote_columns(keys), PART, "__group.submissions", *list_columns, *discrepancies
    )


def concat_unique_in_parts(
    df: DataFrame,
    keys: Sequence[str],
    list_specs: Sequence[ValueList],
    order_by: Sequence[str],
    values_per_part: int,
) -> DataFrame:
    """Compute :func:`formsieve.operators.lists.collect_sorted` with one row per ``part`` and per-part counts."""
    _validate_part_args(list_specs, values_per_part)
    values_df = get_first_occurrences(df, keys, list_specs, order_by)
    values_df = number_by_sorting(
        values_df, [*keys, LISTED_COLUMN], ["__order"], "__no"
    )
    part = F.expr(f"(__no - 1) div {values_per_part} + 1").alias(PART)
    return values_df.groupBy(*quote_columns(keys), part).agg(
        *(expr for spec in list_specs for expr in _part_aggregates(spec))
    )


def _validate_part_args(list_specs: Sequence[ValueList], values_per_part: int) -> None:
    if values_per_part < 1 or not list_specs:
        raise ValueError("there must be a list, and at least one value per part")


def _part_aggregates(wanted: ValueList) -> list[Column]:
    """Build the aggregate expressions for one list's count and delimited string within a part."""
    is_target_column = col(LISTED_COLUMN) == wanted.column
    values = F.sort_array(
        F.collect_list(F.when(is_target_column, F.struct("__no", "__value")))
    )["__value"]
    text = F.when(
        F.bool_or(is_target_column), F.array_join(values, SEPARATOR, NULL_TEXT)
    )
    return [
        F.count_if(is_target_column).alias(wanted.count_name),
        text.alias(wanted.list_name),
    ]
