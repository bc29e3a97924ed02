"""Deduplicate any parent table and cascade the deletes to its child tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsieve.functions.columns import ColumnOrName, quote_columns, quoted
from formsieve.operators.groups import recency_rank, with_group_aggregates
from formsieve.operators.joins import JoinKeys, bloom_anti_joins, normalize_join_keys

KEPT = "kept"
SUPERSEDED = "superseded"


def with_dedup_status(
    df: DataFrame,
    keys: Sequence[str],
    timestamp: ColumnOrName,
    index: str,
    kept_columns: Sequence[str] = (),
) -> DataFrame:
    """Flag superseded rows and identify the row retained for each group.

    Each group retains the row with the latest ``timestamp``; nulls rank last, and ties go to the smallest
    ``index``. Adds the boolean ``superseded`` and the struct ``kept``, which holds ``index`` and
    ``kept_columns`` of the group's retained row.
    """
    latest_row = F.max_by(
        F.struct(*quote_columns([index, *kept_columns])), recency_rank(timestamp, index)
    )
    with_latest_df = with_group_aggregates(df, keys, {KEPT: latest_row}, row_id=[index])
    return with_latest_df.withColumn(
        SUPERSEDED, F.expr(f"{quoted(index)} != {KEPT}.{quoted(index)}")
    )


def get_superseded_rows(
    df: DataFrame, keys: Sequence[str], timestamp: ColumnOrName, index: str
) -> DataFrame:
    """Return the rows superseded by the latest row of their group, with the same columns as the input."""
    return (
        with_dedup_status(df, keys, timestamp, index)
        .filter(SUPERSEDED)
        .drop(KEPT, SUPERSEDED)
    )


def cascade_delete(children: DataFrame, deleted: DataFrame, on: JoinKeys) -> DataFrame:
    """Remove the child rows of deleted parents.

    Orphan rows with a null or unknown parent key are retained; joining to the remaining parents would drop them.
    """
    return cascade_deletes({"children": children}, deleted, on)["children"]


def cascade_deletes(
    tables: Mapping[str, DataFrame], deleted: DataFrame, on: JoinKeys
) -> dict[str, DataFrame]:
    """Apply :func:`cascade_delete` to several child tables. Rows with definitely no match are not shuffled."""
    keys_not_null = " AND ".join(
        f"{quoted(name)} IS NOT NULL" for name in normalize_join_keys(on).values()
    )
    return dict(
        zip(
            tables,
            bloom_anti_joins(list(tables.values()), deleted.filter(keys_not_null), on),
        )
    )


def merge_answers(
    df: DataFrame,
    keys: Sequence[str],
    timestamp: ColumnOrName,
    index: str,
    answer_columns: Sequence[str],
    ids: Sequence[str],
) -> DataFrame:
    """Merge each group into one row, taking the latest non-null value of each answer column.

    The ``ids`` come from the latest row, and ``filled_answers`` counts its nulls that were filled from other rows.
    """
    latest_answers = (
        F.expr(f"max_by({name}, IF({name} IS NULL, NULL, __rank)) AS {name}")
        for name in map(quoted, answer_columns)
    )
    null_count_sql = " + ".join(
        f"IF({quoted(name)} IS NULL, 1, 0)" for name in answer_columns
    )
    ranked_df = df.withColumns(
        {"__rank": recency_rank(timestamp, index), "__blanks": F.expr(null_count_sql)}
    )
    merged_df = ranked_df.groupBy(*quote_columns(keys)).agg(
        F.max_by(F.struct(*quote_columns(ids), "__blanks"), "__rank").alias(KEPT),
        *latest_answers,
        F.count("*").alias("submissions"),
    )
    return merged_df.selectExpr(
        *map(quoted, keys),
        *(f"{KEPT}.{quoted(name)}" for name in ids),
        *map(quoted, answer_columns),
        "submissions",
        f"{KEPT}.__blanks - ({null_count_sql}) AS filled_answers",
    )
