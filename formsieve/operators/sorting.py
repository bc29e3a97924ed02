"""Nulls-last sorting in either direction, and global row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formsieve.functions.columns import ColumnOrName, col, text_bytes
from formsieve.sources.scratch import checkpoint

# Number of partition row counts that one task handles in the prefix sum.
PARTITIONS_PER_BLOCK = 1024

_IDS_PER_PARTITION = 2**33


def descending(column: ColumnOrName) -> Column:
    """Return a descending sort expression with nulls last."""
    return col(column).desc_nulls_last()


def sort_keys(order_by: Sequence[ColumnOrName]) -> list[Column]:
    """Build sort expressions, treating plain column names as ascending with nulls last."""
    return [
        col(key).asc_nulls_last() if isinstance(key, str) else key for key in order_by
    ]


def sort_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort by column names and :func:`descending` keys. End ``order_by`` with a row id for a stable sort."""
    return df.orderBy(*sort_keys(order_by))


def sort_by_bytes(
    df: DataFrame, order_by: Sequence[ColumnOrName], texts: Sequence[str], unit: int
) -> DataFrame:
    """Sort like :func:`sort_rows`, roughly balancing partitions by the byte size of the ``texts`` columns.

    Spark range-partitions by row count, so large rows that sort together end up in one task. To compensate,
    each row gets one temporary padding row, without the text columns, per ``unit`` bytes of text beyond the
    first unit. Set ``unit`` to the text size of a typical row. ``df`` is scanned twice.
    """
    padding_count = F.floor((text_bytes(texts) - 1) / unit).cast("int")
    padding_rows = df.withColumn(
        "__stand_in", F.explode(F.array_repeat(F.lit(True), padding_count))
    ).drop(*texts)
    sorted_df = sort_rows(
        df.unionByName(padding_rows, allowMissingColumns=True), order_by
    )
    # The second condition is always false. It stops the optimizer from pushing the filter below the sort.
    return sorted_df.filter("__stand_in IS NULL OR spark_partition_id() < 0").drop(
        "__stand_in"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Sort ``df`` and add a 1-based row number as column ``name``."""
    return number_sorted(sort_rows(df, order_by), name)


def number_sorted(df: DataFrame, name: str) -> DataFrame:
    """Add a 1-based row number as column ``name`` to an already sorted DataFrame.

    An unpartitioned window would sort all rows in one task. Instead, each range partition numbers its rows
    locally and adds an offset from a prefix sum of partition sizes. Nothing is collected, and the plan does not
    depend on the partition count. The sorted rows are checkpointed first so the partitioning stays stable even if
    executors are lost.
    """
    # The lower bits of monotonically_increasing_id are the 0-based row position within the partition.
    position_cols = {
        "__partition": F.spark_partition_id(),
        "__row": F.monotonically_increasing_id() % _IDS_PER_PARTITION,
    }
    indexed = checkpoint(df.withColumns(position_cols))
    offsets = _with_partition_offsets(
        indexed.groupBy("__partition").agg(F.count("*").alias("size"))
    )
    # Broadcast the offsets (one row per partition), since a shuffle would lose the sort order.
    joined = indexed.join(
        F.broadcast(offsets.selectExpr("__partition", "rows_before AS __offset")),
        "__partition",
    )
    return joined.withColumn(name, F.expr("__offset + __row + 1")).drop(
        *position_cols, "__offset"
    )


def _with_partition_offsets(partition_sizes: DataFrame) -> DataFrame:
    """Add row offsets using a two-level prefix sum: within each block of partitions, then over block totals in one task."""

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum("size").over(window) - F.col("size")

    with_block = partition_sizes.withColumn(
        "block", F.expr(f"__partition div {PARTITIONS_PER_BLOCK}")
    )
    block_totals = with_block.groupBy("block").agg(F.sum("size").alias("size"))
    block_offsets = block_totals.select(
        "block", exclusive_prefix_sum(Window.orderBy("block")).alias("before_block")
    )
    local_offsets = with_block.withColumn(
        "in_block",
        exclusive_prefix_sum(Window.partitionBy("block").orderBy("__partition")),
    )
    return local_offsets.join(F.broadcast(block_offsets), "block").withColumn(
        "rows_before", F.expr("before_block + in_block")
    )
