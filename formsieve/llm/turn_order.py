"""Order the turns within each conversation, including conversations too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formsieve.functions.columns import ColumnOrName
from formsieve.operators.skew import route_by_group_size, join_group_aggregates
from formsieve.operators.sorting import number_rows, sort_keys


def with_position(turns: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``position``, a 1-based row number per ``conv_id``. Ties in ``order_by`` get consecutive positions."""

    def number_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy("conv_id").orderBy(*sort_keys(order_by))
        return df.withColumn("position", F.row_number().over(window).cast("long"))

    def number_with_range_partitions(df: DataFrame) -> DataFrame:
        # The ``origin`` tiebreaker lets duplicate rows be split across range partitions.
        numbered = number_rows(
            df.withColumn("origin", F.spark_partition_id()),
            ["conv_id", *order_by, "origin"],
            "place",
        )
        numbered = join_group_aggregates(
            numbered, ["conv_id"], {"first_place": F.min("place")}, ["place"]
        )
        return numbered.selectExpr(*df.columns, "place - first_place + 1 AS position")

    return route_by_group_size(
        turns, ["conv_id"], number_with_window, number_with_range_partitions
    )
