"""Duplicate audit and deduplication jobs for tables with non-form schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.functions.columns import col, columns_except
from formsieve.operators.audit import audit_duplicates, index_list
from formsieve.operators.groups import latest_per_group
from formsieve.operators.joins import anti_join, left_join
from formsieve.operators.resolve import cascade_delete
from formsieve.sources.scratch import checkpoint, resolve_output_dir, stash
from formsieve.sources.tables import read_bundle, read_table, write_bundle


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events by user, type and day, and report the columns with conflicting values."""
    events = read_table(spark, data_dir, "events").withColumn(
        "event_day", col("ts").cast("date")
    )
    keys = ["user_id", "event_type", "event_day"]
    compare_columns = columns_except(events.columns, [*keys, "event_id", "ts"])
    return audit_duplicates(
        events,
        keys,
        [index_list("event_id")],
        compare_columns,
        ["event_id"],
        unique=False,
    )


def clean_orders_with_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest order per customer and month, cascade the deletes to line items, and write both tables.

    Returns the remaining line items, each with its customer and the number of orders its order superseded.
    """
    target_dir = resolve_output_dir(
        spark, "clean_orders_with_lines", data_dir, output_dir
    )
    orders, line_items = read_bundle(spark, data_dir, ["orders", "lineitem"]).values()
    join_keys = {"l_orderkey": "o_orderkey"}
    keys = ["o_custkey", F.trunc(col("o_orderdate").cast("date"), "month")]
    latest_df = stash(
        latest_per_group(
            orders, keys, "o_orderdate", "o_orderkey", replaced_orders=F.count("*") - 1
        )
    )
    superseded_ids = checkpoint(
        anti_join(orders.select("o_orderkey"), latest_df, ["o_orderkey"])
    )
    remaining_items = cascade_delete(line_items, superseded_ids, join_keys)
    outputs = write_bundle(
        {"orders": latest_df.drop("replaced_orders"), "lineitem": remaining_items},
        target_dir,
    )
    return left_join(outputs["lineitem"], latest_df, join_keys).select(
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        "l_suppkey",
        "o_custkey",
        "replaced_orders",
    )
