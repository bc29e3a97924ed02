"""DuckDB SQL reference queries for the jobs on non-form schemas."""

from formsieve.plans import shared_sql as sql

EVENT_REPORT = f"""
SELECT user_id, event_type, CAST(ts AS DATE) AS event_day, count(*) AS submissions,
    count(DISTINCT event_id) AS index_count, {sql.value_list("event_id", "event_id")} AS indexes,
    {sql.discrepancy_aggregates(["value", "props"])}
FROM events GROUP BY user_id, event_type, event_day"""

REMAINING_LINES = """WITH ranked AS (
    SELECT o_orderkey, o_custkey, count(*) OVER customer_month - 1 AS replaced_orders,
        row_number() OVER (customer_month ORDER BY o_orderdate DESC, o_orderkey) AS place
    FROM orders WINDOW customer_month AS (PARTITION BY o_custkey, year(o_orderdate), month(o_orderdate)))
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, o_custkey, replaced_orders
FROM lineitem LEFT JOIN ranked ON l_orderkey = o_orderkey WHERE place IS NULL OR place = 1"""
