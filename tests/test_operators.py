"""Tests for the schema-independent operators against plain Python reference implementations."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from formsieve.functions.columns import SchemaError
from formsieve.operators import audit, groups, joins, projection, reshape, skew
from formsieve.operators.components import connected_components
from formsieve.operators.lists import ValueList, collect_in_order, collect_sorted
from formsieve.operators.profile import profile_table
from formsieve.operators.resolve import cascade_delete, get_superseded_rows
from formsieve.operators.sorting import descending, number_rows, sort_rows
from formsieve.settings import SKEWED_GROUP_ROWS
from formsieve.spec import ColumnRange
from tests.compare import assert_same_rows, collect_tuples, values

KEY, VALUE, ID = "the.key", "a/b value", "row id"


def make_rows() -> list[tuple]:
    """Build (key, value, id) rows with sparse IDs, a hot key on a third of the rows, a null key and singleton keys."""
    rng = random.Random(7)
    keys = ["big"] * 40 + [None] * 10 + [f"k{rng.randrange(50)}" for _ in range(70)]
    ids = rng.sample(range(-(10**15), 10**15), len(keys))
    return [
        (key, rng.choice([None, 1, 2, 3, 8]), row_id) for key, row_id in zip(keys, ids)
    ]


ROWS = make_rows()
ROWS_BY_KEY = defaultdict(list)
for _row in sorted(ROWS, key=lambda row: row[2]):
    ROWS_BY_KEY[_row[0]].append(_row)


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, [KEY, VALUE, ID]).repartition(5).checkpoint()


def collect_by_id(df, column):
    return dict(collect_tuples(df, ID, column))


def test_projections(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["a", "b.c", "d", "e"])
    assert projection.select_columns(df, "e", ColumnRange("b.c", "e")).columns == [
        "e",
        "b.c",
        "d",
    ]
    assert projection.select_except(df, ["d", "d", "unknown"]).columns == [
        "a",
        "b.c",
        "e",
    ]
    assert projection.drop_column_range(df, "b.c", "d").columns == ["a", "e"]
    assert projection.drop_leading_columns(df, 2).columns == ["d", "e"]
    assert projection.derive_column(df, "x", F.lit(0), before="b.c").columns == [
        "a",
        "x",
        "b.c",
        "d",
        "e",
    ]
    assert projection.derive_column(df, "x", F.lit(0), after="b.c").columns == [
        "a",
        "b.c",
        "x",
        "d",
        "e",
    ]
    assert projection.derive_column(df, "x", F.lit(0)).columns[-1] == "x"
    with pytest.raises(SchemaError, match="already has"):
        projection.derive_column(df, "A", F.lit(0))


def test_joins_are_null_safe(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c")], "other int, v string"
    )
    join_keys = {"k": "other"}
    assert collect_tuples(joins.inner_join(left, right, join_keys)) == [
        (1, "a"),
        (1, "b"),
        (None, "c"),
    ]
    assert collect_tuples(joins.left_join(left, right, join_keys)) == [
        (1, "a"),
        (1, "b"),
        (2, None),
        (None, "c"),
    ]
    assert values(joins.semi_join(left, right, join_keys), "k") == [1, None]
    assert values(joins.anti_join(left, right, join_keys), "k") == [2]
    assert values(joins.exclude_keys(left, "k", right.dropna(), "other"), "k") == [
        2,
        None,
    ]
    assert values(cascade_delete(left, right, join_keys), "k") == [2, None]
    with pytest.raises(SchemaError, match="already has"):
        joins.inner_join(right, right, ["other"])


def test_union_fills_missing_columns_and_rejects_incompatible_types(spark):
    df1 = spark.sql("SELECT 1 a, 'x' b")
    df2 = spark.sql("SELECT true c, 2.5D a")
    assert collect_tuples(reshape.union_by_name([df1, df2, df1])) == [
        (1, "x", None),
        (1, "x", None),
        (2.5, None, True),
    ]
    with pytest.raises(SchemaError, match="a is both int and string"):
        reshape.union_by_name([df1, spark.sql("SELECT '1' a")])


def test_split_rows_keeps_empty_items_and_null_lists(spark):
    df = spark.createDataFrame([(1, "4, 5;;6"), (2, None)], "id int, items string")
    expected = [(1, 1, "4"), (1, 2, "5"), (1, 3, ""), (1, 4, "6"), (2, None, None)]
    assert (
        collect_tuples(reshape.split_rows(df, "items", "no"), "id", "no", "items")
        == expected
    )


def test_sorting_and_numbering_put_nulls_last_across_partitions(table, configured):
    order_by = [descending(VALUE), KEY, ID]
    expected = sorted(
        ROWS,
        key=lambda row: (
            row[1] is None,
            -(row[1] or 0),
            row[0] is None,
            row[0] or "",
            row[2],
        ),
    )
    assert [tuple(row) for row in sort_rows(table, order_by).collect()] == expected
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(table, order_by, "no")
        assert numbered_df.rdd.getNumPartitions() > 1
        assert [tuple(row) for row in numbered_df.collect()] == [
            (*row, i) for i, row in enumerate(expected, start=1)
        ]
    assert number_rows(table.filter("false"), order_by, "no").isEmpty()


def test_deduplication_keeps_one_row_per_group(table):
    def get_expected_rows(sign):
        return {
            min(rows, key=lambda row: (row[1] is None, sign * (row[1] or 0), row[2]))
            for rows in ROWS_BY_KEY.values()
        }

    assert set(
        collect_tuples(groups.latest_per_group(table, [KEY], VALUE, ID))
    ) == get_expected_rows(-1)
    assert set(
        collect_tuples(groups.earliest_per_group(table, [KEY], VALUE, ID))
    ) == get_expected_rows(1)
    assert set(collect_tuples(groups.distinct_keep_first(table, [KEY], [ID]))) == {
        rows[0] for rows in ROWS_BY_KEY.values()
    }
    assert set(collect_tuples(groups.distinct_keep_last(table, [KEY], ID))) == {
        rows[-1] for rows in ROWS_BY_KEY.values()
    }


@pytest.mark.usefixtures("either_path")
class TestOnBothPaths:
    def test_union_of_latest_and_superseded_rows_equals_input(self, table):
        latest_df = groups.latest_per_group(table, [KEY], VALUE, ID)
        assert_same_rows(
            latest_df.union(get_superseded_rows(table, [KEY], VALUE, ID)), table
        )

    def test_duplicate_rows(self, table):
        expected = {
            row[2]: len(rows)
            for rows in ROWS_BY_KEY.values()
            for row in rows
            if len(rows) > 1
        }
        assert (
            collect_by_id(groups.find_duplicate_rows(table, [KEY], [ID]), "submissions")
            == expected
        )

    def test_row_numbers_within_groups(self, table):
        expected = {
            row[2]: i
            for rows in ROWS_BY_KEY.values()
            for i, row in enumerate(rows, start=1)
        }
        assert (
            collect_by_id(groups.number_within_groups(table, [KEY], [ID], "no"), "no")
            == expected
        )

    def test_lag_within_groups(self, table):
        expected = {
            row[2]: rows[i - 1][1] if i else None
            for rows in ROWS_BY_KEY.values()
            for i, row in enumerate(rows)
        }
        assert (
            collect_by_id(
                groups.with_previous(table, [KEY], [ID], VALUE, "before"), "before"
            )
            == expected
        )

    def test_median(self, table):
        values_by_key = {
            key: [row[1] for row in rows if row[1] is not None]
            for key, rows in ROWS_BY_KEY.items()
        }
        expected = {
            key: statistics.median(group_values)
            for key, group_values in values_by_key.items()
            if group_values
        }
        assert (
            dict(
                collect_tuples(
                    groups.median_per_group(table, [KEY], VALUE, "median", [ID])
                )
            )
            == expected
        )

    def test_ordered_arrays(self, table):
        expected = {key: [row[1] for row in rows] for key, rows in ROWS_BY_KEY.items()}
        assert (
            dict(collect_tuples(collect_in_order(table, [KEY], [ID], VALUE, "all")))
            == expected
        )

    def test_lists_distinct_values_in_first_seen_order(self, table):
        distinct_by_key = {
            key: list(dict.fromkeys(str(row[1] or "NA") for row in rows))
            for key, rows in ROWS_BY_KEY.items()
        }
        result_df = collect_sorted(
            table, [KEY], [ValueList(VALUE, "count", "list")], [ID]
        )
        assert set(collect_tuples(result_df)) == {
            (key, len(items), ", ".join(items))
            for key, items in distinct_by_key.items()
        }

    def test_audit_compares_signed_zeros_nans_and_nulls_by_value(self, spark):
        nan = float("nan")
        cases = {
            "zeros": [0.0, -0.0, 0.0],
            "nans": [nan] * 3,
            "blanks": [None] * 3,
            "blank": [1.0, None, 1.0],
        }
        rows = [
            (key, value, i)
            for key, group_values in cases.items()
            for i, value in enumerate(group_values)
        ]
        report_df = audit.audit_duplicates(
            spark.createDataFrame(rows, [KEY, VALUE, ID]), [KEY], [], [VALUE], [ID]
        )
        assert dict(collect_tuples(report_df, KEY, "col_discrep")) == {
            "zeros": None,
            "nans": None,
            "blanks": None,
            "blank": VALUE,
        }


def test_audit_handles_wide_and_empty_tables(spark):
    columns = [f"part {i // 20}/q.{i}" for i in range(300)]
    answer_exprs = (
        f"{'id' if i in (7, 299) else i} AS `{name}`" for i, name in enumerate(columns)
    )
    wide_df = spark.range(2).selectExpr("'same' AS key", "id", *answer_exprs)
    args = ["key"], [audit.index_list("id")], columns, ["id"]
    assert collect_tuples(audit.audit_duplicates(wide_df, *args)) == [
        ("same", 2, 2, "0, 1", 2, "part 0/q.7, part 14/q.299")
    ]
    assert audit.audit_duplicates(wide_df.filter("false"), *args).isEmpty()


def test_chunked_aggregation_produces_complete_lists(table, configured):
    with configured({SKEWED_GROUP_ROWS.key: 8}):
        report_df = audit.build_duplicate_report(
            table, [KEY], [audit.index_list(ID)], [ID]
        )
        actual = set(collect_tuples(report_df, KEY, "index_count", "indexes"))
    assert actual == {
        (key, len(rows), ", ".join(str(row[2]) for row in rows))
        for key, rows in ROWS_BY_KEY.items()
    }


@pytest.mark.parametrize("row_id", [["id"], []], ids=["with ids", "without ids"])
def test_only_oversized_groups_use_skew_path(spark, row_id):
    input_df = spark.range(600_000).selectExpr(
        "IF(id < 200000, NULL, id div 1000) AS key", "id"
    )
    default_fn, skew_fn = (
        lambda df, path=path: df.withColumn("path", F.lit(path))
        for path in ("ordinary", "hot")
    )
    routed_df = skew.route_by_group_size(input_df, ["key"], default_fn, skew_fn, row_id)
    assert collect_tuples(routed_df.groupBy("path").count()) == [
        ("hot", 200_000),
        ("ordinary", 400_000),
    ]


def test_small_group_with_long_strings_uses_skew_path(spark):
    input_df = spark.range(10_000).selectExpr(
        "id % 2 AS key", "id", "repeat('x', int(id % 2 * 10000)) AS remark"
    )
    default_fn, skew_fn = (
        lambda df, path=path: df.select("key", F.lit(path).alias("path"))
        for path in ("ordinary", "hot")
    )
    routed_df = skew.route_by_group_size(
        input_df, ["key"], default_fn, skew_fn, ["id"], texts=["remark"]
    )
    assert collect_tuples(routed_df.distinct()) == [(0, "ordinary"), (1, "hot")]


def test_all_rows_use_skew_path_when_hot_keys_exceed_limit(
    table, configured, monkeypatch
):
    expected = collect_tuples(groups.find_duplicate_rows(table, [KEY], [ID]))
    monkeypatch.setattr(skew, "_MAX_LISTED_GROUPS", 1)
    with configured({SKEWED_GROUP_ROWS.key: 3}):
        assert (
            skew.route_by_group_size(table, [KEY], ordinary=None, hot=lambda df: df)
            is table
        )
        assert (
            collect_tuples(groups.find_duplicate_rows(table, [KEY], [ID])) == expected
        )


def test_connected_components_of_long_shuffled_chain_and_cycle(spark):
    nodes = random.Random(3).sample(range(1000), 200)
    chain, cycle = nodes[:150], nodes[150:]
    edges = [*zip(chain, chain[1:]), *zip(cycle, cycle[1:] + cycle[:1])] * 2
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = sorted(
        (node, min(component))
        for component in (chain, cycle)
        for node in component
        if node != min(component)
    )
    assert collect_tuples(connected_components(edges_df)) == expected


def test_profile_handles_empty_table(spark):
    profile_df = profile_table(spark.createDataFrame([], "a int, b string"))
    assert collect_tuples(profile_df) == [("a", 1, 0, 0, 0, 0), ("b", 2, 0, 0, 0, 0)]
