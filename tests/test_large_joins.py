"""Tests for large-table joins, comparisons and row numbering against their baseline implementations."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from formsieve.operators import sorting
from formsieve.operators.audit import compare_groups, compare_small_groups
from formsieve.operators.joins import (
    anti_join,
    exclude_keys,
    bloom_anti_joins,
    left_join,
)
from formsieve.operators.key_filter import KeyFilter
from formsieve.operators.resolve import cascade_delete
from formsieve.operators.skew import salted_left_join
from formsieve.settings import SKEWED_GROUP_ROWS, KEY_FILTER_WORDS
from tests.compare import assert_same_rows, collect_tuples, values
from tests.physical_plans import NO_BROADCAST_CONF, shuffles


@pytest.fixture(autouse=True)
def as_on_a_cluster(configured):
    with configured(
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("words", [1, 12, 2**20], ids=["full", "crowded", "roomy"])
def test_bloom_anti_joins_are_exact_with_null_keys_and_any_filter_size(
    spark, configured, words
):
    left = spark.range(2000).selectExpr(
        "id", "int(nullif(id % 900, 0)) AS `a.b`", "nullif(string(id % 2), '0') AS c"
    )
    right = spark.range(0, 900, 3).selectExpr(
        "nullif(id, 0) AS x", "nullif(string(id % 4), '0') AS y"
    )
    join_keys = {"a.b": "x", "c": "y"}
    with configured({KEY_FILTER_WORDS.key: words}):
        assert_same_rows(
            bloom_anti_joins([left], right, join_keys)[0],
            anti_join(left, right, join_keys),
        )
        assert values(exclude_keys(left, "a.b", right, "x"), "id") == [
            n for n in range(2000) if n % 3
        ]
        expected_with_null_keys = [n for n in range(2000) if n % 3 or n % 900 == 0]
        assert (
            values(cascade_delete(left, right, {"a.b": "x"}), "id")
            == expected_with_null_keys
        )


def test_bloom_filter_has_bounded_size_and_no_false_negatives(spark, configured):
    with configured({KEY_FILTER_WORDS.key: 5}):
        full, empty = (
            KeyFilter.build(spark.range(count), ["id"]) for count in (10_000, 0)
        )
    assert (
        full.is_full
        and full.words.count() == 5
        and full.split(spark.range(10_000), ["id"])[1].isEmpty()
    )
    assert empty.split(spark.range(100), ["id"])[0].isEmpty()


def test_cascade_delete_shuffles_only_candidate_child_rows(spark):
    children = spark.range(30_000).selectExpr(
        "id", "id div 3 AS parent", "sha2(string(id), 512) AS answers"
    )
    deleted_parents = spark.range(0, 10_000, 10)
    baseline, filtered = (
        join(children, deleted_parents, {"parent": "id"})
        for join in (anti_join, cascade_delete)
    )
    baseline_shuffles = shuffles(baseline)
    filtered_shuffles = shuffles(filtered)
    assert (
        3000
        <= sum(
            row_count
            for schema, row_count, _ in filtered_shuffles
            if "answers" in schema
        )
        < 3300
    )
    assert sum(size for *_, size in filtered_shuffles) < 0.15 * sum(
        size for *_, size in baseline_shuffles
    )


def test_salted_join_spreads_skewed_null_key_across_partitions(spark, configured):
    def get_max_partition_fraction(df) -> float:
        partition_sizes = Counter(
            values(df.select(F.spark_partition_id().alias("task"), "row"), "task")
        )
        return max(partition_sizes.values()) / partition_sizes.total()

    right = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 5000) AS other", "id AS row"
    )
    left = spark.range(6000).selectExpr("nullif(id, 5999) AS key", "id")
    with configured({SKEWED_GROUP_ROWS.key: 1000, "spark.sql.shuffle.partitions": 16}):
        join_keys = {"key": "other"}
        baseline = left_join(left, right, join_keys)
        salted = salted_left_join(left, right, join_keys, ["row"])
        assert (
            get_max_partition_fraction(salted)
            < 0.12
            < 0.3
            < get_max_partition_fraction(baseline)
        )
        assert collect_tuples(salted) == collect_tuples(baseline)
        assert values(salted.filter("row IS NULL"), "key") == list(range(5000, 5999))


def test_salted_join_matches_left_join_with_empty_salt_buckets(spark, configured):
    right = spark.createDataFrame(
        [(1, 1), (1, 2), (None, 3), (5, 4)], "key int, row int"
    )
    left = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, "b"), (2, "c"), (2, "c")], "key int, name string"
    )
    with configured({SKEWED_GROUP_ROWS.key: 1}):
        for df in (right, right.limit(0)):
            assert_same_rows(
                salted_left_join(left, df, ["key"], ["row"]),
                left_join(left, df, ["key"]),
            )


def test_bitmask_comparison_matches_min_max_count_comparison(spark):
    rng = random.Random(0)
    choices = {
        "int": [1, 0, None],
        "string": ["a", "A", "", None],
        "double": [0.0, -0.0, math.nan, None],
    }
    columns = {f"q {i}.x": list(choices)[i % 3] for i in range(130)}
    base_values = {
        key: [rng.choice(choices[dtype]) for dtype in columns.values()]
        for key in [*range(60), None]
    }
    rows = [
        (
            key,
            *(
                rng.choice([value] * 20 + choices[dtype])
                for value, dtype in zip(base_values[key], columns.values())
            ),
        )
        for key in rng.choices(list(base_values), k=200)
    ]
    df = spark.createDataFrame(
        rows,
        ", ".join(
            f"`{name}` {dtype}" for name, dtype in ({"key": "int"} | columns).items()
        ),
    )
    bitmask_result = compare_small_groups(df, ["key"], list(columns))
    assert_same_rows(bitmask_result, compare_groups(df, ["key"], list(columns)))
    assert len(shuffles(bitmask_result)) == 1


def test_row_numbering_avoids_collect_and_uses_same_plan_for_any_partition_count(
    spark, configured, monkeypatch
):
    df = spark.range(900).selectExpr("id * 7 % 900 AS value")
    plans = set()
    monkeypatch.setattr(sorting, "PARTITIONS_PER_BLOCK", 8)
    for action in ("collect", "take", "toLocalIterator"):
        monkeypatch.setattr(type(df), action, None)
    for num_partitions in (3, 60):
        with configured({"spark.sql.shuffle.partitions": num_partitions}):
            with_empty_partitions = sorting.sort_rows(df, ["value"]).filter(
                "value >= 300 OR spark_partition_id() < 0"
            )
            numbered = sorting.number_sorted(with_empty_partitions, "number")
            plans.add(
                re.sub(
                    r"#\d+",
                    "",
                    numbered._jdf.queryExecution().optimizedPlan().toString(),
                )
            )
            assert numbered.toArrow().to_pydict() == {
                "value": [*range(300, 900)],
                "number": [*range(1, 601)],
            }
    assert len(plans) == 1
