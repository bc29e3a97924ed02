"""Tests for the diff between two versions of a table."""

from datetime import datetime

from formsieve import cli
from formsieve.operators.differences import table_changes
from formsieve.sources.tables import write_table
from tests.compare import read_stored_rows, collect_tuples
from tests.physical_plans import NO_BROADCAST_CONF, shuffles


def test_diff_handles_nulls_duplicates_and_new_columns(spark):
    old = [
        (1, "a", None),
        (2, "a", None),
        (3, "a", "b"),
        (4, "a", "b"),
        (5, "", ""),
        (6, "", ""),
        (None, "a", "b"),
    ]
    new = [
        (1, "a", None, None),
        (2, None, "a", None),
        (3, "a", "b", 0),
        (4, "a", "b", None),
        (4, "a", "b", None),
    ]
    new += [(6, "", "", None), (7, "x", "", 1), (7, "y", "", 1), (None, "a", "c", None)]
    columns = "`water.ok` string, change_kind string"
    old = spark.createDataFrame(old, f"id int, {columns}")
    new = spark.createDataFrame(new, f"id long, {columns}, flags int")
    assert collect_tuples(table_changes(old, new, ["id"])) == [
        (2, "changed", "water.ok, change_kind"),
        (3, "changed", "flags"),
        (4, "changed", None),
        (5, "removed", None),
        (7, "added", None),
        (None, "changed", "change_kind"),
    ]


def test_diff_handles_nested_types_and_empty_version(spark):
    schema = "id int, rooms array<int>, seen map<string, timestamp_ntz>"
    noon = datetime(2024, 5, 1, 12)
    old_df = spark.createDataFrame(
        [(1, [1, None], {}), (2, [], {"a": noon}), (3, [1], {"a": noon})], schema
    )
    new_rows = [
        (1, [None, 1], {}),
        (2, [], {"a": noon.replace(microsecond=1)}),
        (3, [1], {"a": noon}),
    ]
    changes = table_changes(old_df, spark.createDataFrame(new_rows, schema), ["id"])
    assert collect_tuples(changes) == [(1, "changed", "rooms"), (2, "changed", "seen")]
    assert collect_tuples(table_changes(spark.range(0), spark.range(1), ["id"])) == [
        (0, "added", None)
    ]


def test_diff_avoids_shuffling_most_unchanged_rows(spark, configured):
    old_df = spark.range(20_000).selectExpr("id", "sha2(string(id), 256) AS remark")
    new_df = old_df.selectExpr("id", "IF(id % 100 = 0, 'edited', remark) AS remark")
    with configured(NO_BROADCAST_CONF):
        changes = table_changes(old_df, new_df, ["id"])
        assert max(row_count for _, row_count, _ in shuffles(changes)) < 2000
        assert collect_tuples(changes) == [
            (row_id, "changed", "remark") for row_id in range(0, 20_000, 100)
        ]


def test_changes_command_compares_with_previous_version(spark, tmp_path, output_dir):
    command = [
        "changes",
        "--input",
        str(tmp_path / "published"),
        "--output",
        output_dir,
    ]
    assert cli.main(command) == 1
    for row_count in (1, 3, 2):
        write_table(spark.range(row_count).toDF("_index"), command[2], "checklists")
    assert cli.main(command) == 0
    assert [tuple(row.values()) for row in read_stored_rows(output_dir, "changes")] == [
        ("checklists", 2, "removed", None)
    ]
