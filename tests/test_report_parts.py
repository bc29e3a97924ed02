"""Tests for reports that split long value lists across continuation rows."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from formsieve.checklist import CHECKLIST
from formsieve.operators.audit import index_list, uuid_list
from formsieve.operators.report_parts import audit_in_parts
from formsieve.plans import workflow_sql
from formsieve.plans.report_parts import store_reports_in_parts
from formsieve.settings import SKEWED_GROUP_ROWS
from tests.compare import assert_same_rows, query_rows, read_stored_rows, collect_tuples
from tests.physical_plans import NO_BROADCAST_CONF, shuffles

ID_LIST_AGGREGATES = [uuid_list("uuid"), index_list("id")]


def test_concatenated_parts_match_unsplit_reports(spark, messy_dir, output_dir):
    store_reports_in_parts(spark, messy_dir, output_dir, values_per_part=2)
    for name, key_columns, query in [
        ("submissions", CHECKLIST.visit_key, workflow_sql.SUBMISSION_REPORT),
        ("rooms", CHECKLIST.room_key, workflow_sql.ROOM_REPORT),
    ]:
        merged_rows = []
        for _, group in groupby(
            read_stored_rows(output_dir, name),
            lambda row: [row[column] for column in key_columns],
        ):
            parts = list(group)
            assert [row.pop("part") for row in parts] == list(range(1, len(parts) + 1))
            cells = {
                column: [row.pop(column) for row in parts]
                for column in ("uuids", "indexes")
            }
            assert all(row == parts[0] for row in parts)
            merged_rows.append(
                parts[0]
                | {
                    column: ", ".join(filter(None, chunks))
                    for column, chunks in cells.items()
                }
            )
        assert_same_rows(
            merged_rows,
            query_rows(messy_dir, f"SELECT * EXCLUDE (group_id) FROM ({query})"),
        )


def test_skewed_group_is_split_across_tasks(spark, configured):
    df = spark.range(40_000).selectExpr(
        "string(NULL) AS `the key`", "id", "nullif(id % 13, 0) AS uuid"
    )
    with configured(
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parts_df = audit_in_parts(
            df, ["the key"], ID_LIST_AGGREGATES, ["uuid"], ["id"], values_per_part=10
        )
        actual = collect_tuples(parts_df.withColumn("task", F.spark_partition_id()))
    first_ids = "0, 1, 2, 3, 4, 5, 6, 7, 8, 9"
    assert actual[0][:-1] == (
        None,
        1,
        40_000,
        13,
        first_ids.replace("0", "NA"),
        40_000,
        first_ids,
        1,
        "uuid",
    )
    assert [row[4] for row in actual[1:3]] == ["10, 11, 12", None]
    assert ", ".join(row[6] for row in actual) == ", ".join(map(str, range(40_000)))
    partition_ids = [row[-1] for row in actual]
    assert (
        len(actual) == 4000
        and max(map(partition_ids.count, set(partition_ids))) < len(actual) / 3
    )


def test_handles_empty_input_and_rejects_zero_part_size(spark):
    empty_df = spark.range(0).selectExpr("id AS key", "id", "id AS uuid")
    assert audit_in_parts(
        empty_df, ["key"], ID_LIST_AGGREGATES, [], ["id"], values_per_part=1
    ).isEmpty()
    with pytest.raises(ValueError, match="at least one value"):
        audit_in_parts(
            empty_df, ["key"], ID_LIST_AGGREGATES, [], ["id"], values_per_part=0
        )


def test_default_path_shuffles_once_and_matches_skew_path(spark, configured):
    df = spark.range(100).selectExpr(
        "nullif(int(sqrt(id)), 3) AS key", "id", "string(nullif(id % 7, 0)) AS uuid"
    )
    with configured(NO_BROADCAST_CONF):
        default_path_df = audit_in_parts(
            df, ["key"], ID_LIST_AGGREGATES, ["uuid"], ["id"], values_per_part=3
        )
        assert [count for _, count, _ in shuffles(default_path_df)] == [100]
    with configured({SKEWED_GROUP_ROWS.key: 1}):
        skew_path_df = audit_in_parts(
            df, ["key"], ID_LIST_AGGREGATES, ["uuid"], ["id"], values_per_part=3
        )
    assert default_path_df.dtypes == skew_path_df.dtypes
    assert_same_rows(default_path_df, skew_path_df)
