"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from pathlib import Path
from statistics import median

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from formsieve.checklist import CHECKLIST
from formsieve.operators import rooms as room_ops
from formsieve.operators.resolve import SUPERSEDED
from formsieve.plans import (
    discrepancies,
    duplicates,
    monitoring,
    rates,
    rooms,
    stages,
    validation,
)
from formsieve.plans.steps import cleaning
from formsieve.settings import SKEWED_GROUP_ROWS
from formsieve.sources.tables import read_sheets, read_submissions, write_bundle
from tests.compare import read_stored_rows

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def as_on_a_cluster(configured):
    with configured(CLUSTER_LIKE_CONF):
        yield


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (cleaning.visit_audit, 1),
        (cleaning.kept_checklists, 1),
        (cleaning.superseded_checklists, 1),
        (duplicates.audit_long_forms, 1),
        (duplicates.merge_duplicate_answers, 1),
        (discrepancies.discrepancy_flags, 1),
        (discrepancies.discrepancy_values, 1),
        (duplicates.midnight_duplicates, 2),
        (monitoring.copied_answer_streaks, 2),
        (rates.weekly_compliance, 2),
        (rooms.combine_rooms, 2),
        (validation.check_room_links, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_jobs_have_expected_shuffle_count(spark, messy_dir, job, shuffles):
    plan = get_executed_plan(job(spark, messy_dir))
    assert plan.count("Exchange") == shuffles
    assert not re.search(
        "SinglePartition|Expand|Cartesian|NestedLoop|Python|MapInArrow", plan
    )


def test_scans_prune_unused_columns(spark, messy_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(monitoring.missed_visit_gaps(spark, messy_dir)),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "site_id",
        "hospital_code",
        "unit_code",
        "visit_time",
    ]


def test_hot_submission_key_triggers_aqe_skew_join(
    spark, configured, larger_sample_dir
):
    tables = read_sheets(spark, larger_sample_dir, CHECKLIST)
    for sheet in CHECKLIST.room_sheets:
        hot_key_exprs = {
            "_parent_index": "1",
            "_submission__uuid": "'hot'",
            next(iter(sheet.branches)): "int(_index)",
        }
        overrides = {
            name: F.expr(f"IF(_index % 3 = 0, {expr}, {name})")
            for name, expr in hot_key_exprs.items()
        }
        tables[sheet.name] = (
            tables[sheet.name].withColumns(overrides).repartition(8).checkpoint()
        )
    parent_status_df = room_ops.compute_parent_status(tables, CHECKLIST)
    low_threshold_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(low_threshold_conf):
        cascaded_tables = room_ops.cascade_delete_rooms(
            tables, parent_status_df.filter(SUPERSEDED), CHECKLIST
        )
        for joined_df in (
            room_ops.combine_children(tables, CHECKLIST),
            room_ops.get_remaining_rooms(tables, parent_status_df, CHECKLIST),
            room_ops.keep_latest_entries(cascaded_tables, CHECKLIST)["hygiene_rooms"],
        ):
            joined_df.toArrow()
            assert "skew=true" in get_executed_plan(joined_df)


def test_rooms_join_submissions_only_once_with_skewed_groups(
    spark, configured, messy_dir, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with configured({SKEWED_GROUP_ROWS.key: 3}):
        plans.append(get_executed_plan(cleaning.raw_room_audit(spark, messy_dir)))
    assert len(re.findall(r"Join .*_parent_index", "".join(plans))) == 1
    assert "".join(plans).count("hygiene_rooms.parquet") == 1 and "Union" in plans[-1]


def test_report_partitions_are_balanced_by_bytes_with_skewed_site(
    spark, configured, larger_sample_dir, output_dir
):
    replicated_df = read_submissions(spark, larger_sample_dir, CHECKLIST).withColumn(
        "copy", F.explode(F.lit([*range(12)]))
    )
    overrides = {"_index": "_index * 12 + copy", "_uuid": "_uuid || copy"}
    overrides["site_id"] = "IF(site_id = 1, 1, site_id * 12 + copy)"
    overrides["visit_time"] = (
        "IF(site_id = 1, CAST(trunc(visit_time, 'year') AS timestamp_ntz), visit_time)"
    )
    with configured(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        submissions_df = replicated_df.withColumns(
            {name: F.expr(expr) for name, expr in overrides.items()}
        )
        reports = write_bundle(
            stages.submission_reports(submissions_df, CHECKLIST), output_dir
        )
    for name in reports:
        partitions = [
            read_stored_rows(path)
            for path in sorted(Path(output_dir, name).glob("*.parquet"))
        ]
        sizes = [
            sum(len(row["uuids"]) + len(row["indexes"]) for row in partition)
            for partition in partitions
        ]
        assert len(partitions) == 32 and max(sizes) <= 2 * median(sizes)
    group_ids = [
        row["group_id"] for row in read_stored_rows(output_dir, "submission_report")
    ]
    counts = [
        row["submissions"]
        for row in read_stored_rows(output_dir, "submission_duplicates")
    ]
    assert group_ids == list(range(1, len(counts) + 1)) and counts == sorted(
        counts, reverse=True
    )
