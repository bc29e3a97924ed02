"""Tests for the shuffle and storage size of workflow steps. All UUIDs are synthetic."""

import csv
import gzip
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from formsieve.checklist import CHECKLIST, TABLE_SCHEMAS
from formsieve.operators import rooms as room_ops
from formsieve.operators.audit import (
    audit_duplicates,
    filtered_audit,
    index_list,
    uuid_list,
)
from formsieve.operators.bucketed_rooms import bucket_rooms
from formsieve.plans import stages, workflow_sql
from formsieve.plans.edited_reports import EditableWorkflow
from formsieve.plans.resume import ResumableWorkflow
from formsieve.settings import SKEWED_GROUP_ROWS, KEY_FILTER_WORDS, PLAIN_REPORT_LINES
from formsieve.sources.scratch import PARQUET_CODEC, stash
from formsieve.sources.tables import read_table, write_bundle, write_table
from tests.compare import (
    assert_same_rows,
    collect_dicts,
    query_rows,
    read_stored_rows,
    values,
)
from tests.physical_plans import NO_BROADCAST_CONF, shuffles

VISITS, ROOMS_PER_VISIT = 3000, 4


@pytest.fixture(autouse=True)
def as_on_a_cluster(configured):
    with configured(NO_BROADCAST_CONF):
        yield


@pytest.fixture(scope="module")
def tables(spark):
    """Build tables with one submission per visit and one entry per room, split evenly across three units."""

    def build_sheet(name: str, df: DataFrame, **column_exprs: str) -> DataFrame:
        columns = (
            F.expr(column_exprs.get(f.name, "NULL")).cast(f.dataType).alias(f.name)
            for f in TABLE_SCHEMAS[name]
        )
        return stash(df.select(*columns))

    visits = spark.range(VISITS, numPartitions=1).selectExpr(
        "id AS visit", "md5(string(id)) AS uuid"
    )
    rooms = visits.selectExpr("*", f"explode(sequence(1, {ROOMS_PER_VISIT})) AS room")
    room_keys = {
        "site_id": "visit div 3",
        "_parent_index": "visit",
        "_submission__uuid": "uuid",
    }
    room_keys["_index"] = f"visit * {ROOMS_PER_VISIT} + room"
    ward = {
        "site_id": "visit div 3",
        "hospital_code": "1",
        "unit_code": "visit % 3 + 1",
    }
    branches = {
        "room_a_ld": "IF(visit % 3 = 0, room, NULL)",
        "room_a_nicu": "IF(visit % 3 = 1, room, NULL)",
    }
    return {
        "checklists": build_sheet(
            "checklists",
            visits,
            _index="visit",
            _uuid="uuid",
            visit_time="'2024-03-01'",
            **ward,
        ),
        "hygiene_rooms": build_sheet(
            "hygiene_rooms", rooms.filter("visit % 3 < 2"), **branches, **room_keys
        ),
        "kmc_rooms": build_sheet(
            "kmc_rooms", rooms.filter("visit % 3 = 2"), room_a="room", **room_keys
        ),
    }


def get_stored_bytes(df: DataFrame) -> int:
    return (
        df.select("_metadata.file_name", "_metadata.file_size")
        .distinct()
        .agg(F.sum("file_size"))
        .first()[0]
    )


def get_shuffle_bytes(df: DataFrame) -> int:
    return sum(size for *_, size in shuffles(df))


def test_uuids_are_stored_compactly_unless_session_overrides_codec(
    tables, configured, output_dir
):
    uuids = tables["checklists"].select("_uuid")
    sizes = [
        get_stored_bytes(stash(uuids)),
        get_stored_bytes(write_table(uuids, output_dir, "uuids")),
    ]
    with configured({PARQUET_CODEC: "snappy"}):
        assert max(sizes) < 0.7 * get_stored_bytes(stash(uuids))


def test_colocating_rooms_by_visit_reduces_audit_shuffle(tables, configured):
    rooms = stash(room_ops.combine_children(tables, CHECKLIST))
    with configured({"spark.sql.shuffle.partitions": 32}):
        colocated = room_ops.room_report(rooms, CHECKLIST, stored=True)
        baseline = room_ops.room_report(
            rooms,
            CHECKLIST,
            stored=True,
            audit=lambda *args, **_: audit_duplicates(*args),
        )
        assert get_shuffle_bytes(colocated) < 0.7 * get_shuffle_bytes(baseline)
        assert_same_rows(colocated, baseline)


def test_small_groups_with_skewed_partition_key_are_spread_across_partitions(
    spark, configured
):
    df = spark.range(4000).selectExpr("id", "date(NULL) AS day", "id div 2 AS room")
    with configured(
        {
            SKEWED_GROUP_ROWS.key: 500,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        report = audit_duplicates(
            df, ["day", "room"], [index_list("id")], [], ["id"], family=["day"]
        )
        partition_ids = values(
            report.select(F.spark_partition_id().alias("task")), "task"
        )
    assert (
        len(partition_ids) == 2000
        and max(map(partition_ids.count, set(partition_ids))) < 500
    )


def test_long_reports_round_trip_as_gzipped_csv(
    spark, configured, messy_dir, output_dir
):
    def read_csv_rows(directory: Path, pattern: str, opener) -> list[dict]:
        rows = []
        for path in sorted(directory.glob(pattern)):
            with opener(path, "rt", encoding="utf-8", newline="") as csv_file:
                rows += csv.DictReader(csv_file)
        return rows

    workflow = EditableWorkflow(spark, messy_dir, output_dir)
    export_dir = Path(output_dir, "handouts")
    expected = collect_dicts(
        workflow.clean_submissions(workflow.audit_submissions())["checklists"]
    )
    uncompressed_rows = read_csv_rows(export_dir, "submission_*/*.csv", open)
    with configured({PLAIN_REPORT_LINES.key: 5}):
        report = workflow.audit_submissions()
    assert (
        uncompressed_rows
        and read_csv_rows(export_dir, "submission_*/*.csv.gz", gzip.open)
        == uncompressed_rows
    )
    assert_same_rows(workflow.clean_submissions(report)["checklists"], expected)


def test_keep_latest_entries_avoids_shuffling_unique_rooms(tables, configured):
    rooms = tables["hygiene_rooms"]
    duplicates = rooms.filter("_index % 40 = 1")
    older_entries = duplicates.withColumn("_index", -F.col("_index"))
    sheets = tables | {
        "hygiene_rooms": stash(rooms.union(duplicates).union(older_entries))
    }
    latest = room_ops.keep_latest_entries(sheets, CHECKLIST)["hygiene_rooms"]
    assert (
        sum(row_count for schema, row_count, _ in shuffles(latest) if "uuid" in schema)
        < rooms.count() / 5
    )
    assert_same_rows(latest, rooms)
    with configured({KEY_FILTER_WORDS.key: 1}):
        assert_same_rows(
            room_ops.keep_latest_entries(sheets, CHECKLIST)["hygiene_rooms"], rooms
        )


def test_resumable_run_keeps_room_output_size_close_to_input_size(
    spark, tables, configured, tmp_path
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    input_bytes = {
        name: get_stored_bytes(table)
        for name, table in write_bundle(tables, data_dir).items()
    }
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert ResumableWorkflow(
            spark, data_dir, output_dir, replace(CHECKLIST, other_sheets=())
        ).run()
    assert (
        get_stored_bytes(read_table(spark, output_dir, "hygiene_rooms_final"))
        < 1.2 * input_bytes["hygiene_rooms"]
    )
    assert get_stored_bytes(read_table(spark, output_dir, "room_report")) < 2 * (
        input_bytes["hygiene_rooms"] + input_bytes["kmc_rooms"]
    )


def test_bucketed_join_shuffles_only_uuids_needed_for_room_dates(tables, output_dir):
    bucketed = bucket_rooms(tables, CHECKLIST, output_dir, 8)
    parent_status = room_ops.compute_parent_status(tables, CHECKLIST)
    rooms = bucketed.remaining(parent_status).sheets["kmc_rooms"]
    unpruned = bucketed.remaining(
        parent_status.withColumn("unit", F.lit("KMC"))
    ).sheets["kmc_rooms"]
    assert get_shuffle_bytes(rooms) < 0.8 * get_shuffle_bytes(unpruned)
    assert rooms.filter("date_visit IS NOT NULL").count() == tables["kmc_rooms"].count()


@pytest.fixture(params=["submissions", "rooms"])
def stored_audit(request, tables, monkeypatch):
    """Audit input with 1 in 40 rows duplicated and return its row count and the report's shuffles and plan."""
    df = tables["checklists"]
    stage = stages.submission_reports
    if request.param == "rooms":
        df = room_ops.combine_children(tables, CHECKLIST)
        stage = stages.room_reports
    df = stash(
        df.union(df.filter("_index % 40 = 1").withColumn("_index", -F.col("_index")))
    )
    captured = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        if "uuids" in writer._df.columns:
            captured.append(shuffles(writer._df))
            captured.append(
                writer._df._jdf.queryExecution()
                .executedPlan()
                .executedPlan()
                .toString()
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    stage(df, CHECKLIST)
    return df.count(), *captured


def test_audit_avoids_shuffling_unique_rows(stored_audit):
    input_count, shuffle_metrics, _ = stored_audit
    assert (
        0
        < sum(row_count for schema, row_count, _ in shuffle_metrics if "uuid" in schema)
        < input_count / 10
    )


def test_audit_sorts_groups_once(stored_audit):
    *_, plan = stored_audit
    assert plan.count("Sort [") == 1 and "ObjectHashAggregate" not in plan


@pytest.mark.parametrize(
    "words", [KEY_FILTER_WORDS.default, 2, 1], ids=["sparse", "crowded", "full"]
)
def test_filtered_audit_matches_unfiltered_with_nulls_and_duplicates(
    spark, configured, words
):
    column_exprs = [
        "nullif(id % 7, 0) AS site",
        "nullif(id % 350, 100) AS `room.no`",
        "nullif(id % 3, 0) AS answer",
    ]
    df = spark.range(400).selectExpr(
        "id", "IF(id % 5 = 0, NULL, md5(string(id))) AS uuid", *column_exprs
    )
    df = stash(df.union(df.filter("id % 60 = 1")))
    args = (
        ["site", "room.no"],
        [uuid_list("uuid"), index_list("id")],
        ["answer"],
        ["id"],
    )
    with configured({KEY_FILTER_WORDS.key: words}):
        filtered = filtered_audit(df, *args, unique=False)
        baseline = audit_duplicates(df, *args, unique=False)
    assert filtered.dtypes == baseline.dtypes
    assert_same_rows(filtered, baseline)


def test_resumable_run_reports_all_groups_in_order_without_broadcasts(
    spark, messy_dir, output_dir, either_path
):
    assert not ResumableWorkflow(spark, messy_dir, output_dir).run(
        should_stop=lambda stage: stage == 3
    )
    for name, sql in {
        "submission": workflow_sql.SUBMISSION_REPORT,
        "room": workflow_sql.ROOM_REPORT,
    }.items():
        assert read_stored_rows(output_dir, f"{name}_report") == query_rows(
            messy_dir, f"{sql} ORDER BY group_id"
        )
