"""Test that room sheets bucketed by parent submission give the same results without shuffling room rows."""

from pathlib import Path

import pytest

from formsieve import cli
from formsieve.checklist import CHECKLIST
from formsieve.operators import rooms as room_ops
from formsieve.operators.bucketed_rooms import (
    BUCKETED_JOIN_CONF,
    BucketedRooms,
    bucket_rooms,
)
from formsieve.plans import bucketed_sql, workflow_sql
from formsieve.settings import SKEWED_GROUP_ROWS
from formsieve.sources.scratch import stash
from formsieve.sources.tables import read_sheets
from tests import messy
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    query_rows,
    read_stored_rows,
)
from tests.physical_plans import NO_BROADCAST_CONF, shuffles

BUCKETS, HOT_PARENT = 6, 2**53 + 1
SELECTED_COLUMNS = [
    "sheet",
    "_index",
    "site_id",
    "_parent_index",
    "hospital",
    "unit",
    "room_number",
]


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write skewed tables: a third of the rooms belong to one retained submission and a sixth have a null parent."""
    tables = messy.make_tables(seed=2)
    for name in CHECKLIST.room_sheet_names:
        for row in tables[name]:
            if row["_index"] % 6 < 3:
                row |= (
                    {"_parent_index": HOT_PARENT, "site_id": 4}
                    if row["_index"] % 6
                    else {"_parent_index": None}
                )
    return messy.write_tables(tables, tmp_path_factory.mktemp("skewed"))


@pytest.fixture(scope="module")
def layout_dir(spark, skewed_dir, tmp_path_factory):
    """Write the bucketed layout from a different Spark session than the one that reads it."""
    writer_session = spark.newSession()
    path = str(tmp_path_factory.mktemp("it's bucketed"))
    writer_session.conf.set(SKEWED_GROUP_ROWS.key, 60)
    bucket_rooms(
        read_sheets(writer_session, skewed_dir, CHECKLIST), CHECKLIST, path, BUCKETS
    )
    return path


def test_only_hot_and_null_parent_keys_span_multiple_buckets(spark, layout_dir):
    buckets = [
        read_stored_rows(path)
        for path in Path(layout_dir, "hygiene_rooms").glob("*.parquet")
    ]
    parent_keys = [
        parent for rows in buckets for parent in {row["_parent_index"] for row in rows}
    ]
    assert (
        len(buckets) == BUCKETS and max(map(len, buckets)) < sum(map(len, buckets)) / 3
    )
    assert {parent for parent in parent_keys if parent_keys.count(parent) > 1} == {
        HOT_PARENT,
        None,
    }
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_bucketing_minimizes_shuffle_for_date_join_cascade_and_deduplication(
    spark, configured, skewed_dir, layout_dir
):
    def verify_and_count_shuffled_rooms(df, query: str, columns: list[str]) -> int:
        assert_matches_sql(df.select(columns), skewed_dir, query)
        return sum(
            num_rows for schema, num_rows, _ in shuffles(df) if "site_id" in schema
        )

    tables = read_sheets(spark, skewed_dir, CHECKLIST)
    rooms = BucketedRooms.open(spark, layout_dir, CHECKLIST)
    parent_status = room_ops.compute_parent_status(tables, CHECKLIST)
    duplicate_slots = stash(
        room_ops.find_duplicate_slots(
            room_ops.get_remaining_rooms(tables, parent_status, CHECKLIST), CHECKLIST
        )
    )
    date_join_args = bucketed_sql.DATED_ROOM_KEYS, [
        *CHECKLIST.room_id,
        "_parent_index",
        *CHECKLIST.room_key,
    ]
    with configured(NO_BROADCAST_CONF | BUCKETED_JOIN_CONF):
        assert (
            verify_and_count_shuffled_rooms(
                room_ops.combine_children(tables, CHECKLIST), *date_join_args
            )
            == 2 * 699
        )
        assert (
            verify_and_count_shuffled_rooms(
                rooms.combined(tables["checklists"]), *date_join_args
            )
            == 0
        )
        without_oldest = room_ops.stack_rooms(
            rooms.remaining(parent_status).without_oldest(duplicate_slots), CHECKLIST
        )
        assert (
            verify_and_count_shuffled_rooms(
                without_oldest, workflow_sql.ROOMS_WITHOUT_OLDEST, SELECTED_COLUMNS
            )
            == 0
        )
        latest = room_ops.stack_rooms(
            rooms.remaining(parent_status).latest_entries(), CHECKLIST
        )
        assert (
            0
            < verify_and_count_shuffled_rooms(
                latest, workflow_sql.LATEST_ROOMS, SELECTED_COLUMNS
            )
            < 2 * 699 / 3
        )


def test_cli_clean_uses_stored_bucketed_layout(spark, messy_dir, output_dir):
    path_args = ["--input", messy_dir, "--output", output_dir]
    assert cli.main(["clean", *path_args, "--bucketed", f"{output_dir}/bucketed"]) == 1
    assert cli.main(["bucket-rooms", *path_args]) == 0
    assert (
        cli.main(
            [
                "clean",
                *path_args,
                "--bucketed",
                f"{output_dir}/bucketed",
                "--policy",
                "keep_latest",
            ]
        )
        == 0
    )
    retained_ids = {
        row["_index"]
        for row in query_rows(messy_dir, workflow_sql.LATEST_ROOMS)
        if row["sheet"] == "kmc_rooms"
    }
    expected = [
        row
        for row in read_stored_rows(messy_dir, "kmc_rooms.parquet")
        if row["_index"] in retained_ids
    ]
    assert_same_rows(read_stored_rows(output_dir, "final", "kmc_rooms"), expected)
