"""Tests for streaming jobs under mid-batch failures and late or out-of-order data."""

import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from formsieve.checklist import CHECKLIST, TABLE_SCHEMAS, VISIT_KEY
from formsieve.plans import shared_sql
from formsieve.sources import files
from formsieve.streaming import (
    room_rows,
    room_rows_sql,
    submissions,
    submissions_sql,
    uploads,
    uploads_sql,
)
from formsieve.streaming.replay import stream_table
from formsieve.streaming.running import (
    STATE_STORE_SETTINGS,
    run_available_now,
    work_path,
)
from tests import messy
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    query_rows,
    read_stored_rows,
    collect_tuples,
    values,
)


@pytest.mark.parametrize(
    ("job", "statement", "fatal_note"),
    [
        (
            submissions.stream_keep_latest,
            submissions_sql.LATEST_SUBMISSIONS,
            "current/_commits/000000000001",
        ),
        (
            room_rows.stream_date_rooms,
            room_rows_sql.DATED_ROOMS,
            "waiting/_commits/000000000001",
        ),
        (
            room_rows.stream_clean_rooms,
            room_rows_sql.CLEANED_ROOMS,
            "winners/_commits/000000000001",
        ),
        (
            uploads.stream_upload_bursts,
            uploads_sql.UPLOAD_BURSTS,
            "uploads/_commits/000000000001",
        ),
    ],
    ids=["keep latest", "date rooms", "clean rooms", "bursts"],
)
def test_output_is_exactly_once_after_failure_between_write_and_checkpoint(
    spark, messy_dir, output_dir, monkeypatch, job, statement, fatal_note
):
    original_write_note = files.write_note

    def write_then_fail(session, path, text=""):
        original_write_note(session, path, text)
        if fatal_note in path:
            raise OSError("the machine went down")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went down"
    ):
        patch.setattr(files, "write_note", write_then_fail)
        job(spark, messy_dir, output_dir)
    assert_matches_sql(job(spark, messy_dir, output_dir), messy_dir, statement)
    assert not spark.streams.active
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_resent_submissions_are_deduplicated(spark, messy_dir, output_dir):
    def get_dedup_key(row):
        return tuple(row[name] for name in ["_uuid", *VISIT_KEY])

    output_rows = collect_dicts(
        submissions.stream_drop_resends(spark, messy_dir, output_dir)
    )
    columns = f"_uuid, {shared_sql.VISIT_KEY}, _index, _submission_time"
    input_rows = query_rows(
        messy_dir,
        f"{shared_sql.LABELLED_CTE} SELECT {columns} FROM labelled WHERE _uuid IS NOT NULL",
    )
    assert all(row in input_rows for row in output_rows)
    assert (
        len(output_rows)
        == len(set(map(get_dedup_key, output_rows)))
        == len(set(map(get_dedup_key, input_rows)))
        < len(input_rows)
    )
    null_uuid_rows = query_rows(messy_dir, "FROM checklists WHERE _uuid IS NULL")
    assert_same_rows(read_stored_rows(output_dir, "without_uuid"), null_uuid_rows)
    assert {
        path.name
        for path in Path(output_dir, "passed", "_progress", "commits").glob("[0-9]*")
    } == {"0", "1", "2"}


def test_cleaned_rooms_update_after_each_batch_regardless_of_file_age(
    spark, tmp_path, output_dir
):
    def make_room(index, parent_index):
        return {
            "_index": index,
            "site_id": 1,
            "room_a": 1,
            "_parent_index": parent_index,
        }

    def make_checklist(index, day):
        return {"_index": index, "site_id": 1, "_submission_time": f"2024-01-{day}"}

    batches = [
        (
            {
                "kmc_rooms": [
                    make_room(2, parent_index=1),
                    make_room(5, parent_index=2),
                ],
                "checklists": [make_checklist(1, day=10)],
            },
            [2, 5],
        ),
        (
            {"kmc_rooms": [make_room(1, parent_index=1), make_room(6, parent_index=2)]},
            [2, 6],
        ),
        ({"checklists": [make_checklist(2, day=20), make_checklist(3, day=15)]}, [6]),
        (
            {
                "kmc_rooms": [
                    make_room(7, parent_index=1),
                    make_room(8, parent_index=3),
                    make_room(9, parent_index=None),
                ]
            },
            [6, 9],
        ),
    ]
    source_dirs = {
        name: files.make_folder(spark, str(tmp_path / name))
        for name in CHECKLIST.linked_sheets
    }
    for batch_index, (tables, expected) in enumerate(batches):
        for name, rows in tables.items():
            batch_dir = messy.write_tables(
                {name: rows}, Path(source_dirs[name], str(batch_index))
            )
            backdated_time = time.time() - batch_index * 30 * 86_400
            os.utime(
                Path(batch_dir, f"{name}.parquet"), (backdated_time, backdated_time)
            )
        streams = {
            name: stream_table(spark, source_dir, TABLE_SCHEMAS[name], 1)
            for name, source_dir in source_dirs.items()
        }
        run_available_now(
            spark, [room_rows.clean_arriving_rooms(streams, CHECKLIST, output_dir)]
        )
        assert (
            values(
                room_rows.read_cleaned_rooms(spark, output_dir, CHECKLIST)["kmc_rooms"],
                "_index",
            )
            == expected
        )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to the source directories and returns a streaming DataFrame per table."""
    source_dirs = {
        name: files.make_folder(spark, str(tmp_path / name))
        for name in CHECKLIST.linked_sheets
    }

    def write_batch(**tables):
        for name, rows in tables.items():
            messy.write_tables(
                {name: rows},
                Path(source_dirs[name], str(len(os.listdir(source_dirs[name])))),
            )
        return {
            name: stream_table(spark, source_dir, TABLE_SCHEMAS[name], 1)
            for name, source_dir in source_dirs.items()
        }

    return write_batch


def test_room_batch_reads_only_affected_partitions(spark, deliver, output_dir):
    def run_batch(**tables):
        streams = deliver(**tables)
        jobs = {
            "dating": room_rows.date_arriving_rooms,
            "cleaning": room_rows.clean_arriving_rooms,
        }
        run_available_now(
            spark,
            [
                job(streams, CHECKLIST, f"{output_dir}/{name}")
                for name, job in jobs.items()
            ],
        )

    def make_checklist(index, visit_year, upload_day):
        return {
            "_index": index,
            "hospital_code": 1,
            "unit_code": 3,
            "visit_time": datetime(visit_year, 1, 1),
        } | {"_submission_time": f"2024-01-{upload_day}"}

    def make_room(index, parent_index):
        return {"_index": index, "room_a": 1, "_parent_index": parent_index}

    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    initial_checkpoint_paths = set(checkpoint_dir.rglob("*"))
    existing_ids = [partition * room_rows.IDS_PER_PARTITION for partition in range(12)]
    run_batch(
        checklists=[
            make_checklist(index, 1970 + n, 1) for n, index in enumerate(existing_ids)
        ],
        kmc_rooms=[make_room(n, n) for n in existing_ids],
    )
    # Corrupt the unaffected partitions so that reading any of them would fail the batch.
    file_backups = {
        path: path.read_bytes()
        for path in Path(output_dir).rglob("__part=[1-9]*/*.parquet")
    }
    for path in file_backups:
        path.write_bytes(b"torn")
    run_batch(
        checklists=[make_checklist(1, 1970, 2)],
        kmc_rooms=[make_room(1, parent_index=0), make_room(2, parent_index=1)],
    )
    for path, content in file_backups.items():
        path.write_bytes(content)

    assert (
        len(file_backups) >= 33
        and set(checkpoint_dir.rglob("*")) <= initial_checkpoint_paths
    )
    cleaned_tables = room_rows.read_cleaned_rooms(
        spark, f"{output_dir}/cleaning", CHECKLIST
    )
    assert values(cleaned_tables["kmc_rooms"], "_index") == [2, *existing_ids[1:]]
    assert sorted(
        row["_index"] for row in read_stored_rows(output_dir, "dating", "dated")
    ) == sorted([1, 2, *existing_ids])


def test_bursts_are_persisted_per_batch_and_merged_by_late_row(
    spark, deliver, output_dir
):
    def run_batch(*events):
        rows = [
            {
                "_index": int(time_of_day.replace(":", "")),
                "observer_id": 1,
                "_uuid": uuid,
            }
            | {"_submission_time": f"2024-01-01 {time_of_day}"}
            for time_of_day, uuid in events
        ]
        run_available_now(
            spark,
            [uploads.track_bursts(deliver(checklists=rows)["checklists"], output_dir)],
        )
        bursts = collect_tuples(uploads.get_burst_table(spark, output_dir).read())
        return [
            (str(start.time()), str(end.time()), *counts)
            for _, start, end, *counts in bursts
        ]

    # A gap of exactly 600 seconds extends a burst; a gap of 601 does not.
    first_batch = [
        ("10:00:00", "a"),
        ("10:10:00", "a"),
        ("10:20:01", "b"),
        ("10:21:00", None),
        ("12:00:00", "c"),
    ]
    assert run_batch(*first_batch) == [
        ("10:00:00", "10:10:00", 2, 1),
        ("10:20:01", "10:21:00", 2, 1),
    ]
    assert run_batch(("10:15:00", "b")) == [("10:00:00", "10:21:00", 5, 2)]


def test_upload_batch_reads_only_nearby_time_partitions(spark, deliver, output_dir):
    def run_batch(*days: int) -> list[tuple]:
        times = {day: str(datetime(2024, 1, 1) + timedelta(days=day)) for day in days}
        rows = [
            {"_index": day, "observer_id": 1, "_submission_time": time}
            for day, time in times.items()
        ]
        run_available_now(
            spark,
            [
                uploads.track_bursts(
                    deliver(checklists=rows)["checklists"], output_dir, 86_400
                )
            ],
        )
        return read_stored_rows(work_path(output_dir, "earlier"))

    run_batch(0, 1, *range(200, 300), 301)
    # Corrupt the earliest partition so that reading it again would fail the stream.
    first_partition = min(Path(output_dir, "uploads").glob("*/__part=*"))
    for path in first_partition.glob("*.parquet"):
        path.write_bytes(b"PAR1")
    assert run_batch(400) == []
    assert len(run_batch(300)) == 101
    assert collect_tuples(
        uploads.get_burst_table(spark, output_dir).read(), "uploads"
    ) == [(2,), (102,)]
