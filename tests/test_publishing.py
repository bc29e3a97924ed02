"""Tests for atomic table replacement. All failures are simulated."""

import itertools
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from formsieve import cli
from formsieve.checklist import CHECKLIST
from formsieve.plans import edits_sql, stages, workflow_sql
from formsieve.plans.republishing import publish_cleaned_dataset
from formsieve.sources import files
from formsieve.sources.publishing import (
    REPLACED,
    list_replaced_versions,
    restore_version,
    staged,
    version_folder,
)
from formsieve.sources.tables import (
    extend_bundle,
    find_table,
    read_bundle,
    write_bundle,
    write_table,
)
from formsieve.sources.text_files import write_csv
from tests import messy
from tests.compare import assert_same_rows, query_rows, read_stored_rows, values


def inject_failure(df):
    return df.filter("IF(spark_partition_id() >= 0, raise_error('disk lost'), true)")


def snapshot(directory) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_failed_write_leaves_output_unchanged(spark, output_dir):
    old_df, new_df = spark.range(3), spark.range(5, 9)
    write_bundle({"a": old_df, "b": old_df}, output_dir)
    write_csv(old_df, f"{output_dir}/c")
    before = snapshot(output_dir)
    for failing_write in (
        lambda: write_bundle({"a": new_df, "b": inject_failure(new_df)}, output_dir),
        lambda: write_table(inject_failure(new_df), output_dir, "a"),
        lambda: extend_bundle({"a": new_df}, {"d": inject_failure(new_df)}, output_dir),
        lambda: write_csv(inject_failure(new_df), f"{output_dir}/c"),
    ):
        with pytest.raises(PySparkException, match="disk lost"):
            failing_write()
        assert {
            path: data
            for path, data in snapshot(output_dir).items()
            if "_temporary" not in path.parts
        } == before


def test_write_can_overwrite_its_source_table(spark, output_dir):
    source_df = write_bundle(
        {"a": spark.range(3), "untouched": spark.range(1)}, output_dir
    )["a"]
    assert values(
        write_table(source_df.selectExpr("id * 2 AS id"), output_dir, "a"), "id"
    ) == [0, 2, 4]
    assert sorted(path.name for path in Path(output_dir).iterdir()) == [
        REPLACED,
        "a",
        "untouched",
    ]
    assert sorted(row["id"] for row in read_stored_rows(output_dir, REPLACED)) == [
        0,
        1,
        2,
    ]
    with pytest.raises(ValueError, match="cannot be the name"):
        write_table(spark.range(1), output_dir, REPLACED)


@pytest.mark.parametrize("restoring", [False, True], ids=["writing", "restoring"])
def test_crash_at_any_rename_leaves_consistent_version(
    spark, tmp_path, monkeypatch, restoring
):
    def publish(version: str) -> None:
        with staged(spark, target_dir) as staging_dir:
            for name in "abc":
                Path(staging_dir, name).mkdir()
                Path(staging_dir, name, "version").write_text(version)

    def read_versions() -> set[str]:
        return {
            Path(find_table(spark, target_dir, name), "version").read_text()
            for name in "abc"
        }

    def rename_or_crash(*args) -> None:
        if next(rename_counter) == renames_before_crash:
            raise KeyboardInterrupt
        original_rename(*args)

    original_rename = files.rename
    for renames_before_crash in range(8):
        target_dir, rename_counter = (
            str(tmp_path / str(renames_before_crash)),
            itertools.count(),
        )
        if restoring:
            publish("new")
        publish("old")
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(files, "rename", rename_or_crash)
            if restoring:
                restore_version(spark, target_dir)
            else:
                publish("new")
        assert read_versions() == {"new" if renames_before_crash else "old"}
        if restoring:
            restore_version(spark, target_dir)
            assert read_versions() == {"old" if renames_before_crash else "new"}
        publish("next")
        assert (
            read_versions() == {"next"}
            and find_table(spark, target_dir, "c") == f"{target_dir}/c"
        )


def test_replaced_versions_can_be_listed_read_and_restored(spark, output_dir, capsys):
    def read_ids() -> list[list[int]]:
        return [
            [row["id"] for row in read_stored_rows(output_dir, name)] for name in "ab"
        ]

    assert cli.main(["restore", "--folder", output_dir]) == 1
    for i in range(3):
        write_bundle(dict.fromkeys("ab", spark.range(i, i + 1)), output_dir)
    oldest, latest = list_replaced_versions(spark, output_dir)
    assert cli.main(["versions", "--folder", output_dir]) == 0
    assert capsys.readouterr().out == f"{oldest} a, b\n{latest} a, b\n"
    assert values(
        read_bundle(spark, version_folder(output_dir, latest), "a")["a"], "id"
    ) == [1]

    assert cli.main(
        ["restore", "--folder", output_dir, "--version", oldest]
    ) == 0 and read_ids() == [[0], [0]]
    assert restore_version(spark, output_dir) == ["a", "b"] and read_ids() == [[2], [2]]
    before = snapshot(output_dir)
    for invalid_version in (oldest, "..", ""):
        with pytest.raises(FileNotFoundError, match="no replaced version"):
            restore_version(spark, output_dir, invalid_version)
    assert (
        snapshot(output_dir) == before
        and len(list_replaced_versions(spark, output_dir)) == 2
    )


def test_failed_workflow_leaves_all_bundles_unchanged(spark, messy_dir, output_dir):
    for bundle, name in [
        ("reports", "submission_report"),
        ("cleaned", "checklists"),
        ("final", "checklists"),
    ]:
        write_table(spark.range(1), f"{output_dir}/{bundle}", name)
    before = snapshot(output_dir)
    tables = read_bundle(spark, messy_dir, CHECKLIST.all_sheets)
    with pytest.raises(PySparkException, match="disk lost"):
        stages.run_workflow(
            tables | {"cleanliness_rooms": inject_failure(tables["cleanliness_rooms"])},
            CHECKLIST,
            output_dir,
        )
    assert snapshot(output_dir) == before


def test_republishing_after_edits(spark, messy_dir, output_dir, tmp_path):
    def assert_published(source_dir: str, deleted=()) -> None:
        assert_same_rows(
            read_stored_rows(output_dir, "checklists"),
            query_rows(source_dir, workflow_sql.KEPT_CHECKLISTS),
        )
        expected_rooms = [
            row
            for row in query_rows(source_dir, workflow_sql.LATEST_ROOMS)
            if row["_parent_index"] not in deleted
        ]
        for name in CHECKLIST.room_sheet_names:
            ids = {row["_index"] for row in expected_rooms if row["sheet"] == name}
            assert_same_rows(
                read_stored_rows(output_dir, name),
                [row for row in rooms[name] if row["_index"] in ids],
            )

    rooms = {
        name: read_stored_rows(messy_dir, f"{name}.parquet")
        for name in CHECKLIST.room_sheet_names
    }
    tables = read_bundle(spark, messy_dir, [*CHECKLIST.all_sheets, "checklist_edits"])
    publish_cleaned_dataset(tables, output_dir)
    with pytest.raises(PySparkException, match="disk lost"):
        failing_tables = tables | {
            "cleanliness_rooms": inject_failure(tables["cleanliness_rooms"])
        }
        publish_cleaned_dataset(
            failing_tables, output_dir, edits=tables["checklist_edits"]
        )
    assert_published(messy_dir)

    assert (
        cli.main(
            [
                "publish",
                "--input",
                messy_dir,
                "--output",
                output_dir,
                "--edits",
                "checklist_edits",
            ]
        )
        == 0
    )
    edited_rows = query_rows(messy_dir, edits_sql.EDITED_CHECKLISTS)
    affected_ids = {
        row["_index"] for row in read_stored_rows(messy_dir, "checklist_edits.parquet")
    }
    edited_dir = messy.write_tables(
        rooms | {"checklists": edited_rows}, tmp_path / "edited"
    )
    assert_published(
        edited_dir, deleted=affected_ids - {row["_index"] for row in edited_rows}
    )
