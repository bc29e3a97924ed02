"""Tests for persisted job output, including reruns, interrupted runs and replayed batches."""

import itertools
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from formsieve.checklist import CHECKLIST, VISIT_KEY
from formsieve.functions.columns import SchemaError
from formsieve.operators import edits as edit_ops
from formsieve.plans import (
    edits,
    edits_sql,
    intake,
    other_schemas,
    reviews,
    rooms,
    validation,
    workflow,
    workflow_sql,
)
from formsieve.plans.resume import ResumableWorkflow
from formsieve.plans.steps.cleaning_sql import VISIT_AUDIT
from formsieve.settings import CHANGE_SETS_PER_SNAPSHOT
from formsieve.sources import scratch
from formsieve.sources.keyed_table import KeyedTable, range_partition_id
from formsieve.sources.tables import read_bundle
from formsieve.sources.text_files import read_csv, write_csv
from tests import messy
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    query_rows,
    read_stored_rows,
    collect_tuples,
)


def read_input_rows(
    data_dir: str, table_name: str, ids=None, key_column: str = "_index"
) -> list[dict]:
    return [
        row
        for row in read_stored_rows(data_dir, f"{table_name}.parquet")
        if ids is None or row[key_column] in ids
    ]


@pytest.mark.parametrize(
    ("job", "bundle"),
    [
        (workflow.cascade_room_deletes, ""),
        (workflow.clean_rooms_drop_oldest, ""),
        (workflow.clean_rooms_keep_latest, ""),
        (reviews.apply_room_flags, ""),
        (workflow.clean_dataset, "final"),
    ],
)
def test_cleaned_sheets_contain_unmodified_input_rows(
    spark, messy_dir, output_dir, job, bundle
):
    result_keys = collect_tuples(job(spark, messy_dir, output_dir), "sheet", "_index")
    for name in {sheet for sheet, _ in result_keys}:
        ids = {index for sheet, index in result_keys if sheet == name}
        assert_same_rows(
            read_stored_rows(output_dir, bundle, name),
            read_input_rows(messy_dir, name, ids),
        )


def test_rerun_overwrites_previous_output(spark, messy_dir, sample_dir, output_dir):
    workflow.audit_submissions(spark, sample_dir, output_dir)
    workflow.audit_submissions(spark, messy_dir, output_dir)
    expected = query_rows(
        messy_dir, f"{workflow_sql.SUBMISSION_REPORT} ORDER BY group_id"
    )
    assert read_stored_rows(output_dir, "submission_report") == expected
    assert len(read_stored_rows(output_dir, "submission_duplicates")) == len(expected)


def test_job_rejects_output_dir_containing_input(spark, messy_dir):
    for target_dir in (messy_dir, f"file:{Path(messy_dir).parent}"):
        with pytest.raises(ValueError, match="holds the input"):
            workflow.clean_submissions(spark, messy_dir, target_dir)


def test_schema_error_reports_missing_column(spark, messy_dir, tmp_path):
    spark.read.parquet(f"{messy_dir}/checklists.parquet").drop("_uuid").write.parquet(
        str(tmp_path / "checklists")
    )
    with pytest.raises(SchemaError, match=r"checklists lacks the column\(s\) _uuid"):
        workflow.audit_submissions(spark, str(tmp_path))


def test_extended_bundle_preserves_source_tables(spark, messy_dir, output_dir):
    workflow.publish_extended_bundle(spark, messy_dir, output_dir)
    assert len(list(Path(output_dir).iterdir())) == 7
    for name in CHECKLIST.all_sheets:
        assert_same_rows(
            read_stored_rows(output_dir, name), read_input_rows(messy_dir, name)
        )


def test_invalid_checklists_are_quarantined_once(spark, messy_dir, output_dir):
    invalid_ids = {
        index
        for (index,) in collect_tuples(
            validation.validate_checklists(spark, messy_dir, output_dir), "_index"
        )
    }
    quarantined = read_stored_rows(output_dir, "quarantine")
    accepted = read_stored_rows(output_dir, "accepted")
    assert_same_rows(quarantined, read_input_rows(messy_dir, "checklists", invalid_ids))
    assert_same_rows(quarantined + accepted, read_input_rows(messy_dir, "checklists"))


def test_rows_with_invalid_cells_are_quarantined_with_raw_values(
    spark, messy_dir, output_dir
):
    typed_rows = collect_dicts(intake.scan_sheet_rows(spark, messy_dir, output_dir))
    bad_columns_by_id = {
        row["row_id"]: row["bad_columns"] for row in typed_rows if row["bad_columns"]
    }
    expected = [
        row | {"bad_columns": bad_columns_by_id[row["row_id"]]}
        for row in read_input_rows(messy_dir, "sheet_rows", bad_columns_by_id, "row_id")
    ]
    assert_same_rows(read_stored_rows(output_dir, "quarantine"), expected)


def test_checklist_is_written_once_per_review_list_that_selects_it(
    spark, messy_dir, output_dir
):
    result_keys = collect_tuples(
        reviews.apply_review_lists(spark, messy_dir, output_dir), "_index"
    )
    checklists_by_index = {
        row["_index"]: row for row in read_input_rows(messy_dir, "checklists")
    }
    assert_same_rows(
        read_stored_rows(output_dir, "checklists"),
        [checklists_by_index[index] for (index,) in result_keys],
    )


def test_cleanliness_rooms_and_orders_preserve_input_columns(
    spark, messy_dir, output_dir
):
    rooms.clean_cleanliness_rooms(spark, messy_dir, output_dir)
    other_schemas.clean_orders_with_lines(spark, messy_dir, output_dir)
    for name in ("cleanliness_rooms", "orders", "lineitem"):
        assert (
            list(read_stored_rows(output_dir, name)[0])
            == messy.ARROW_SCHEMAS[name].names
        )


def test_reparented_rooms_inherit_link_columns_from_new_parent(
    spark, messy_dir, output_dir
):
    rooms.reparent_rooms(spark, messy_dir, output_dir)
    parent_links = {
        row["_index"]: (row["_id"], row["_uuid"], row["_tags"])
        for row in read_input_rows(messy_dir, "checklists")
    }
    reparented = [
        row
        for row in read_stored_rows(output_dir, "kmc_rooms")
        if row["_parent_index"] != row["old_parent_index"]
    ]
    room_links = [
        (row["_submission__id"], row["_submission__uuid"], row["_submission__tags"])
        for row in reparented
    ]
    assert reparented and room_links == [
        parent_links[row["_parent_index"]] for row in reparented
    ]


def test_resume_skips_completed_stages(spark, messy_dir, sample_dir, output_dir):
    pipeline = ResumableWorkflow(spark, messy_dir, output_dir)
    assert not pipeline.run(should_stop=lambda stage: stage == 3)
    completed_tables = [
        name for record in pipeline.finished_stages() for name in record.tables
    ]
    mtimes = {
        path: path.stat().st_mtime_ns
        for name in completed_tables
        for path in Path(output_dir, name).iterdir()
    }
    # Simulate a partially written file in the incomplete stage.
    Path(output_dir, "room_report", "part-torn.parquet").write_bytes(b"PAR1")

    assert pipeline.run()
    assert [(record.stage, record.run) for record in pipeline.finished_stages()] == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
    ]
    assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes
    assert_same_rows(
        read_stored_rows(output_dir, "room_report"),
        query_rows(messy_dir, workflow_sql.ROOM_REPORT),
    )
    with pytest.raises(ValueError, match="other settings"):
        ResumableWorkflow(spark, sample_dir, output_dir).run()


def test_keyed_table_merge_is_atomic_idempotent_and_versioned(
    spark, configured, output_dir
):
    def make_df(*pairs):
        return spark.createDataFrame(pairs, "key int, value string")

    table = KeyedTable(spark, output_dir, ["key"])
    with configured({CHANGE_SETS_PER_SNAPSHOT.key: 3}):
        table.merge(make_df((1, "a"), (2, "a"), (None, "a")), batch=0)
        table.merge(
            make_df((None, "b"), (3, "b")), removals=make_df((1, None)), batch=1
        )
        table.merge(make_df((9, "a repeat of a finished batch")), batch=1)
        table.merge(make_df((1, "c")), removals=make_df((3, None), (8, None)), batch=2)
        with pytest.raises(PySparkException):
            table.merge(
                make_df((2, "d"), (4, "d")).selectExpr(
                    "key", "IF(key = 4, raise_error('stop'), value) AS value"
                )
            )
        assert collect_tuples(table.read()) == [(1, "c"), (2, "a"), (None, "b")]

        table.merge(make_df((5, "e")), batch=3)
    assert collect_tuples(table.read()) == [(1, "c"), (2, "a"), (5, "e"), (None, "b")]
    assert all("3-snapshot" in path for path in table.read().inputFiles())
    assert collect_tuples(table.read_before(2, like=make_df())) == [
        (2, "a"),
        (3, "b"),
        (None, "b"),
    ]


def test_keyed_table_read_uses_partition_pruning(spark, output_dir, capsys):
    table = KeyedTable(spark, output_dir, ["id"], range_partition_id("id", 10))
    table.merge(spark.range(25))
    table.merge(spark.range(25, 40), removals=spark.range(20, 22))
    table.merge(spark.range(0))
    pruned_df = table.read_before(3, like=spark.range(0), parts=[2, 7])
    pruned_df.explain("formatted")
    assert "PartitionFilters: [__part" in capsys.readouterr().out
    assert collect_tuples(pruned_df) == [(row_id,) for row_id in range(22, 30)]
    assert table.read_before(3, like=spark.range(0), parts=[]).isEmpty()


def test_merge_edits_is_order_independent_and_idempotent(spark, messy_dir, output_dir):
    checklists_df, edits_df = read_bundle(
        spark, messy_dir, ["checklists", "checklist_edits"]
    ).values()
    table = KeyedTable(spark, output_dir, ["_index"])
    table.replace(edit_ops.init_edit_state(checklists_df))
    for batch_filter in ("edit_id > 45", "edit_id <= 45", "edit_id BETWEEN 30 AND 60"):
        edits.merge_edits(table, edits_df.filter(batch_filter), CHECKLIST)
    assert_matches_sql(
        table.read().filter("NOT is_deleted").drop("is_deleted"),
        messy_dir,
        edits_sql.EDITED_CHECKLISTS,
    )


@pytest.fixture(scope="module")
def edited_dir(messy_dir, tmp_path_factory):
    tables = {
        name: read_input_rows(messy_dir, name) for name in CHECKLIST.room_sheet_names
    }
    tables["checklists"] = query_rows(messy_dir, edits_sql.EDITED_CHECKLISTS)
    return messy.write_tables(tables, tmp_path_factory.mktemp("edited"))


@pytest.fixture(scope="module")
def groups(spark, messy_dir):
    return edit_ops.find_affected_groups(
        *read_bundle(spark, messy_dir, ["checklists", edits.EDITS_TABLE]).values(),
        CHECKLIST,
    )


def test_incremental_checklist_refresh_matches_full_recompute(
    spark, messy_dir, edited_dir, groups, output_dir
):
    edits.refresh_cleaned_checklists(spark, messy_dir, output_dir)
    table = KeyedTable(spark, f"{output_dir}/checklists", ["_index"])
    assert_matches_sql(table.read(), edited_dir, workflow_sql.KEPT_CHECKLISTS)
    edits.refresh_cleaned(table, groups, CHECKLIST)
    assert_matches_sql(table.read(), edited_dir, workflow_sql.KEPT_CHECKLISTS)


def test_incremental_audit_refresh_matches_full_recompute(
    spark, messy_dir, edited_dir, output_dir
):
    edits.refresh_audit_report(spark, messy_dir, output_dir)
    table = KeyedTable(spark, f"{output_dir}/submission_report", VISIT_KEY)
    assert_matches_sql(table.read(), edited_dir, VISIT_AUDIT)


def test_incremental_room_refresh_matches_full_cascade(
    spark, messy_dir, edited_dir, groups, output_dir
):
    deleted_ids = {index for (index,) in collect_tuples(groups.deleted)}
    cascaded_rows = query_rows(
        edited_dir, f"{workflow_sql.CASCADED_ROOM_LINKS} WHERE sheet = 'kmc_rooms'"
    )
    expected_ids = {
        row["_index"]
        for row in cascaded_rows
        if row["_parent_index"] not in deleted_ids
    }

    edits.refresh_room_cascade(spark, messy_dir, output_dir)
    table = KeyedTable(spark, f"{output_dir}/kmc_rooms", ["_index"])
    assert_same_rows(
        table.read(), read_input_rows(messy_dir, "kmc_rooms", expected_ids)
    )
    raw_df = spark.read.parquet(f"{messy_dir}/kmc_rooms.parquet")
    edits.refresh_rooms(
        table, raw_df, edit_ops.diff_cascade_deletes(groups, CHECKLIST), CHECKLIST
    )
    assert_same_rows(
        table.read(), read_input_rows(messy_dir, "kmc_rooms", expected_ids)
    )


def test_csv_round_trips_special_characters(spark, output_dir):
    alphabet = 'a ,"\\\t\r\n#\x00\ufeff\u2028\u00e9'
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, number long, last string")
    write_csv(df, output_dir)
    expected = [
        (index, text.strip(" \t") or None, text.strip(" \t") or None)
        for index, text in enumerate(texts)
    ]
    assert (
        collect_tuples(
            read_csv(spark, output_dir, df.schema), "number", "first", "last"
        )
        == expected
    )


def test_read_csv_infers_types_and_validates_headers(spark, output_dir):
    write_csv(spark.sql("SELECT 1 AS a, ' x ' AS b"), output_dir)
    assert collect_tuples(read_csv(spark, output_dir)) == [(1, "x")]
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, output_dir, StructType.fromDDL("a int, c string")).collect()


def test_scratch_space_uses_configured_checkpoint_dir(spark, configured, tmp_path):
    with configured({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with configured({scratch.CHECKPOINT_DIR: str(tmp_path)}):
            materialized_df = scratch.stash(spark.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_checkpoint_dir(spark)
