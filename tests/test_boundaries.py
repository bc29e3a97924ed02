"""Boundary-condition tests for the jobs, with hand-computed expected results."""

from datetime import date, datetime

import pytest

from formsieve.plans import discrepancies, duplicates, edits, monitoring
from formsieve.plans.steps import relations
from formsieve.settings import SKEWED_GROUP_ROWS
from tests import messy
from tests.compare import collect_tuples, values

WARD = {"site_id": 1, "hospital_code": 1, "unit_code": 2}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on one ward's checklists (indexed from 1) and any additional tables."""

    def run_job(job, checklists, **tables):
        rows = [
            WARD | {"_index": index} | row
            for index, row in enumerate(checklists, start=1)
        ]
        return job(spark, messy.write_tables({"checklists": rows, **tables}, tmp_path))

    return run_job


def test_midnight_duplicates_include_gap_of_exactly_three_hours(run):
    times = [
        (1, 22, 30),
        (2, 1, 30),
        (4, 22, 30),
        (5, 1, 30, 0, 1),
        (7, 0, 0),
        (7, 0, 1),
    ]
    rows = [
        {"visit_time": datetime(2024, 1, *time), "remark": "x" * i}
        for i, time in enumerate(times)
    ]
    result_df = run(duplicates.midnight_duplicates, rows)
    assert collect_tuples(
        result_df, "_index", "previous_index", "gap_seconds", "changed_answers"
    ) == [(2, 1, 10_800, 1)]


def test_missed_day_or_changed_answer_ends_streak(run):
    remarks = {
        1: "a",
        2: "a",
        3: "a",
        5: "a",
        6: "a",
        7: "a ",
        8: None,
        9: None,
        10: None,
        11: None,
    }
    rows = [
        {
            "visit_time": datetime(2024, 1, day),
            "remark": remarks[day],
            "observer_id": day // 10,
        }
        for day in remarks
    ]
    result_df = run(monitoring.copied_answer_streaks, rows)
    assert collect_tuples(
        result_df, "first_day", "last_day", "day_count", "observers"
    ) == [
        (date(2024, 1, 1), date(2024, 1, 3), 3, 1),
        (date(2024, 1, 8), date(2024, 1, 11), 4, 2),
    ]


def test_edit_after_delete_is_logged_as_insert(run):
    edit = {"_index": 1, "site_id": 1, "is_deleted": False}
    edit_log = [
        edit | {"edit_id": 9, "remark": "back"},
        edit | {"edit_id": 5, "is_deleted": True},
        *[edit | WARD | {"edit_id": 2, "running_water": 0}] * 2,
    ]
    result_df = run(
        edits.edit_change_log, [{"running_water": 1}], checklist_edits=edit_log
    )
    assert collect_tuples(
        result_df, "edit_id", "column_name", "change_kind", "old_value", "new_value"
    ) == [
        (2, "running_water", "update", "1", "0"),
        (5, "hospital_code", "delete", "1", None),
        (5, "running_water", "delete", "0", None),
        (5, "unit_code", "delete", "2", None),
        (9, "remark", "insert", None, "back"),
    ]


def test_tags_only_edit_leaves_skewed_group_report_unchanged(run, configured):
    edit_log = [
        WARD | {"edit_id": 1, "is_deleted": False, "_index": 1, "_tags": "seen"}
    ]
    with configured({SKEWED_GROUP_ROWS.key: 3}):
        assert run(
            edits.refresh_audit_report, [{}] * 30, checklist_edits=edit_log
        ).isEmpty()


def test_agreement_deduplicates_resubmissions_and_counts_only_yes_no_answers(run):
    answers = [
        (1, "a", 1),
        (1, "a", 0),
        (1, "b", 0),
        (2, None, 1),
        (2, None, 1),
        (3, "c", 1),
        (3, "d", 99),
    ]
    rows = [
        {"visit_time": datetime(2024, 1, day), "_uuid": uuid, "running_water": answer}
        for day, uuid, answer in answers
    ]
    assert collect_tuples(run(discrepancies.question_agreement, rows)) == [
        (1, "running_water", 2, 4, 0.5, 0.5, 1.0)
    ]


def test_scorecard_with_two_observers(run):
    def make_form(observer, uuid, day, seconds):
        times = {
            "form_start": datetime(2024, 1, 1, 8, 0, 30),
            "form_end": datetime(2024, 1, 1, 8, 0, 30 + seconds),
        }
        return {
            "observer_id": observer,
            "_uuid": uuid,
            "visit_time": datetime(2024, 1, day),
            "waste_sorted": 1,
        } | times

    rows = [
        make_form(7, "a", 1, 0),
        make_form(7, "a", 1, 5),
        make_form(7, None, 2, -1),
        make_form(None, "a", 2, -1),
    ]
    assert collect_tuples(run(monitoring.observer_scorecard, rows)) == [
        (7, 3, 1, 1, 21, 2.5),
        (None, 1, 1, 1, 7, None),
    ]


def test_deduplication_keeps_first_row_for_null_key(run):
    rows = [{"_uuid": uuid} for uuid in ("a", None, "a", None)]
    assert values(run(relations.first_copy_of_each_form, rows), "_index") == [1, 2]


def test_rollup_returns_grand_total_row_for_empty_input(run):
    assert collect_tuples(run(discrepancies.duplicate_rate_rollup, [], sites=[])) == [
        ("all", *[None] * 4, 0, 0, 0, 0, None)
    ]
