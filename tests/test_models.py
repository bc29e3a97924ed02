"""Tests for the ML jobs: holdout accuracy, no data leakage, and prediction coverage on messy input."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from formsieve.checklist import CHECKLIST, YES_NO_QUESTIONS
from formsieve.models.imputation import impute_blank_answers
from formsieve.models.linkage import link_miskeyed_submissions
from formsieve.models.rejection import predict_rejection
from formsieve.models.room_numbers import infer_missing_room_numbers
from formsieve.plans import shared_sql
from formsieve.plans.duplicates_sql import REUSED_UUIDS
from tests import messy
from tests.compare import collect_dicts, query_rows, read_stored_rows, collect_tuples


def test_rejection_model_meets_auc_and_calibration_thresholds(
    spark, larger_sample_dir, tmp_path
):
    scores = predict_rejection(spark, larger_sample_dir, str(tmp_path)).toPandas()
    holdout = scores[scores.held_out & scores.rejected.notna()]
    rejected = holdout.rejected.astype(bool)
    auc = (holdout.risk.rank()[rejected].mean() - (rejected.sum() + 1) / 2) / (
        ~rejected
    ).sum()
    assert len(holdout) >= 500 and auc >= 0.7
    assert abs(holdout.risk.mean() - rejected.mean()) <= 0.04
    assert (tmp_path / "rejection_model" / "metadata").exists()


def test_holdout_labels_do_not_leak_into_risk_scores(spark, messy_dir, tmp_path):
    rows = read_stored_rows(messy_dir, "checklists.parquet")
    modified_rows = [
        row | {"_validation_status": "not_approved"} if row["_index"] % 5 == 0 else row
        for row in rows
    ]
    risks = collect_tuples(predict_rejection(spark, messy_dir), "_index", "risk")
    assert len(risks) == len(rows) and all(0 <= risk <= 1 for _, risk in risks)
    modified_dir = messy.write_tables({"checklists": modified_rows}, tmp_path)
    assert (
        collect_tuples(predict_rejection(spark, modified_dir), "_index", "risk")
        == risks
    )


def test_imputation_outperforms_mean_baseline(spark, larger_sample_dir):
    holdout = impute_blank_answers(spark, larger_sample_dir).toPandas().dropna()
    baseline = holdout.groupby("question").answer.transform("mean")
    assert len(holdout) >= 4000
    assert ((holdout.p_yes - holdout.answer) ** 2).mean() <= 0.85 * (
        (baseline - holdout.answer) ** 2
    ).mean()


def test_holdout_answers_do_not_leak_into_imputation(spark, messy_dir, tmp_path):
    rows = read_stored_rows(messy_dir, "checklists.parquet")
    modified_rows = [
        row | dict.fromkeys(YES_NO_QUESTIONS, 0) if row["_index"] % 5 == 0 else row
        for row in rows
    ]
    expected_keys = [
        (row["_index"], question)
        for row in rows
        for question in YES_NO_QUESTIONS
        if row["_index"] % 5 == 0 or row[question] not in (0, 1)
    ]
    before, after = (
        collect_tuples(
            impute_blank_answers(spark, input_dir), "_index", "question", "p_yes"
        )
        for input_dir in (
            messy_dir,
            messy.write_tables({"checklists": modified_rows}, tmp_path),
        )
    )
    assert [row[:2] for row in before] == sorted(expected_keys) and all(
        0 < row[2] < 1 for row in before
    )
    assert before == after


def test_room_inference_meets_holdout_accuracy_threshold(spark, larger_sample_dir):
    holdout = infer_missing_room_numbers(spark, larger_sample_dir).toPandas().dropna()
    assert (
        len(holdout) >= 2000
        and (holdout.room_number == holdout.predicted_room).mean() >= 0.7
    )


def test_holdout_room_columns_do_not_leak_into_predictions(spark, messy_dir, tmp_path):
    tables = {
        name: read_stored_rows(messy_dir, f"{name}.parquet")
        for name in CHECKLIST.linked_sheets
    }
    for sheet in CHECKLIST.room_sheets:
        for row in tables[sheet.name]:
            if (row["_parent_index"] or 1) % 5 == 0:
                row |= dict.fromkeys(sheet.branches) | {list(sheet.branches)[-1]: 77}
    before, after = (
        collect_tuples(
            infer_missing_room_numbers(spark, input_dir),
            "sheet",
            "_index",
            "predicted_room",
        )
        for input_dir in (messy_dir, messy.write_tables(tables, tmp_path))
    )
    query = f"SELECT sheet, _index FROM {shared_sql.UNIONED_ROOMS} WHERE _parent_index % 5 = 0 OR room_number IS NULL"
    assert [row[:2] for row in before] == sorted(
        tuple(row.values()) for row in query_rows(messy_dir, query)
    )
    assert before == after and all(row[2] is not None for row in before)


def test_models_handle_empty_training_set(spark, tmp_path):
    room = {"_index": 1, "site_id": 1, "_parent_index": 5}
    tables = {
        "checklists": [{"_index": 5, "site_id": 1}],
        "hygiene_rooms": [room],
        "kmc_rooms": [],
    }
    input_dir = messy.write_tables(tables, tmp_path)
    assert collect_tuples(predict_rejection(spark, input_dir)) == [(5, None, True, 0.5)]
    assert (
        collect_tuples(impute_blank_answers(spark, input_dir), "p_yes") == [(0.5,)] * 8
    )
    assert collect_tuples(
        infer_missing_room_numbers(spark, input_dir), "predicted_room"
    ) == [(None,)]
    assert link_miskeyed_submissions(spark, input_dir).isEmpty()


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Generate visits with duplicate submissions, some miskeyed. Site 2 records only the date in `form_start`."""
    rng = random.Random(11)
    key_errors = [
        {"hospital_code": 2},
        {"unit_code": 1},
        {"visit_time": None},
        {"hospital_code": None},
    ]
    checklists, rooms, expected_links = [], [], {}
    for visit in range(1200):
        site, unit = 1 + visit // 900, 2 + visit % 2
        day = datetime(2023, 1, 1) + timedelta(days=visit // 2)
        visit_time = day + timedelta(seconds=rng.randrange(86_400))
        form = {
            "site_id": site,
            "observer_id": site,
            "hospital_code": 1,
            "unit_code": unit,
            "visit_time": visit_time,
        }
        form |= {"form_start": visit_time if site == 1 else day, "chlorine_ppm": visit}
        overrides = (
            [{}]
            + [{}] * (visit % 3 == 0)
            + [rng.choice(key_errors)] * (visit % 40 == 1)
        )
        for override in overrides:
            index = len(checklists)
            checklists.append(form | override | {"_index": index})
            rooms.append(
                {"_index": index, "site_id": site, "_parent_index": index, "room_a": 1}
                if unit == 3
                else {}
            )
            if override:
                expected_links[index] = index - len(overrides) + 1
    tables = {
        "checklists": checklists,
        "kmc_rooms": list(filter(None, rooms)),
        "hygiene_rooms": [],
    }
    return (
        messy.write_tables(tables, tmp_path_factory.mktemp("planted")),
        expected_links,
    )


def test_linkage_flags_exactly_the_injected_key_errors(spark, planted, either_path):
    input_dir, expected_links = planted
    links_df = link_miskeyed_submissions(spark, input_dir)
    assert (
        dict(collect_tuples(links_df.where("is_miskeyed"), "_index", "visit_id"))
        == expected_links
    )


def test_linkage_matches_resubmissions_without_using_uuid(spark, larger_sample_dir):
    clusters = defaultdict(set)
    for row in collect_dicts(link_miskeyed_submissions(spark, larger_sample_dir)):
        clusters[row["visit_id"]].add(row["_index"])
    resubmissions = [
        row
        for row in query_rows(larger_sample_dir, REUSED_UUIDS)
        if row["visit_keys"] > 1
    ]
    expected_clusters = [
        set(map(int, row["indexes"].split(", "))) for row in resubmissions
    ]
    matched = [
        any(indexes <= members for members in clusters.values())
        for indexes in expected_clusters
    ]
    assert len(expected_clusters) >= 20 and sum(matched) >= 0.95 * len(
        expected_clusters
    )
    assert len(clusters) <= 2 * len(expected_clusters)
