"""Tests that compare the approximate jobs with exact results."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from formsieve.checklist import VISIT_KEY
from formsieve.plans import estimates, shared_sql
from formsieve.plans.discrepancies_sql import DISCREPANCY_FLAGS
from tests import messy
from tests.compare import assert_same_rows, collect_dicts, query_rows, read_stored_rows


@pytest.fixture(params=["messy_dir", "larger_sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = query_rows(
        folder,
        f"""{shared_sql.LABELLED_CTE}
        SELECT visit_month, count(*) AS submissions, count(DISTINCT ({shared_sql.VISIT_KEY})) AS visit_keys,
            {shared_sql.value_count("_uuid")} AS uuid_count
        FROM (SELECT *, unnest([coalesce(strftime(visit_time, '%Y-%m'), 'undated'), 'all']) AS visit_month
              FROM labelled)
        GROUP BY visit_month""",
    )
    estimated = {
        row["visit_month"]: row
        for row in collect_dicts(estimates.estimate_duplicate_load(spark, folder))
    }
    assert sorted(estimated) == sorted(row["visit_month"] for row in exact)
    for row in exact:
        estimate = estimated[row["visit_month"]]
        assert estimate["submissions"] == row["submissions"]
        for name in ("visit_keys", "uuid_count"):
            assert abs(estimate[name] - row[name]) <= max(2, 0.05 * row[name])


def test_quantiles_are_observed_delays_within_rank_tolerance(spark, folder):
    delays_by_site = defaultdict(list)
    for row in query_rows(
        folder,
        f"{shared_sql.LABELLED_CTE} SELECT * FROM labelled WHERE upload_time >= visit_time",
    ):
        delays_by_site[row["site_id"]].append(
            (row["upload_time"] - row["visit_time"]) // timedelta(seconds=1)
        )
    sites = collect_dicts(estimates.estimate_upload_delays(spark, folder))
    assert sorted(site["site_id"] for site in sites) == sorted(delays_by_site)
    for site in sites:
        exact = delays_by_site[site["site_id"]]
        assert (site["delays"], site["max_seconds"]) == (len(exact), max(exact))
        for percentile in (50, 90, 99):
            value, quantile = site[f"p{percentile}_seconds"], percentile / 100
            assert value in exact
            assert (
                sum(delay < value for delay in exact)
                <= (quantile + 0.005) * len(exact) + 1
            )
            assert (
                sum(delay <= value for delay in exact)
                >= (quantile - 0.005) * len(exact) - 1
            )


def test_samples_ten_percent_of_groups_with_all_their_rows(spark, folder, output_dir):
    def get_key(row):
        return tuple(row[name] for name in VISIT_KEY)

    rates = collect_dicts(
        estimates.estimate_discrepancy_rates(spark, folder, output_dir)
    )
    sample = read_stored_rows(output_dir, "sampled_checklists")
    sampled_keys = set(map(get_key, sample))
    group_rows = [
        row
        for row in query_rows(folder, f"{shared_sql.LABELLED_CTE} FROM labelled")
        if get_key(row) in sampled_keys
    ]
    assert sorted(row["_index"] for row in sample) == sorted(
        row["_index"] for row in group_rows
    )

    groups = query_rows(folder, DISCREPANCY_FLAGS)
    assert abs(len(sampled_keys) - len(groups) / 10) <= 2 * math.sqrt(len(groups)) + 1
    expected = [
        {"column_name": name, "sampled_groups": len(sampled_keys)}
        | {
            "discrepant_share": sum(
                group[name] for group in groups if get_key(group) in sampled_keys
            )
            / len(sampled_keys)
        }
        for name in shared_sql.COMPARED_NAMES
    ]
    assert_same_rows(rates, expected)


def test_empty_sample_returns_null_discrepancy_rates(spark, messy_dir):
    rates = collect_dicts(
        estimates.estimate_discrepancy_rates(spark, messy_dir, fraction=0.0)
    )
    assert [(row["sampled_groups"], row["discrepant_share"]) for row in rates] == [
        (0, None)
    ] * 15


@pytest.mark.parametrize(
    "job", [estimates.estimate_duplicate_load, estimates.estimate_discrepancy_rates]
)
def test_estimates_are_independent_of_row_order(
    spark, larger_sample_dir, tmp_path, job
):
    reversed_dir = messy.write_tables(
        {"checklists": read_stored_rows(larger_sample_dir, "checklists.parquet")[::-1]},
        tmp_path,
    )
    assert_same_rows(job(spark, reversed_dir), job(spark, larger_sample_dir))
