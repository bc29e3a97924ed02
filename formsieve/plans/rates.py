"""Hygiene rates, the main metrics computed from the cleaned data. Only yes (1) and no (0) count as answers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import (
    CHECKLIST,
    GRID_COLUMNS,
    HYGIENE_QUESTIONS,
    HYGIENE_ROOMS,
    LONG_FORM,
    WARD_COLUMNS,
    YES_NO_QUESTIONS,
)
from formsieve.functions.dates import week_midpoint
from formsieve.operators.reshape import unpivot_columns
from formsieve.operators.resolve import cascade_delete
from formsieve.operators.rooms import keep_latest_entry
from formsieve.operators.submissions import get_latest_visits, get_superseded_ids
from formsieve.plans.inputs import read_checklists
from formsieve.sources.tables import read_sheets, read_submissions
from formsieve.spec import VISIT_DAY


def weekly_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yes rate per ward, week and question from deduplicated submissions, dated by week midpoint."""
    visits = get_latest_visits(
        read_checklists(spark, data_dir), CHECKLIST, YES_NO_QUESTIONS
    ).dropna(subset=[VISIT_DAY])
    weekly_df = visits.withColumn("week_visit_mid", week_midpoint(VISIT_DAY))
    return _compute_yes_rates(
        weekly_df, [*WARD_COLUMNS, "week_visit_mid"], YES_NO_QUESTIONS
    ).withColumnRenamed("asked", "visits")


def cleaning_effect_on_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's hand hygiene rates before and after cleaning to show the bias caused by duplicates."""
    checklists, rooms = read_sheets(
        spark, data_dir, CHECKLIST, [CHECKLIST.sheet, HYGIENE_ROOMS.name]
    ).values()
    raw_df = rooms.select(
        "_index",
        "site_id",
        "_parent_index",
        *HYGIENE_ROOMS.branches,
        *HYGIENE_QUESTIONS,
    )
    remaining_rooms = cascade_delete(
        raw_df, get_superseded_ids(checklists, CHECKLIST), CHECKLIST.parent_link
    )
    raw_rates, clean_rates = (
        _compute_yes_rates(df, ["site_id"], HYGIENE_QUESTIONS).selectExpr(
            "site_id",
            "question",
            f"answered AS {prefix}_answered",
            f"yes_share AS {prefix}_share",
        )
        for prefix, df in {
            "raw": raw_df,
            "clean": keep_latest_entry(remaining_rooms, HYGIENE_ROOMS, CHECKLIST),
        }.items()
    )
    return raw_rates.join(clean_rates, ["site_id", "question"], "left").fillna(
        0, ["clean_answered"]
    )


def long_form_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the finding rate per site, check and area from the grid columns of the deduplicated wide form."""
    forms = read_submissions(spark, data_dir, LONG_FORM)
    grid_columns = GRID_COLUMNS.resolve(forms.columns)
    return _compute_yes_rates(
        get_latest_visits(forms, LONG_FORM, grid_columns), ["site_id"], grid_columns
    ).selectExpr(
        "site_id",
        "substring_index(question, '_', 1) AS check_name",
        "substring_index(question, '_', -1) AS area_name",
        "asked AS forms",
        "answered",
        "yes_count AS findings",
        "yes_share AS finding_share",
    )


def _compute_yes_rates(
    df: DataFrame, keys: Sequence[str], questions: Sequence[str]
) -> DataFrame:
    counts = (
        unpivot_columns(df, keys, questions, "question", "answer")
        .groupBy(*keys, "question")
        .agg(
            F.expr("count(*) AS asked"),
            F.expr("count_if(answer IN (0, 1)) AS answered"),
            F.expr("count_if(answer = 1) AS yes_count"),
        )
    )
    return counts.withColumn("yes_share", F.try_divide("yes_count", "answered"))
