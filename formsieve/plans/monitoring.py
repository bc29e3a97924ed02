"""Checklist data quality monitoring: observer metrics, copied answers and missed visits."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from formsieve.checklist import (
    ANSWER_COLUMNS,
    CHECKLIST,
    VISIT_KEY,
    WARD_COLUMNS,
    YES_NO_QUESTIONS,
)
from formsieve.functions.columns import col
from formsieve.functions.dates import seconds_between
from formsieve.operators.groups import median_per_group
from formsieve.operators.joins import left_join
from formsieve.operators.reshape import union_by_name
from formsieve.operators.submissions import get_latest_visits
from formsieve.plans.inputs import read_checklists, read_labelled
from formsieve.spec import VISIT_DAY


def observer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observer's superseded, resend and blank answer counts and median form completion time.

    Superseded and resend counts are derived by subtracting the kept and first submissions from the totals.
    This needs only aggregations and avoids joining each submission back to its group.
    """
    checklists = read_checklists(spark, data_dir)
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in YES_NO_QUESTIONS)
    first_observer = F.min_by("observer_id", "_index").alias("observer_id")
    metric_dfs = [
        checklists.selectExpr(
            "observer_id",
            "1 AS submitted",
            "int(_uuid IS NOT NULL) AS sent",
            f"{null_count_sql} AS blanks",
        ),
        get_latest_visits(checklists, CHECKLIST, ["observer_id"]).selectExpr(
            "observer_id", "1 AS kept"
        ),
        checklists.dropna(subset="_uuid")
        .groupBy("_uuid")
        .agg(first_observer)
        .selectExpr("observer_id", "1 AS first"),
    ]
    counts = (
        union_by_name(metric_dfs)
        .groupBy("observer_id")
        .agg(
            F.expr("count(submitted) AS submissions"),
            F.expr("count(submitted) - count(kept) AS superseded"),
            F.expr("sum(sent) - count(first) AS resends"),
            F.expr("sum(blanks) AS blank_answers"),
        )
    )
    with_valid_times = checklists.filter("form_end >= form_start")
    fill_seconds = seconds_between("form_start", "form_end")
    medians = median_per_group(
        with_valid_times,
        ["observer_id"],
        fill_seconds,
        "median_fill_seconds",
        row_id=["_index"],
    )
    return left_join(counts, medians, ["observer_id"])


def copied_answer_streaks(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days with identical answers in a ward, which suggest the answers were copied."""
    latest_visits = get_latest_visits(
        read_checklists(spark, data_dir), CHECKLIST, ["observer_id", *ANSWER_COLUMNS]
    )
    day = col(VISIT_DAY)
    answers = F.struct(*ANSWER_COLUMNS)
    window = _ward_day_window()
    continues_streak = (F.lag(day).over(window) == F.date_sub(day, 1)) & (
        F.lag(answers).over(window) == answers
    )
    streaks = (
        latest_visits.dropna(subset=VISIT_KEY)
        .withColumn("first_day", F.when(continues_streak, None).otherwise(day))
        .withColumn("first_day", F.max("first_day").over(window))
        .groupBy(*WARD_COLUMNS, "first_day")
        .agg(
            F.max(day).alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
            F.count_distinct("observer_id").alias("observers"),
        )
    )
    return streaks.filter(col("day_count") >= min_days)


def missed_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges between each ward's visits that have no submitted checklist."""
    visit_days = read_labelled(spark, data_dir).select(*VISIT_KEY).dropna().distinct()
    gaps = visit_days.select(
        *WARD_COLUMNS,
        F.date_add(F.lag(VISIT_DAY).over(_ward_day_window()), 1).alias("first_missed"),
        F.date_sub(VISIT_DAY, 1).alias("last_missed"),
    )
    return gaps.withColumn(
        "days_missed", F.datediff("last_missed", "first_missed") + 1
    ).filter("days_missed > 0")


def _ward_day_window() -> WindowSpec:
    """Return a window partitioned by ward and ordered by visit day.

    Use only on tables with one row per visit key, so partition size is bounded by the number of days.
    """
    return Window.partitionBy(*WARD_COLUMNS).orderBy(VISIT_DAY)
