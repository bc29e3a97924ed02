"""Discrepancy reports for duplicate submissions, from individual values to zone-level rollups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsieve.checklist import CHECKLIST, VISIT_KEY, WARD_COLUMNS, YES_NO_QUESTIONS
from formsieve.functions.columns import col
from formsieve.functions.comparing import non_null_conflict_flags
from formsieve.functions.labels import first_label
from formsieve.operators import audit
from formsieve.operators.groups import distinct_keep_first
from formsieve.operators.joins import inner_join, left_join
from formsieve.operators.lists import collect_sorted
from formsieve.operators.reshape import unpivot_array
from formsieve.operators.sorting import descending, sort_keys
from formsieve.operators.submissions import compared_columns
from formsieve.plans.inputs import read_labelled
from formsieve.sources.scratch import checkpoint
from formsieve.sources.tables import read_table
from formsieve.spec import UPLOAD_TIME, VISIT_DAY


def discrepancy_flags(
    spark: SparkSession,
    data_dir: str,
    ignore: Sequence[str] = ("_index", "_uuid", "visit_time"),
) -> DataFrame:
    """For each duplicate visit key, flag every differing column not in ``ignore``, including metadata."""
    return audit.flag_discrepancies(
        read_labelled(spark, data_dir).drop(UPLOAD_TIME), VISIT_KEY, ignore
    )


def discrepancy_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each discrepancy's conflicting values, the value kept by deduplication and how many rows match it."""
    checklists = read_labelled(spark, data_dir)
    compare_cols = compared_columns(checklists, CHECKLIST)
    return audit.find_conflicting_values(
        checklists, VISIT_KEY, compare_cols, UPLOAD_TIME, "_index"
    )


def rank_discrepant_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's questions by discrepancy count, and count discrepancies caused only by nulls."""
    checklists = read_labelled(spark, data_dir)
    compare_cols = compared_columns(checklists, CHECKLIST)
    groups = audit.compare_groups(
        checklists,
        VISIT_KEY,
        compare_cols,
        conflicts=non_null_conflict_flags(compare_cols),
    )
    count_exprs = (
        f"struct(count_if(flags[{i}]) AS discrepant_groups,"
        f" count_if(flags[{i}] AND NOT conflicts[{i}]) AS blank_only_groups)"
        for i in range(len(compare_cols))
    )
    site_counts = (
        groups.filter("submissions > 1")
        .groupBy("site_id")
        .agg(
            F.count("*").alias("duplicate_groups"),
            F.expr(f"array({', '.join(count_exprs)}) AS tallies"),
        )
    )
    question_counts = unpivot_array(
        site_counts,
        ["site_id", "duplicate_groups"],
        "tallies",
        compare_cols,
        "column_name",
        "tally",
    )
    rank_window = Window.partitionBy("site_id").orderBy(
        F.desc("tally.discrepant_groups")
    )
    return question_counts.select(
        "site_id",
        "column_name",
        "duplicate_groups",
        "tally.*",
        F.expr("tally.discrepant_groups / duplicate_groups AS discrepant_share"),
        F.rank().over(rank_window).alias("site_rank"),
    )


def question_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and chance disagreement per site and question, treating duplicates as repeated ratings.

    Krippendorff's alpha is ``1 - disagreement_ratio``. Resubmissions of the same form count once.
    """
    answers = read_labelled(spark, data_dir).select(
        *VISIT_KEY, "_index", "_uuid", *YES_NO_QUESTIONS
    )
    dedup_key = [*VISIT_KEY, "_uuid", F.when(F.isnull("_uuid"), col("_index"))]
    count_exprs = (
        f"struct(count_if({name} = 1) AS yes, count_if({name} = 0) AS no)"
        for name in YES_NO_QUESTIONS
    )
    visits = (
        distinct_keep_first(answers.dropna(subset=VISIT_KEY), dedup_key, ["_index"])
        .groupBy(*VISIT_KEY)
        .agg(
            F.count("*").alias("forms"),
            F.expr(f"array({', '.join(count_exprs)}) AS tallies"),
        )
    )
    totals = (
        unpivot_array(
            visits.filter("forms > 1"),
            ["site_id"],
            "tallies",
            YES_NO_QUESTIONS,
            "question",
            "tally",
        )
        .select("site_id", "question", "tally.*")
        .filter("yes + no > 1")
        .groupBy("site_id", "question")
        .agg(
            F.expr("count(*) AS visits"),
            F.expr("sum(yes + no) AS ratings"),
            F.expr(
                "sum(2D * yes * no / (yes + no - 1)) / sum(yes + no) AS observed_disagreement"
            ),
            F.expr(
                "2D * sum(yes) * sum(no) / (double(sum(yes + no)) * (sum(yes + no) - 1)) AS expected_disagreement"
            ),
        )
    )
    return totals.withColumn(
        "disagreement_ratio",
        F.try_divide("observed_disagreement", "expected_disagreement"),
    )


def duplicate_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up duplicate and discrepancy metrics by ward, site and zone, with a grand total."""
    checklists = read_labelled(spark, data_dir)
    answers = F.struct(*compared_columns(checklists, CHECKLIST))
    visits = checklists.groupBy(*VISIT_KEY).agg(
        F.count("*").alias("copies"),
        (F.min(answers) != F.max(answers)).alias("disagrees"),
    )
    metrics = {
        "submissions": F.sum("copies"),
        "visit_keys": F.count("*"),
        "duplicated_keys": F.count_if(col("copies") > 1),
        "discrepant_keys": F.count_if("disagrees"),
    }
    ward_counts = visits.groupBy(*WARD_COLUMNS).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    with_zone = left_join(
        ward_counts,
        read_table(spark, data_dir, "sites").select("site_id", "zone_name"),
        ["site_id"],
    )

    location_cols = ["zone_name", *WARD_COLUMNS]
    levels = {
        "ward": location_cols,
        "site": location_cols[:2],
        "zone": location_cols[:1],
    }
    rollup_level = first_label(
        (F.grouping(columns[-1]) == 0, name) for name, columns in levels.items()
    ).otherwise("all")
    # Grouping sets return no rows for empty input, so add a row of zeros to guarantee a grand total.
    zero_row = spark.range(1).select(*(F.lit(0).alias(name) for name in metrics))
    totals = (
        with_zone.unionByName(zero_row, allowMissingColumns=True)
        .groupingSets([*levels.values(), []], *location_cols)
        .agg(
            rollup_level.alias("rollup_level"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )
    duplicate_rate_expr = (
        "try_divide(submissions - visit_keys, submissions) AS surplus_share"
    )
    totals = totals.filter("submissions > 0 OR rollup_level = 'all'")
    return totals.selectExpr(
        "rollup_level", *location_cols, *metrics, duplicate_rate_expr
    )


def review_queue_per_site(
    spark: SparkSession, data_dir: str, queue_length: int = 10
) -> DataFrame:
    """Return each site's top duplicate groups by discrepancy count for manual review, with its backlog size."""
    checklists = read_labelled(spark, data_dir)
    discrepancies = audit.summarize_discrepancies(
        checklists, VISIT_KEY, compared_columns(checklists, CHECKLIST)
    )
    groups = checkpoint(discrepancies.drop("col_discrep"))

    # Spark applies the per-site top-N limit in each task before the shuffle.
    priority_order = sort_keys(
        [
            descending("col_discrep_count"),
            descending("submissions"),
            VISIT_DAY,
            "hospital",
            "unit",
        ]
    )
    ranked = groups.withColumn(
        "queue_no",
        F.row_number().over(Window.partitionBy("site_id").orderBy(*priority_order)),
    )
    backlogs = groups.groupBy("site_id").agg(F.count("*").alias("site_backlog"))
    queues = checkpoint(
        ranked.filter(col("queue_no") <= queue_length).join(backlogs, "site_id")
    )

    queued_submissions = inner_join(
        checklists.select(*VISIT_KEY, "_index"), queues, VISIT_KEY
    )
    with_indexes = collect_sorted(
        queued_submissions, queues.columns, [audit.index_list("_index")], ["_index"]
    )
    detail_cols = [
        "hospital",
        "unit",
        VISIT_DAY,
        "submissions",
        "col_discrep_count",
        "indexes",
    ]
    return with_indexes.select("site_id", "queue_no", *detail_cols, "site_backlog")
