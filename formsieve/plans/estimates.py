"""Fast approximate statistics for profiling an export before the full audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import CHECKLIST, VISIT_KEY
from formsieve.functions.dates import display_month, seconds_between
from formsieve.functions.hashing import fingerprint, uniform_hash
from formsieve.operators.audit import compare_groups
from formsieve.operators.groups import find_duplicate_rows
from formsieve.operators.reshape import unpivot_array
from formsieve.operators.submissions import compared_columns
from formsieve.plans.inputs import read_labelled
from formsieve.sources.scratch import resolve_output_dir
from formsieve.sources.tables import write_table
from formsieve.spec import UPLOAD_TIME, VISIT_DAY

# A HyperLogLog (HLL) sketch with 2**15 registers has a standard error of 0.6%.
_SKETCH_BITS = 15

# The relative rank error of each site's delay quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
_PERCENTILES = (50, 90, 99)


def estimate_duplicate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submission counts and approximate distinct visit key and UUID counts, per month and overall.

    Requires a single scan and shuffles only HLL sketches.
    """
    month = F.coalesce(display_month(VISIT_DAY), F.lit("undated")).alias("visit_month")
    sketch_keys = {"visit_keys": VISIT_KEY, "uuid_count": ["_uuid"]}
    sketches = (
        F.hll_sketch_agg(fingerprint(columns), _SKETCH_BITS).alias(name)
        for name, columns in sketch_keys.items()
    )
    monthly = (
        read_labelled(spark, data_dir)
        .groupBy(month)
        .agg(F.count("*").alias("submissions"), *sketches)
    )
    overall = monthly.select(
        F.lit("all").alias("visit_month"),
        F.zeroifnull(F.sum("submissions")).alias("submissions"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_keys),
    )
    # An unmerged sketch's estimate depends on input order, so union it with itself for a deterministic result.
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union(name, name)) for name in sketch_keys
    }
    return monthly.unionByName(overall).withColumns(estimates)


def estimate_upload_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visit-to-upload delay quantiles per site, to help decide when a day's data is ready to clean."""
    raw_delays = read_labelled(spark, data_dir).select(
        "site_id", seconds_between("visit_time", UPLOAD_TIME).alias("exact")
    )
    delays = raw_delays.selectExpr(
        "site_id", "IF(exact >= 0, bigint(exact), NULL) AS delay"
    )
    quantiles = F.percentile_approx(
        "delay", [percentile / 100 for percentile in _PERCENTILES], _QUANTILE_ACCURACY
    )
    site_stats = delays.groupBy("site_id").agg(
        F.count("delay").alias("delays"),
        *(
            quantiles[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(_PERCENTILES)
        ),
        F.max("delay").alias("max_seconds"),
    )
    return site_stats.filter("delays > 0")


def estimate_discrepancy_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate each column's discrepancy rate from a random sample of duplicate groups.

    Whole groups are sampled by key hash before any shuffle, so the sample is deterministic. The sampled
    submissions are written to ``sampled_checklists`` for manual review.
    """
    target_dir = resolve_output_dir(
        spark, "estimate_discrepancy_rates", data_dir, output_dir
    )
    checklists = read_labelled(spark, data_dir).drop(UPLOAD_TIME)
    duplicates = find_duplicate_rows(
        checklists.filter(uniform_hash(VISIT_KEY, seed) < fraction),
        VISIT_KEY,
        row_id=["_index"],
    )
    sample = write_table(duplicates, target_dir, "sampled_checklists")

    columns = compared_columns(checklists, CHECKLIST)
    groups = compare_groups(sample, VISIT_KEY, columns)
    rates_sql = ", ".join(f"avg(int(flags[{i}]))" for i in range(len(columns)))
    summary = groups.selectExpr(
        "count(*) AS sampled_groups", f"array({rates_sql}) AS shares"
    )
    rates = unpivot_array(
        summary,
        ["sampled_groups"],
        "shares",
        columns,
        "column_name",
        "discrepant_share",
    )
    return rates.select("column_name", "sampled_groups", "discrepant_share")
