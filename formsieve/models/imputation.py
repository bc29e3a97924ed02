"""Impute blank, unobserved or mistyped yes/no answers from per-ward answer rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import WARD_COLUMNS, YES_NO_QUESTIONS
from formsieve.models.holdout import HELD_OUT, is_held_out
from formsieve.operators.joins import left_join
from formsieve.operators.reshape import unpivot_array
from formsieve.plans.inputs import read_labelled
from formsieve.sources.scratch import checkpoint

# Bounds on the prior strength: the weight of the overall rate, as a pseudo-count of answers.
_MIN_PRIOR_ANSWERS = 1.0
_MAX_PRIOR_ANSWERS = 1000.0


def impute_blank_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of yes for every missing answer, and for held-out answers to allow evaluation.

    Each ward's rate is shrunk toward the overall rate using a beta prior fitted per question. The lower the
    variance between wards, the stronger the shrinkage. Unseen wards get the overall rate.
    """
    checklists = read_labelled(spark, data_dir).select(
        "_index",
        *WARD_COLUMNS,
        is_held_out("_index").alias(HELD_OUT),
        *(
            F.expr(f"IF({name} IN (0, 1), {name}, NULL) AS {name}")
            for name in YES_NO_QUESTIONS
        ),
    )
    count_exprs = (
        f"struct(count_if({name} = 1) AS yes, count({name}) AS n) AS {name}_tally"
        for name in YES_NO_QUESTIONS
    )
    ward_counts = checkpoint(
        checklists.filter(f"NOT {HELD_OUT}")
        .groupBy(*WARD_COLUMNS)
        .agg(*map(F.expr, count_exprs))
    )
    priors = ward_counts.select(
        *(_fit_prior(f"{name}_tally").alias(name) for name in YES_NO_QUESTIONS)
    ).first()

    estimate_exprs = (
        f"struct({name} AS answer, (zeroifnull({name}_tally.yes) + {prior_rate * prior_strength}D)"
        f" / (zeroifnull({name}_tally.n) + {prior_strength}D) AS p_yes)"
        for name, (prior_rate, prior_strength) in priors.asDict().items()
    )
    to_impute = checklists.filter(
        " OR ".join([HELD_OUT, *(f"{name} IS NULL" for name in YES_NO_QUESTIONS)])
    )
    wide_df = left_join(to_impute, ward_counts, WARD_COLUMNS).withColumn(
        "estimates", F.array(*map(F.expr, estimate_exprs))
    )
    long_df = unpivot_array(
        wide_df,
        ["_index", HELD_OUT],
        "estimates",
        YES_NO_QUESTIONS,
        "question",
        "estimate",
    )
    return long_df.select("_index", "question", HELD_OUT, "estimate.*").filter(
        f"{HELD_OUT} OR answer IS NULL"
    )


def _fit_prior(counts_col: str) -> Column:
    """Return an aggregate over wards that fits the beta prior's mean and strength by the method of moments.

    Two answers from the same ward are both yes with probability mean(p**2), which gives the variance of the true
    rates without sampling noise. Wards are weighted equally, so a shared account cannot dominate the prior.
    """
    yes, n = f"{counts_col}.yes", f"{counts_col}.n"
    rate = f"(zeroifnull(sum(try_divide({yes}, {n}))) + 0.5D) / (count_if({n} > 0) + 1)"
    mean = f"avg(IF({n} > 1, {yes} / {n}, NULL))"
    second_moment = f"avg(IF({n} > 1, {yes} / {n} * ({yes} - 1) / ({n} - 1), NULL))"
    strength = f"try_divide({mean} - {second_moment}, greatest({second_moment} - {mean} * {mean}, 0))"
    clamped_strength = (
        f"greatest(least({strength}, {_MAX_PRIOR_ANSWERS}D), {_MIN_PRIOR_ANSWERS}D)"
    )
    return F.expr(f"struct({rate} AS rate, {clamped_strength} AS answers)")
