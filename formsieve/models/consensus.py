"""Resolve conflicting yes/no answers by weighted voting, giving more weight to observers who usually agree.

Beliefs and weights are estimated alternately. A case is a (visit, question) pair, and its belief is the
weighted mean of its votes. An observer's weight is their smoothed agreement with the beliefs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import VISIT_KEY, YES_NO_QUESTIONS
from formsieve.operators.groups import with_group_aggregates
from formsieve.operators.joins import inner_join, left_join
from formsieve.operators.reshape import unpivot_columns
from formsieve.plans.inputs import read_labelled
from formsieve.sources.scratch import stash

_CASE_KEY = ["visit", "question"]

# Beyond this many iterations, optimising the query plan takes longer than materialising the weights.
_ITERATIONS_PER_PLAN = 3


def compute_consensus_answers(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute the weighted share of yes votes (``belief``) for each visit and question with at least two voters."""
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    votes = stash(_votes(read_labelled(spark, data_dir)))
    vote_counts = votes.groupBy(*_CASE_KEY, *VISIT_KEY).agg(
        F.count("*").alias("voters"), F.sum("vote").alias("yes_votes")
    )
    cases = stash(vote_counts.filter("voters > 1"))
    contested_votes = stash(_get_contested_votes(votes, cases))

    beliefs = _compute_beliefs(contested_votes.withColumn("weight", F.lit(1.0)))
    for iteration in range(1, iterations):
        weights = _compute_observer_weights(
            inner_join(contested_votes, beliefs, _CASE_KEY)
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            weights = stash(weights)
        beliefs = _compute_beliefs(
            inner_join(contested_votes, weights, ["observer_id"])
        )

    return left_join(cases, beliefs, _CASE_KEY).selectExpr(
        *VISIT_KEY,
        "question",
        "voters",
        "yes_votes",
        "coalesce(belief, yes_votes / voters) AS belief",
    )


def _votes(checklists: DataFrame) -> DataFrame:
    """Return each observer's latest valid vote per case, for visits with multiple observers."""
    latest_votes = (
        F.expr(f"max_by({name}, IF({name} IN (0, 1), _index, NULL)) AS {name}")
        for name in YES_NO_QUESTIONS
    )
    voter_key = [*VISIT_KEY, "observer_id"]
    responses = (
        checklists.dropna(subset=voter_key)
        .groupBy(*voter_key)
        .agg(F.min("_index").alias("_index"), *latest_votes)
    )
    visit_aggs = {"observers": F.count("*"), "visit": F.min("_index")}
    multi_observer = with_group_aggregates(
        responses, VISIT_KEY, visit_aggs, row_id=["observer_id"]
    ).filter("observers > 1")
    return unpivot_columns(
        multi_observer, ["visit", *voter_key], YES_NO_QUESTIONS, "question", "vote"
    ).dropna(subset="vote")


def _get_contested_votes(votes: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the votes in non-unanimous cases, the only cases whose belief depends on the weights.

    Each row includes its observer's ``all_votes`` and ``unanimous_votes`` counts. Unanimous votes count as
    full agreement.
    """
    outcomes = cases.selectExpr(*_CASE_KEY, "yes_votes IN (0, voters) AS unanimous")
    flagged_votes = inner_join(votes.drop(*VISIT_KEY), outcomes, _CASE_KEY)
    observer_counts = flagged_votes.groupBy("observer_id").agg(
        F.count("*").alias("all_votes"),
        F.count_if("unanimous").alias("unanimous_votes"),
    )
    return inner_join(
        flagged_votes.filter("NOT unanimous").drop("unanimous"),
        observer_counts,
        ["observer_id"],
    )


def _compute_beliefs(weighted_votes: DataFrame) -> DataFrame:
    return weighted_votes.groupBy(*_CASE_KEY).agg(
        F.expr("sum(weight * vote) / sum(weight) AS belief")
    )


def _compute_observer_weights(votes_with_beliefs: DataFrame) -> DataFrame:
    agreement = "max(unanimous_votes) + sum(IF(vote = 1, belief, 1 - belief))"
    return votes_with_beliefs.groupBy("observer_id").agg(
        F.expr(f"(1 + {agreement}) / (2 + max(all_votes)) AS weight")
    )
