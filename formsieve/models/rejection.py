"""Predict which submissions are likely to be rejected, using supervisors' review decisions as labels."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import YES_NO_QUESTIONS
from formsieve.functions.dates import seconds_between
from formsieve.functions.labels import recode
from formsieve.models.holdout import HELD_OUT, is_held_out
from formsieve.plans.inputs import read_labelled
from formsieve.sources import files
from formsieve.sources.scratch import checkpoint, resolve_output_dir

STATUS_LABELS = {"not_approved": True, "approved": False}

# Binary features for possible rejection reasons. A condition that evaluates to null is treated as false.
RISK_FEATURES = {
    "filled in under two minutes": "fill_seconds BETWEEN 0 AND 120",
    "filled in under four minutes": "fill_seconds BETWEEN 0 AND 240",
    "no filling time": "fill_seconds IS NULL OR fill_seconds < 0",
    "a blank answer": "blanks >= 1",
    "two blank answers": "blanks >= 2",
    "three blank answers": "blanks >= 3",
    "no ward": "hospital IS NULL OR unit IS NULL",
    "no visit day": "date_visit IS NULL",
    "visit day far from the form's": "abs(datediff(date_visit, date(form_start))) > 1",
    "uploaded on a later day": "datediff(date(upload_time), date_visit) >= 1",
    "uploaded three days late": "datediff(date(upload_time), date_visit) >= 3",
    "no upload time": "upload_time IS NULL",
    "more staff cleaned hands than were seen": "staff_cleaned_hands > staff_observed",
    "visit at night": "visit_hour < 5 OR visit_hour >= 22",
}

_REGULARISATION = 1e-3
_RISK_DECIMALS = 6


def predict_rejection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each submission's rejection risk so that unreviewed submissions can be prioritised.

    Saves the model as ``rejection_model`` and reloads it for scoring.
    """
    model_path = files.join(
        resolve_output_dir(spark, "predict_rejection", data_dir, output_dir),
        "rejection_model",
    )
    examples = extract_features(read_labelled(spark, data_dir))
    train(examples.filter(f"NOT {HELD_OUT}")).write().overwrite().save(model_path)
    return score(
        examples, LogisticRegressionModel.read().session(spark).load(model_path)
    )


def extract_features(checklists: DataFrame) -> DataFrame:
    """Return each checklist's ``rejected`` label, if any, and its binary risk features in ``signs``."""
    derived_cols = {
        "fill_seconds": seconds_between("form_start", "form_end"),
        "visit_hour": seconds_between(
            F.expr("CAST(date_visit AS timestamp_ntz)"), "visit_time"
        )
        / 3600,
        "blanks": F.expr(
            " + ".join(f"int({name} IS NULL)" for name in YES_NO_QUESTIONS)
        ),
    }
    return checklists.withColumns(derived_cols).select(
        "_index",
        recode("_validation_status", STATUS_LABELS).alias("rejected"),
        is_held_out("_index").alias(HELD_OUT),
        F.array(
            *(
                F.expr(f"IF({condition}, 1D, 0D)")
                for condition in RISK_FEATURES.values()
            )
        ).alias("signs"),
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the examples that have a ``rejected`` label.

    Examples with identical features and label are aggregated into one weighted row. This gives the same fit but
    scans the data once instead of once per iteration. Add-one smoothing handles data with few or no labels.
    """
    counts = (
        examples.filter("rejected IS NOT NULL")
        .groupBy("signs", F.expr("double(rejected) AS label"))
        .count()
    )
    pseudo_counts = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(RISK_FEATURES)}) AS signs",
        "double(id) AS label",
        "1L AS count",
    )
    weighted = checkpoint(counts.unionByName(pseudo_counts)).withColumn(
        "features", array_to_vector("signs")
    )
    return LogisticRegression(
        weightCol="count", regParam=_REGULARISATION, family="binomial"
    ).fit(weighted)


def score(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace ``signs`` with the predicted ``risk``, rounded so that it does not depend on summation order."""
    scored = model.transform(examples.withColumn("features", array_to_vector("signs")))
    risk = F.round(vector_to_array("probability")[1], _RISK_DECIMALS)
    return scored.select("_index", "rejected", HELD_OUT, risk.alias("risk"))
