"""Impute missing room numbers from the order in which each ward's rooms are usually visited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import CHECKLIST, WARD_COLUMNS
from formsieve.functions.columns import col
from formsieve.models.holdout import HELD_OUT, is_held_out
from formsieve.operators.groups import number_within_groups
from formsieve.operators.joins import left_join
from formsieve.operators.rooms import stack_rooms, with_parent
from formsieve.operators.submissions import label_submissions
from formsieve.sources.scratch import stash
from formsieve.sources.tables import read_sheets
from formsieve.spec import ROOM_NUMBER, SHEET

# Grouping keys for prediction, from most to least specific. ``step`` is the row's position in its submission.
# ``ward`` comes from the parent submission, because a row's own ward would leak its room columns.
CONTEXT_KEYS = [[SHEET, "ward", "step"], [SHEET, "step"]]

# Pseudo-count added to the denominator of ``certainty`` to penalise contexts with few rows.
_SMOOTHING_COUNT = 2


def infer_missing_room_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a room number for every row missing one, and for held-out rows to allow evaluation.

    Each context's most frequent room is a candidate, and the one with the highest certainty is selected. A ward
    with its own consistent order overrides the global pattern, while one with little history falls back to it.
    """
    tables = read_sheets(spark, data_dir, CHECKLIST)
    rooms = stack_rooms(tables, CHECKLIST).select(
        SHEET, "_index", "_parent_index", ROOM_NUMBER
    )
    numbered = number_within_groups(rooms, [SHEET, "_parent_index"], ["_index"], "step")
    rooms_with_ward = with_parent(
        numbered,
        label_submissions(tables[CHECKLIST.sheet], CHECKLIST),
        CHECKLIST,
        WARD_COLUMNS,
    )
    examples = stash(
        rooms_with_ward.select(
            SHEET,
            "_index",
            is_held_out("_parent_index").alias(HELD_OUT),
            ROOM_NUMBER,
            col("parent").alias("ward"),
            F.when(F.isnotnull("_parent_index"), col("step")).alias("step"),
        )
    )
    training = examples.filter(f"NOT {HELD_OUT} AND {ROOM_NUMBER} IS NOT NULL")
    counts = stash(training.groupBy(*CONTEXT_KEYS[0], ROOM_NUMBER).count())

    to_impute = examples.filter(f"{HELD_OUT} OR {ROOM_NUMBER} IS NULL")
    candidate_cols = {
        f"proposal_{i}": context_key for i, context_key in enumerate(CONTEXT_KEYS)
    }
    for name, context_key in candidate_cols.items():
        to_impute = left_join(
            to_impute, _most_frequent_rooms(counts, context_key, name), context_key
        )
    fallback_room = _most_frequent_rooms(counts, [], "overall").first()["overall"][
        "room"
    ]
    predicted = F.coalesce(F.greatest(*candidate_cols)["room"], F.lit(fallback_room))
    return to_impute.select(
        SHEET, "_index", HELD_OUT, ROOM_NUMBER, predicted.alias("predicted_room")
    )


def _most_frequent_rooms(
    counts: DataFrame, context_key: list[str], output_col: str
) -> DataFrame:
    """Return each context's most frequent ``room`` (lowest on ties) and its ``certainty`` as struct ``output_col``."""
    room_counts = counts.groupBy(*context_key, ROOM_NUMBER).agg(
        F.sum("count").alias("votes")
    )
    certainty = F.max("votes") / (F.sum("votes") + _SMOOTHING_COUNT)
    room = F.min_by(ROOM_NUMBER, F.struct(-col("votes"), ROOM_NUMBER))
    return room_counts.groupBy(*context_key).agg(
        F.struct(certainty.alias("certainty"), room.alias("room")).alias(output_col)
    )
