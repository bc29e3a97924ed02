"""Iterative deduplication: each pass deletes the oldest row of every duplicated room, until a pass deletes nothing.

Running the passes would take one Spark job per duplicate of the most duplicated room. Instead, the result is
derived from three observations.

* Rows in a slot (a submission and a room number) are deleted oldest first, one per sheet in every pass in
  which the slot is flagged. A row's ``rank`` in its slot is thus the number of flagged passes needed to delete it.
* A room key flags a slot once all other slots' rows with that key are deleted, and keeps doing so until the slot
  has one row left with that key. This is recorded as a *claim*: after pass ``start``, delete up to rank ``until``.
* Keys with a single slot have a claim from the first pass. The resulting deletions may remove other slots
  from shared keys and so activate further claims.

The loop below only iterates over this dependency chain, which is short and independent of the number of duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsieve.functions.columns import col, quote_columns
from formsieve.operators.groups import number_within_groups, with_group_aggregates
from formsieve.operators.joins import anti_join, left_join
from formsieve.sources.scratch import stash
from formsieve.spec import SHEET, FormSpec


def with_deletion_pass(rooms_df: DataFrame, spec: FormSpec, name: str) -> DataFrame:
    """Return the id and slot of each dated room row, with the pass that deletes it, or null if it is retained."""
    keys_df = rooms_df.select(
        *quote_columns([SHEET, spec.index, spec.parent_index, *spec.room_key])
    )
    ranked_df = stash(
        number_within_groups(keys_df, [SHEET, *spec.room_slot], [spec.index], "rank")
    )
    slot_ranks_df = stash(_get_slot_ranks(ranked_df, spec))
    shared_keys_df = slot_ranks_df.filter("sharers > 1")

    claims_df = slot_ranks_df.filter("sharers = 1").select(
        *quote_columns(spec.room_slot), F.expr("0L AS start"), "until"
    )
    while True:
        new_claims_df = stash(
            anti_join(
                _released_claims(shared_keys_df, claims_df, spec),
                claims_df,
                claims_df.columns,
            )
        )
        if new_claims_df.isEmpty():
            break
        claims_df = claims_df.unionByName(new_claims_df)

    result_df = _with_claims(ranked_df, claims_df, spec).withColumn(
        name, _deletion_pass_for_rank("rank").cast("int")
    )
    return result_df.select(*quote_columns([SHEET, spec.index, *spec.room_slot, name]))


def _get_slot_ranks(ranked_df: DataFrame, spec: FormSpec) -> DataFrame:
    """Return the two highest ranks per room key and slot, for the room keys that can flag a slot."""
    group_keys = [*spec.room_key, spec.parent_index]
    can_flag = (F.count("*") == 2) & F.isnotnull(col(spec.parent_index))
    slot_ranks_df = (
        _top_two_per_group(ranked_df, group_keys, F.desc("rank"))
        .groupBy(*quote_columns(group_keys))
        .agg(
            F.max("rank").alias("last"), F.when(can_flag, F.min("rank")).alias("until")
        )
    )
    counts = {"sharers": F.count("*"), "claimants": F.count("until")}
    return with_group_aggregates(
        slot_ranks_df, spec.room_key, counts, [spec.parent_index]
    ).filter("claimants > 0")


def _released_claims(
    shared_keys_df: DataFrame, claims_df: DataFrame, spec: FormSpec
) -> DataFrame:
    """Return the claim for each shared key's last remaining slot, starting once the key's other rows are deleted."""
    passes_df = (
        _with_claims(shared_keys_df, claims_df, spec)
        .withColumn("gone", _deletion_pass_for_rank("last"))
        .drop("claims")
    )
    is_last = col("place") == 1
    is_second_last = col("place") == 2
    per_key_df = (
        _top_two_per_group(
            passes_df, spec.room_key, F.desc_nulls_first("gone"), col(spec.parent_index)
        )
        .groupBy(*quote_columns(spec.room_key))
        .agg(
            F.max(F.when(is_last, col(spec.parent_index))).alias(spec.parent_index),
            F.max(F.when(is_last, col("until"))).alias("until"),
            F.max(F.when(is_second_last, col("gone"))).alias("start"),
        )
    )
    return per_key_df.filter("start IS NOT NULL AND until IS NOT NULL").select(
        *quote_columns(claims_df.columns)
    )


def _top_two_per_group(df: DataFrame, keys: list[str], *order_by: Column) -> DataFrame:
    """Return the top two rows per group. Skew-safe, as Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*quote_columns(keys)).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter("place <= 2")


def _with_claims(df: DataFrame, claims_df: DataFrame, spec: FormSpec) -> DataFrame:
    """Add a ``claims`` array for each row's slot, with one claim per distinct ``start``, in ascending order."""
    slot_keys = quote_columns(spec.room_slot)
    max_until_df = claims_df.groupBy(*slot_keys, "start").agg(
        F.max("until").alias("until")
    )
    per_slot_df = max_until_df.groupBy(*slot_keys).agg(
        F.sort_array(F.collect_list(F.struct("start", "until"))).alias("claims")
    )
    return left_join(df, per_slot_df, spec.room_slot)


def _deletion_pass_for_rank(rank_column: str) -> Column:
    """Compute the pass in which ``claims`` delete the given rank, or null if no claim covers it."""

    def apply_claim(state: Column, claim: Column) -> Column:
        reached_rank = F.least(claim["until"], col(rank_column))
        last_pass = (
            F.greatest(state["last_pass"], claim["start"])
            + reached_rank
            - state["reached"]
        )
        next_state = F.struct(
            reached_rank.alias("reached"), last_pass.alias("last_pass")
        )
        return F.when(reached_rank > state["reached"], next_state).otherwise(state)

    def finish(state: Column) -> Column:
        return F.when(state["reached"] == col(rank_column), state["last_pass"])

    return F.aggregate(
        "claims", F.expr("struct(0L AS reached, 0L AS last_pass)"), apply_claim, finish
    )
