"""Mix sources to target weights with Sainte-Laguë apportionment, using only DataFrame operations.

The mix is a sequence of blocks with a fixed word count. Blocks are allocated like seats in an election: each
source's requested word count is divided by 1, 3, 5, ... and blocks go to the highest quotients. Any contiguous
range of that order approximates the weights, so splitting it into shards gives each shard integer quotas
in the right proportions. Each source then fills its blocks with its documents in a seeded shuffle order, and
starts a new epoch only after using all of them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formsieve.functions.hashing import uniform_hash
from formsieve.llm.columns import document_key, null_to_empty, pack_rows
from formsieve.operators.joins import inner_join, left_join
from formsieve.operators.sorting import descending, number_rows
from formsieve.sources.scratch import stash

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The default block size is the largest that yields at least _MIN_BLOCKS blocks, capped at a training sequence length.
_MIN_BLOCKS, _MAX_BLOCK_WORDS = 2**15, 2048

_QUOTIENTS_PER_ROW = 4096
_STRATA_PER_PARTITION = 16


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. Documents are identified by a ``doc`` key built from their id, text and source.

    ``usage`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``.
    ``quotas`` has the number of ``blocks`` per ``source`` and ``shard``.
    ``pieces`` maps each ``block`` of each ``shard`` to document spans of ``words`` words starting at ``first_word``.
    """

    usage: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = number_rows(docs.select("source").distinct(), ["source"], "place")
    weight = F.get(
        F.lit([float(value) for value in pattern]),
        ((F.col("place") - 1) % len(pattern)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 3,
    block_words: int | None = None,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_ratio`` times the words in ``docs``, using the ``weight`` per ``source`` in ``weights``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    A capped source gets exactly its target; any other is within half a block of its target. The result depends
    on the seed, not on partitioning.

    Null is treated as a regular source, and a source without a positive weight gets no blocks. Null or empty texts
    have size 0 and are never sampled; long texts span blocks. Duplicate rows count separately. Ties between
    quotients are broken by source. Other columns are ignored, and empty input produces empty tables.
    """
    size = (
        F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    doc_sizes = docs.select(document_key("text", "source"), "source", size)
    doc_sizes = stash(doc_sizes.withColumn("row_id", F.monotonically_increasing_id()))
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = left_join(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        ["source"],
    )
    limits = {
        "weight": F.expr("greatest(double(weight), 0D)"),
        "ceiling": F.col("source_size") * max_epochs,
    }
    sources = stash(sources.withColumns(limits))

    budget = budget_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
    block_words = block_words or max(
        1, min(_MAX_BLOCK_WORDS, math.floor(budget / _MIN_BLOCKS))
    )
    sources = _with_targets(sources, budget)
    blocks = _apportion_blocks(sources, block_words).withColumn(
        "shard", F.expr(f"(block - 1) div {blocks_per_shard}")
    )
    doc_offsets = stash(inner_join(_with_offsets(doc_sizes, seed), sources, ["source"]))
    pieces = inner_join(
        _split_into_blocks(doc_offsets, block_words, max_epochs),
        blocks,
        ["source", "seat"],
    )

    sampled_word_counts = pieces.groupBy("row_id").agg(F.sum("words").alias("taken"))
    usage = doc_offsets.join(sampled_word_counts, "row_id", "left").fillna(0, "taken")
    return MixPlan(
        usage=usage.select(
            "doc.doc_id", "size", "source_size", "target", "taken", "source"
        ),
        quotas=blocks.groupBy("shard", "source").agg(F.count("*").alias("blocks")),
        pieces=pieces.select(
            "shard", "block", "source", "doc", "size", "epoch", "first_word", "words"
        ),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated as many times as ``plan`` samples it.

    A source's last block may end mid-document. That document is included if the mix covers its middle word.
    Rows with the same id, text and source have their counts summed and are represented by an arbitrary one of them.
    """
    midpoint_pieces = plan.pieces.filter(
        "(size - 1) div 2 BETWEEN first_word AND first_word + words - 1"
    )
    repeat_counts = midpoint_pieces.groupBy("doc").agg(F.count("*").alias("uses"))
    rows = (
        pack_rows(docs, document_key("text", "source"))
        .groupBy("doc")
        .agg(F.any_value("row").alias("row"))
    )
    return (
        rows.join(repeat_counts, "doc")
        .select("row", F.expr("explode(sequence(1, uses))"))
        .select("row.*")
    )


def _with_targets(sources: DataFrame, budget: float) -> DataFrame:
    """Add each source's ``target`` by iteratively redistributing the budget by weight among uncapped sources."""
    is_capped, prev_num_capped = F.lit(False), None
    while True:
        allocated = F.sum(F.when(is_capped, F.col("ceiling")))
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        num_capped, allocated, uncapped_weight = sources.agg(
            F.count_if(is_capped), allocated, uncapped_weight
        ).first()
        proposed_target = (
            F.col("weight")
            * float(budget - (allocated or 0))
            / (uncapped_weight or 1.0)
        )
        if (
            not uncapped_weight
            or prev_num_capped is not None
            and num_capped <= prev_num_capped
        ):
            target = F.when(is_capped, F.col("ceiling")).otherwise(
                F.least(proposed_target, "ceiling")
            )
            return sources.withColumn("target", target.cast("double"))
        is_capped = proposed_target > F.col("ceiling")
        prev_num_capped = num_capped


def _apportion_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``block`` (numbered from 1 by descending quotient) a ``source`` and its index there, ``seat``.

    Quotients below half a block are dropped, which rounds every request to the nearest whole number of blocks.
    A capped source's request is rounded up to whole blocks, and the end of its last block is left empty.
    """
    request_expr = f"IF(target < ceiling, target, ceil(target / {block_words}) * {block_words}) AS claim"
    requests = sources.selectExpr("source", request_expr).withColumn(
        "last", F.floor(F.col("claim") / block_words)
    )
    # Explode in two stages so that the seats of a large source are generated by many tasks.
    seat_ranges = requests.withColumn(
        "first", F.expr(f"explode(sequence(0L, last, {_QUOTIENTS_PER_ROW}))")
    )
    seat = F.expr(
        f"explode(sequence(first, least(first + {_QUOTIENTS_PER_ROW - 1}, last)))"
    )
    quotients = seat_ranges.repartition("source", "first").withColumn("seat", seat)
    quotients = quotients.selectExpr(
        "source", "seat", "claim / (2 * seat + 1) AS quotient"
    )
    allocated = quotients.filter(F.col("quotient") >= block_words / 2)
    return number_rows(allocated, [descending("quotient"), "source"], "block").drop(
        "quotient"
    )


def _with_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's starting word ``offset`` in its source's seeded shuffle order.

    The order is split into strata. Cumulative sums are computed across stratum totals and within each stratum,
    so no single task processes an entire source.
    """
    num_strata = _STRATA_PER_PARTITION * int(
        doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hashed = doc_sizes.withColumn("draw", uniform_hash(["doc"], seed)).withColumn(
        "stratum", F.floor(F.col("draw") * num_strata)
    )
    totals = hashed.groupBy("source", "stratum").agg(F.sum("size").alias("size"))
    stratum_offset = F.sum("size").over(
        Window.partitionBy("source").orderBy("stratum")
    ) - F.col("size")
    hashed = inner_join(
        hashed,
        totals.select("source", "stratum", stratum_offset.alias("before")),
        ["source", "stratum"],
    )
    running_total = F.sum("size").over(
        Window.partitionBy("source", "stratum").orderBy("draw", "doc", "row_id")
    )
    return hashed.select(
        *doc_sizes.columns,
        (F.col("before") + running_total - F.col("size")).alias("offset"),
    )


def _split_into_blocks(
    doc_offsets: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Split documents at block boundaries in each epoch, adding each piece's per-source block index, ``seat``."""
    doc_epochs = doc_offsets.filter("size > 0").withColumn(
        "epoch", F.explode(F.lit(list(range(max_epochs))))
    )
    doc_epochs = doc_epochs.withColumn(
        "start", F.expr("epoch * source_size + offset")
    ).filter(f"start < target + {block_words}")
    seats = F.expr(
        f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words}))"
    )
    first_word = F.expr(f"greatest(seat * {block_words} - start, 0)")
    word_count = F.expr(f"least((seat + 1) * {block_words} - start, size)") - first_word
    return doc_epochs.withColumn("seat", seats).withColumns(
        {"first_word": first_word, "words": word_count}
    )
