"""Rank corpus words by frequency and look up the words that occur as substrings of given values.

The dictionary remains a DataFrame, so it can be any size, and substrings are looked up with a join. To avoid probing
every substring of a long value, each word is indexed by a prefix whose length is the word's length rounded down to
four significant bits. This gives eight prefix lengths per power of two.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formsieve.llm.guess_cost import MIN_WORD, get_spelling_variants
from formsieve.llm.selection import bitmap_filtered_join
from formsieve.sources.scratch import stash

_WORD_PATTERN = rf"\p{{L}}{{{MIN_WORD},}}"
_SPARK_HASH_SEED = 42
_PREFIXES_PER_BATCH = 2**16


def rank_words(texts: DataFrame) -> DataFrame:
    """Return each lowercased ``word`` in ``text`` with its ``rank``, the number of words at least as frequent."""
    words = texts.select(
        F.explode(F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)).alias("word")
    )
    counts = stash(words.groupBy(F.lower("word")).count().toDF("word", "uses"))
    # The unpartitioned window stays small: a corpus of n words has fewer than sqrt(2n) distinct frequencies.
    rank = F.sum("count").over(Window.orderBy(F.desc("uses")))
    frequency_ranks = stash(
        counts.groupBy("uses").count().select("uses", rank.alias("rank"))
    )
    return counts.join(frequency_ranks, "uses").select("word", "rank")


def with_candidate_words(values: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add a ``words`` column with the dictionary words that may occur in each ``value``, and their ranks.

    ``values`` must be materialized and distinct. The result may have false positives but no false negatives.
    """
    shift_expr = "greatest(length(bin(length(word))) - 4, 0)"
    indexed = dictionary.withColumn(
        "letters", F.expr(f"length(word) >> {shift_expr} << {shift_expr}")
    )
    lengths = sorted(
        length for (length,) in indexed.select("letters").distinct().collect()
    )
    with_ids = values.withColumn("value_id", F.xxhash64("value"))
    probes = stash(
        with_ids.mapInArrow(
            partial(_iter_prefix_hashes, lengths=lengths), "value_id long, opening long"
        )
    )
    entries = indexed.selectExpr(
        "xxhash64(left(word, letters)) AS opening", "struct(word, rank) AS entry"
    )
    words = (
        bitmap_filtered_join(entries, probes, "opening")
        .groupBy("value_id")
        .agg(F.collect_set("entry").alias("words"))
    )
    return with_ids.join(words, "value_id", "left").drop("value_id")


def _iter_prefix_hashes(
    batches: Iterable[pa.RecordBatch], lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    def hash_substrings(value: str) -> Iterator[int]:
        runs = {
            run
            for variant in get_spelling_variants(value)
            for run in regex.findall(_WORD_PATTERN, variant)
        }
        for length in lengths:
            runs = {run for run in runs if len(run) >= length}
            ngrams = (
                run[i : i + length].encode()
                for run in runs
                for i in range(len(run) - length + 1)
            )
            hashes = np.fromiter(
                (xxhash.xxh64_intdigest(ngram, _SPARK_HASH_SEED) for ngram in ngrams),
                np.uint64,
            )
            yield from np.unique(hashes).view(np.int64)
            if not runs:
                return

    rows = (
        row
        for batch in batches
        for row in zip(batch["value_id"].to_pylist(), batch["value"])
    )
    probes = (
        (value_id, prefix_hash)
        for value_id, value in rows
        for prefix_hash in hash_substrings(value.as_py())
    )
    while probe_batch := list(islice(probes, _PREFIXES_PER_BATCH)):
        yield pa.record_batch(
            list(np.array(probe_batch, np.int64).T), ["value_id", "opening"]
        )
