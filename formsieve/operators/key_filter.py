"""A bounded-size Bloom filter that lets rows with definitely no match skip a join's shuffle.

PySpark does not expose Spark's built-in Bloom filters, so this one is a small DataFrame. Each key sets a few bits
in one 64-bit word, so building the filter takes one partial aggregation and probing it takes one broadcast join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsieve.functions.columns import ColumnOrName
from formsieve.functions.hashing import fingerprint
from formsieve.settings import KEY_FILTER_WORDS

# The false positive rate is about 0.5% at _KEYS_PER_WORD and over 50% at _KEYS_PER_FULL_WORD.
_KEYS_PER_WORD, _KEYS_PER_FULL_WORD = 4, 32
_BITS_PER_KEY, _BITS_PER_PLACE = 4, 6


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of ``size`` words, with the non-zero ones stored in ``words``. Null is a valid key."""

    words: DataFrame
    size: int
    is_full: bool

    @classmethod
    def build(
        cls, materialized_df: DataFrame, keys: Sequence[ColumnOrName]
    ) -> "KeyFilter":
        """Build a filter from a materialized table's keys, capped at ``spark.formsieve.keyFilterWords`` words."""
        row_count = materialized_df.count()
        num_words = min(
            row_count // _KEYS_PER_WORD + 1,
            KEY_FILTER_WORDS.get(materialized_df.sparkSession),
        )
        word_index, bitmask = _word_and_bits(keys, num_words)
        words_df = materialized_df.groupBy(word_index.alias("__word")).agg(
            F.bit_or(bitmask).alias("__bits")
        )
        return cls(words_df, num_words, row_count > _KEYS_PER_FULL_WORD * num_words)

    def mark(self, df: DataFrame, keys: Sequence[ColumnOrName], name: str) -> DataFrame:
        """Add the boolean column ``name``, false only if the key is absent. Key types must match the filter's."""
        word_index, bitmask = _word_and_bits(keys, self.size)
        probed_df = df.join(
            F.broadcast(self.words), word_index == F.col("__word"), "left"
        )
        return probed_df.withColumn(
            name, F.col("__bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        ).drop("__word", "__bits")

    def split(
        self, df: DataFrame, keys: Sequence[ColumnOrName]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        flagged_df = self.mark(df, keys, "__suspect")
        return flagged_df.filter("__suspect").drop("__suspect"), flagged_df.filter(
            "NOT __suspect"
        ).drop("__suspect")


def _word_and_bits(
    keys: Sequence[ColumnOrName], num_words: int
) -> tuple[Column, Column]:
    key_hash = fingerprint(keys)
    one = F.lit(1).cast("bigint")
    offsets = (
        F.shiftright(key_hash, _BITS_PER_PLACE * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda acc, x: acc.bitwiseOR(x),
        (F.call_function("shiftleft", one, offset) for offset in offsets),
    )
    return (
        F.shiftrightunsigned(key_hash, _BITS_PER_PLACE * _BITS_PER_KEY) % num_words,
        bitmask,
    )
