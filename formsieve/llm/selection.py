"""Fetch the texts of selected documents without shuffling the entire corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of rows in the broadcast bitmap, with one 64-bit word per row.
_BITMAP_WORDS = 2**20


def bitmap_filtered_join(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Inner join the wide ``df`` with ``wanted``, a narrow, materialized table of any size.

    A broadcast bitmap of join key hashes prefilters ``df`` before the shuffle. It drops most unmatched rows for up
    to tens of millions of keys and becomes less selective beyond that. The join result is always exact.
    """
    word = F.pmod(F.shiftright(F.xxhash64(key), 6), _BITMAP_WORDS)
    bit = F.expr(f"1L << int(xxhash64({key}) & 63)")
    bitmap = wanted.groupBy(word.alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    is_set = (word == F.col("__word")) & (F.col("__bits").bitwiseAND(bit) != 0)
    return df.join(F.broadcast(bitmap), is_set, "semi").join(wanted.hint("merge"), key)
