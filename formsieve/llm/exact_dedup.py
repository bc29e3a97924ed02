"""Exact duplicate detection using counting quotient filters and byte-for-byte verification.

Each partition builds one filter per fingerprint range, so a text with millions of copies is pre-aggregated
to a single entry before the shuffle. The filters for a range are merged in one task. A fingerprint with a
count of one guarantees that its text is unique, so only texts with duplicate fingerprints are compared.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsieve.llm.columns import document_key, null_to_empty
from formsieve.llm.quotient_filter import (
    FILTER_SCHEMA,
    QuotientFilter,
    build,
    entries,
    merge,
)
from formsieve.llm.selection import bitmap_filtered_join
from formsieve.sources.scratch import stash

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]++|(?<!\x20))"

# Approximate number of filter entries that a task builds or merges at a time.
_ENTRIES_PER_BATCH = 2**20


def exact_duplicates(docs_df: DataFrame, fingerprint_bits: int = 56) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. The
    smallest id in each group is kept. Lowering ``fingerprint_bits`` shrinks the filters and sends more unique
    texts to verification, but does not change the result.

    Null text is treated as empty. A row with a null id is kept only if all ids in its group are null. Identical
    rows each count towards ``group_size`` and get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 1 <= fingerprint_bits <= 60:
        raise ValueError("fingerprint_bits must be from 1 to 60")
    normalized_text = F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
    texts_df = docs_df.select(document_key("text"), null_to_empty("text"))
    fingerprint = F.expr(
        f"shiftright(bigint(conv(left(text_sha256, 15), 16, 10)), {60 - fingerprint_bits})"
    )
    digests_df = texts_df.select(
        "doc", F.sha2(normalized_text, 256).alias("text_sha256")
    )
    digests_df = stash(digests_df.withColumn("fingerprint", fingerprint))
    duplicate_fingerprints_df = stash(
        find_duplicate_fingerprints(digests_df.select("fingerprint"), fingerprint_bits)
    )

    unique_df = digests_df.join(duplicate_fingerprints_df, "fingerprint", "anti")
    unique_df = unique_df.selectExpr(
        "doc.doc_id", "doc.doc_id AS keep_id", "1L AS group_size", "text_sha256"
    )
    candidates_df = stash(
        digests_df.join(duplicate_fingerprints_df, "fingerprint", "semi")
        .select("doc", "text_sha256")
        .distinct()
    )
    candidates_df = stash(
        bitmap_filtered_join(texts_df, candidates_df, "doc").select(
            "doc.doc_id", "text_sha256", normalized_text.alias("normal")
        )
    )
    groups = candidates_df.groupBy("text_sha256", "normal")
    groups = stash(
        groups.agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    verified_df = candidates_df.join(groups, ["text_sha256", "normal"]).select(
        unique_df.columns
    )
    return unique_df.union(verified_df).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def find_duplicate_fingerprints(fingerprints_df: DataFrame, bits: int) -> DataFrame:
    """Return the ``fingerprint`` values that occur more than once. ``bits`` is the fingerprint width."""
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_ranges = max(num_partitions, fingerprints_df.count() // _ENTRIES_PER_BATCH)
    low_bits = max(0, bits - num_ranges.bit_length())
    filters_df = fingerprints_df.mapInArrow(
        partial(_build_filters, low_bits=low_bits), f"prefix long, {FILTER_SCHEMA}"
    )
    return (
        filters_df.repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(_merge_filters, "fingerprint long")
    )


def _build_filters(
    batches: Iterable[pa.RecordBatch], low_bits: int
) -> Iterator[pa.RecordBatch]:
    """Group fingerprints by their high-bit ``prefix`` and build a filter over each group's low bits."""
    for arrays in _batch_by_size(
        (batch["fingerprint"].to_numpy() for batch in batches), len
    ):
        values = np.sort(np.concatenate(arrays))
        prefixes, starts = np.unique(values >> low_bits, return_index=True)
        runs = np.split((values & (2**low_bits - 1)).astype(np.uint64), starts[1:])
        rows = [
            {"prefix": prefix, **build(run, low_bits)._asdict()}
            for prefix, run in zip(prefixes.tolist(), runs)
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _merge_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for prefix, group in groupby(rows, lambda row: row.pop("prefix")):
        merged = []
        for filters in _batch_by_size(
            (QuotientFilter(**row) for row in group), lambda qf: qf.slots
        ):
            merged = [merge(merged + filters)]
        values, counts = entries(merged[0])
        yield pa.record_batch(
            {
                "fingerprint": values[counts > 1].astype(np.int64)
                | prefix << merged[0].bits
            }
        )


def _batch_by_size(items: Iterable, size_fn) -> Iterator[list]:
    """Yield batches of ``items`` with a total size of approximately ``_ENTRIES_PER_BATCH``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        if (batch_size := batch_size + size_fn(item)) >= _ENTRIES_PER_BATCH:
            yield batch
            batch, batch_size = [], 0
    if batch_size:
        yield batch
