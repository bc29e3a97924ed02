"""Compute exact token counts for texts of any length by resynchronising overlapping chunks.

A long text is split into overlapping chunks, which are tokenized in parallel with offsets. Adjacent chunks are
spliced at a word boundary that is stable in both and has the same offset and tokens in both encodings.
Correctness follows by induction. The first chunk begins at the start of the text, so it is correct up to its
last stable boundary. A chunk that shares one of those boundaries matches the full-text encoding from that point
on, because tokenization does not depend on earlier text.

If an overlap has no such boundary, e.g. inside a very long word, only the adjacent chunks are re-split with a
wider overlap. No task therefore encodes much more at once than one chunk or a few of the text's longest words.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from formsieve.llm.batches import derive_columns
from formsieve.llm.chunk_encoding import ChunkEncoder, TokenizerFile
from formsieve.llm.columns import null_to_empty
from formsieve.llm.selection import bitmap_filtered_join
from formsieve.operators.reshape import union_by_name
from formsieve.operators.skew import spread
from formsieve.sources.scratch import stash

_WIDENING_FACTOR = 8
_CHUNKS_PER_BATCH = 128

# A text span overlaps the previous span up to ``head_end`` and the next span from ``tail_start``.
_SPAN_FIELDS = ["start", "head_end", "tail_start", "stop"]
_CHUNK_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        **dict.fromkeys(_SPAN_FIELDS, pa.int64()),
        "text": pa.string(),
    }
)
_BOUNDARIES_TYPE = "array<struct<offset: long, ids: array<int>, beyond: long>>"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    keep_cols: Sequence[Column | str] = ("doc_id",),
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``keep_cols`` with the ``n_bytes``, ``n_tokens`` and ``n_chunks`` of each row's full ``text``.

    Counts match the underlying tokenizer library without added special tokens, regardless of chunk and overlap
    size. Single-chunk texts are not shuffled, and duplicates of a longer text are encoded only once.

    A null text is treated as empty and has zero tokens. A special token written literally in a text counts as one
    token, except with :class:`~formsieve.llm.piece_encoding.PieceModelFile`, which treats it as plain text. The
    output has one row per input row, including duplicates and rows without an id, and is empty for empty input.
    Other columns are ignored regardless of their names.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be from 1 to chunk_chars")
    encoder = tokenizer.encoder()
    df = docs.select(F.struct(*keep_cols).alias("kept"), null_to_empty("text"))
    df = df.withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_long = F.col("n_bytes") > chunk_chars + overlap_chars

    short_docs = spread(df.where(~is_long))
    short_counts = derive_columns(
        short_docs, ["text"], lambda texts: [encoder.count(texts)], "n_tokens long"
    )
    long_docs = df.where(is_long).withColumn("digest", F.unhex(F.sha2("text", 256)))
    long_counts = _count_chunked_tokens(
        long_docs.select("digest", "text"), encoder, chunk_chars, overlap_chars
    )
    counts = union_by_name(
        [
            short_counts.withColumn("n_chunks", F.lit(1)),
            long_docs.drop("text").join(long_counts, "digest"),
        ]
    )
    return counts.select("kept.*", "n_bytes", "n_tokens", "n_chunks")


def _count_chunked_tokens(
    texts: DataFrame, encoder: ChunkEncoder, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` and ``n_chunks`` per ``digest``, widening the overlap until all chunks align."""
    full_span = "array(struct(0 AS start, 0 AS head_end, length(text) AS tail_start, length(text) AS stop))"
    pending = texts.withColumn("stretches", F.expr(full_span))
    aligned = []
    counts = []
    while True:
        encoded = _tokenize_chunks(
            _split_into_chunks(pending, max(chunk_chars, overlap), overlap), encoder
        )
        chunks = stash(_align_chunks(union_by_name([encoded, *aligned])))
        totals = F.sum("own_tokens").alias("n_tokens"), F.count("*").alias("n_chunks")
        counts.append(chunks.where("settled").groupBy("digest").agg(*totals))
        unresolved = chunks.where("NOT settled")
        if unresolved.isEmpty():
            return union_by_name(counts)
        aligned = [unresolved.where("stretch IS NULL").select(encoded.columns)]
        pending = bitmap_filtered_join(
            texts, stash(_find_unaligned_spans(unresolved)), "digest"
        )
        overlap *= _WIDENING_FACTOR


def _split_into_chunks(texts: DataFrame, step: int, overlap: int) -> DataFrame:
    """Split each text's ``stretches`` into distinct chunks. Deduplication also redistributes them across tasks."""
    chunks = texts.mapInArrow(
        partial(_iter_chunk_batches, step=step, overlap=overlap),
        from_arrow_schema(_CHUNK_SCHEMA),
    )
    return chunks.dropDuplicates(["digest", "start"])


def _iter_chunk_batches(
    batches: Iterable[pa.RecordBatch], step: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    def iter_chunks(digest: bytes, text: str, spans: list[dict]) -> Iterator[tuple]:
        for start, head_end, tail_start, stop in map(dict.values, spans):
            overlap_spans = [
                (offset, offset + overlap)
                for offset in range(start + step, tail_start - overlap, step)
            ]
            for head, tail in pairwise(
                [(start, head_end), *overlap_spans, (tail_start, stop)]
            ):
                yield digest, *head, *tail, text[head[0] : tail[1]]

    rows = (
        row
        for batch in batches
        for row in zip(batch["digest"], batch["text"], batch["stretches"])
    )
    chunks = (
        chunk
        for row in rows
        for chunk in iter_chunks(*(value.as_py() for value in row))
    )
    while chunk_batch := list(islice(chunks, _CHUNKS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk_batch))), _CHUNK_SCHEMA)


def _tokenize_chunks(chunks: DataFrame, encoder: ChunkEncoder) -> DataFrame:
    """Replace each chunk's text with its ``tokens`` count and the stable boundaries in its ``head`` and ``tail``."""

    def encode_batch(texts: pa.Array, spans: pa.Array) -> list:
        rows = list(zip(texts.to_pylist(), spans.to_pylist()))
        heads = [
            encoder.head_boundaries(text, span["start"], span["head_end"])
            for text, span in rows
        ]
        tails = [
            encoder.tail_boundaries(text, span["start"], span["tail_start"])
            for text, span in rows
        ]
        return [encoder.count(texts), heads, tails]

    schema = f"tokens long, head {_BOUNDARIES_TYPE}, tail {_BOUNDARIES_TYPE}"
    return derive_columns(
        chunks.withColumn("at", F.struct(*_SPAN_FIELDS)),
        ["text", "at"],
        encode_batch,
        schema,
    )


def _align_chunks(chunks: DataFrame) -> DataFrame:
    """Align each chunk with the next.

    Adds ``own_tokens``, the chunk's token count minus the tokens both chunks discard when spliced at their first
    common boundary, and ``settled``, which is true if all of the text's chunks align. Adjacent chunks with no common
    boundary get the same ``stretch`` id. Texts are limited to 2 GB, which bounds the size of a window partition.
    """
    text_window = Window.partitionBy("digest")
    ordered_window = text_window.orderBy("start")
    common_boundary = "get(array_intersect(tail_words, next_words), 0)"
    discarded = "tail[array_position(tail_words, common) - 1].beyond + next[array_position(next_words, common) - 1].beyond"
    words = {
        f"{side}_words": F.expr(f"transform({side}, at -> (at.offset, at.ids))")
        for side in ("tail", "next")
    }
    paired = chunks.withColumn("next", F.lead("head").over(ordered_window)).withColumns(
        words
    )
    own_tokens = F.expr(
        f"CASE WHEN next IS NULL THEN tokens WHEN common IS NOT NULL THEN tokens - ({discarded}) END"
    )
    spliced = paired.withColumn("common", F.expr(common_boundary)).select(
        *chunks.columns, own_tokens.alias("own_tokens")
    )

    is_unaligned = F.isnull("own_tokens")
    flagged = spliced.withColumn(
        "follows_failure", F.lag(is_unaligned, 1, False).over(ordered_window)
    )
    span_start = F.max(F.when(~F.col("follows_failure"), F.col("start"))).over(
        ordered_window
    )
    span_id = F.when(is_unaligned | F.col("follows_failure"), span_start)
    all_aligned = ~F.bool_or(is_unaligned).over(text_window)
    return flagged.withColumns({"stretch": span_id, "settled": all_aligned}).drop(
        "follows_failure"
    )


def _find_unaligned_spans(chunks: DataFrame) -> DataFrame:
    """Return the ``stretches`` to re-split per ``digest``, preserving the outer overlaps that already align."""
    bounds = (
        "min(start) AS start",
        "min(head_end) AS head_end",
        "max(tail_start) AS tail_start",
        "max(stop) AS stop",
    )
    spans = (
        chunks.where("stretch IS NOT NULL")
        .groupBy("digest", "stretch")
        .agg(*map(F.expr, bounds))
    )
    return spans.groupBy("digest").agg(
        F.collect_list(F.struct(*_SPAN_FIELDS)).alias("stretches")
    )
