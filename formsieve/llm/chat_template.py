r"""A chat template that round-trips arbitrary text losslessly.

A turn is ``<turn>user<text>Hello</turn>`` followed by a newline. Within a role or text, backslashes are doubled
and delimiters are escaped with a backslash after the ``<``, as in ``<\/turn>``, which prevents turn injection.

A conversation is normally one row. One with very many turns is split into several rows (parts), so that it can
be formatted in parallel and no task has to hold all of it in memory.
"""

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsieve.llm.batches import slices
from formsieve.sources.scratch import stash

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>"
PART_TURNS = 512

_TURN_SUFFIX = TURN_END + "\n"
_ESCAPE_PATTERN = rf"\\|<(?={TURN_START[1:]}|{TEXT_START[1:]}|{TURN_END[1:]})"


def escape(text: Column) -> Column:
    """Escape backslashes and template delimiters in ``text``."""
    return F.regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    keys: Sequence[str],
    loss_role: str = "assistant",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Aggregate rows of ``keys``, ``role``, ``text`` and ``position`` (1 to ``n_turns``) into ``formatted`` text.

    Each output row is one zero-based ``part`` of a conversation's ``parts`` and holds up to ``part_turns`` turns.
    Concatenating the parts gives the full conversation. ``loss_spans`` is the loss mask: the ``start`` and
    exclusive ``end`` of each ``loss_role`` text, as code point offsets within that row.
    """
    part = F.expr(f"(position - 1) div {part_turns}")
    parts = F.expr(f"(n_turns - 1) div {part_turns} + 1")
    turns = turns.withColumns({"part": part, "parts": parts})
    keys = [*keys, "part", "parts"]
    text = escape(F.col("text"))
    turn = F.concat(
        F.lit(TURN_START),
        escape(F.col("role")),
        F.lit(TEXT_START),
        text,
        F.lit(_TURN_SUFFIX),
    )
    rendered = turns.select(
        *keys,
        "position",
        "role",
        turn.alias("turn"),
        F.length(text).alias("text_chars"),
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = rendered.withColumn(
        "end", F.sum(F.length("turn")).over(window) - len(_TURN_SUFFIX)
    )
    span = F.when(
        F.col("role") == loss_role,
        F.struct(F.expr("`end` - text_chars AS start"), "end"),
    )
    return with_offsets.groupBy(*keys).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "turn")))["turn"], ""
        ).alias("formatted"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""
    roles = F.regexp_extract_all(formatted, F.lit(f"(?s){TURN_START}(.*?){TEXT_START}"))
    texts = F.regexp_extract_all(formatted, F.lit(f"(?s){TEXT_START}(.*?){TURN_END}"))
    return F.arrays_zip(
        F.transform(roles, unescape).alias("role"),
        F.transform(texts, unescape).alias("text"),
    )


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Return the text selected by the loss mask, unescaped and concatenated without a separator."""
    span_texts = F.transform(
        spans,
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return unescape(F.array_join(span_texts, ""))


def summarise_conversations(conversations: DataFrame, key: Column) -> DataFrame:
    """Compute counts and digests per ``key`` for validating formatted conversations against their source.

    Parts are parsed without a shuffle. Only the digests need them in order, and these are updated one part at a time.
    """
    formatted = F.col("formatted")
    turns = F.transform(
        parse_turns(formatted),
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    parsed = conversations.withColumns(
        {"turns": turns, "trained": extract_masked_text(formatted, F.col("loss_spans"))}
    )
    parsed = parsed.withColumns(
        {"key": F.struct(key), "said": F.array_join("turns", "")}
    ).selectExpr(
        "key",
        "bigint(size(turns)) AS n_turns",
        "IF(parts = 1, sha2(said, 256), NULL) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "IF(parts = 1, sha2(trained, 256), NULL) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
        "IF(parts > 1, struct(part, said, trained), NULL) AS unfinished",
    )
    parsed = stash(parsed)
    complete = parsed.filter("unfinished IS NULL").drop("unfinished")
    parts = parsed.filter("unfinished IS NOT NULL").select(
        *complete.columns, "unfinished.*"
    )
    merged = (
        parts.repartition("key")
        .sortWithinPartitions("key", "part")
        .mapInArrow(_digest_parts, complete.schema)
    )
    return complete.union(merged).select("key.*", *complete.columns[1:])


def _digest_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the counts and digests of each conversation. Its parts must be contiguous and sorted."""
    rows = (
        pair
        for batch in slices(batches, "said")
        for pair in zip(batch["key"], batch.to_pylist())
    )
    for key, parts in groupby(rows, lambda pair: pair[0]):
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for _, part in parts:
            turns_hash.update(part["said"].encode())
            loss_hash.update(part["trained"].encode())
            n_turns += part["n_turns"]
            loss_chars += part["loss_chars"]
            formatted_chars += part["formatted_chars"]
        yield pa.record_batch(
            {
                "key": pa.repeat(key, 1),
                "n_turns": [n_turns],
                "turns_sha256": [turns_hash.hexdigest()],
                "loss_chars": [loss_chars],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": [formatted_chars],
            }
        )
