"""Detect credentials in text using known formats and password strength estimation.

Three formats are always reported: a long value assigned to a credential keyword, an access key id and a long
hexadecimal string. Any other value found in a credential context is scored by
:mod:`formsieve.llm.guess_cost`, which distinguishes ``pwd: k7#Vq2x!`` from ``pwd: changeme`` and from prose.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsieve.functions.hashing import fingerprint
from formsieve.llm.batches import derive_columns, to_batch_function
from formsieve.llm.columns import null_to_empty
from formsieve.llm.dictionary import rank_words, with_candidate_words
from formsieve.llm.guess_cost import GuessEstimator
from formsieve.sources.scratch import stash

# Maps each kind to (regex, minimum value length). The last capture group is the secret value.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
HIGH_ENTROPY_KIND = "password"

_COMPILED_SECRET_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in SECRET_PATTERNS.items()
}

_SECRET_KEYWORD_PATTERN = r"pass(?:word|wd|wort|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private|secret)[ _-]?key"
_CREDENTIAL_CONTEXT_PATTERN = re.compile(
    rf"""(?: (?:{_SECRET_KEYWORD_PATTERN}|(?<![a-z])(?:pass|pin))["']?[ \t]*+(?::=|=>|[:=])
           | \b(?:{_SECRET_KEYWORD_PATTERN})[ \t]++(?:is|was):?[ \t]
           | --(?:{_SECRET_KEYWORD_PATTERN})[ \t]
           | authorization:[ \t]*+(?:bearer|basic)[ \t] )
         [ \t]*+ (?: "([^"\n]++)" | '([^'\n]++)' | ([^\s"']*[^\s"'.,;)]) )
       | ://[^\s/:@]*+:([^\s/@]++)@""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)

# Values that only reference a secret: variables, template placeholders, function calls and subscripts.
_PLACEHOLDER_PATTERN = re.compile(
    r"\$[{(].*|\$[A-Z_]+|\{.*|<.*>|%\w+%|%\(.*|[A-Za-z_.]+[(\[][\w.]*\]?"
)

# Texts that fail this prefilter cannot contain a span, so they are never converted to Python strings.
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _ in SECRET_PATTERNS.values()),
        rf"(?i:{_SECRET_KEYWORD_PATTERN}|pass|pin\W|authorization:)|://\S*@",
    ]
)

_WORD_PATTERN = re.compile(r"[^\W\d_]+")

_MATCHES_SCHEMA = """formed array<struct<kind: string, start: long, end: long, guesses_log10: double, patterns: array<string>>>,
    placed array<struct<start: long, end: long, value: string>>"""


def build_corpus_dictionary(docs: DataFrame) -> DataFrame:
    """Return every ``word`` in the corpus with its ``rank``. See :func:`formsieve.llm.dictionary.rank_words`.

    To keep leaked secrets out of the dictionary, texts are deduplicated, and a word that appears in a
    credential context is not counted anywhere in that text.
    """
    return rank_words(
        derive_columns(
            _distinct_texts(docs), ["text"], _strip_credentials, "text string"
        )
    )


def scan_secrets(
    docs: DataFrame,
    dictionary: DataFrame | None = None,
    keep_cols: Sequence[Column | str] = ("doc_id",),
    min_guesses_log10: float = 7.0,
) -> DataFrame:
    """Scan each row's full ``text`` for secrets and return ``keep_cols`` with the detected ``spans``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by start, then kind.
    A value not covered by :data:`SECRET_PATTERNS` gets the kind ``password`` if it scores at least
    ``min_guesses_log10``, assuming the attacker knows the entire ``dictionary`` (columns ``word`` and ``rank``).
    These spans also include the value's ``guesses_log10`` and the ``patterns`` in its minimum-cost segmentation.

    Only the candidate values are shuffled, and each distinct value is scored once. A null or empty text has no
    spans, and there is no length limit on texts or values. The output has one row per input row, including
    duplicates, and is empty for empty input. Other columns are ignored regardless of their names.
    """

    def scan_batch(texts: pa.Array) -> Iterator[tuple]:
        flagged = zip(
            texts, pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        )
        return zip(
            *(
                _find_secret_candidates(text.as_py()) if has_match else ([], [])
                for text, has_match in flagged
            )
        )

    texts = docs.select(F.struct(*keep_cols).alias("kept"), null_to_empty("text"))
    matches = stash(
        derive_columns(texts, ["text"], scan_batch, _MATCHES_SCHEMA).withColumn(
            "item", F.monotonically_increasing_id()
        )
    )
    candidates = matches.selectExpr("item", "inline(placed)")
    high_entropy = stash(
        _estimate_guesses(candidates.select("value").distinct(), dictionary).filter(
            F.col("cost") >= min_guesses_log10
        )
    )
    span = F.struct(F.lit(HIGH_ENTROPY_KIND), "start", "end", "cost", "patterns")
    spans = (
        F.collect_list(span).cast(matches.schema["formed"].dataType).alias("passwords")
    )
    joined = matches.join(
        candidates.join(high_entropy, "value").groupBy("item").agg(spans),
        "item",
        "left",
    )
    return joined.select(
        "kept.*",
        _sort_spans(F.expr("concat(formed, coalesce(passwords, array()))")).alias(
            "spans"
        ),
    )


def _find_secret_candidates(text: str) -> tuple[list[tuple], list[tuple]]:
    """Return the spans that match a known format, and the spans and values of other credential candidates."""
    known_spans, covered = [], bytearray(len(text))
    for kind, match in _match_known_formats(text):
        known_spans.append((kind, *match.span(), None, None))
        covered[match.start() : match.end()] = b"\1" * (match.end() - match.start())
    candidates = []
    for match in _CREDENTIAL_CONTEXT_PATTERN.finditer(text):
        (start, end), value = match.span(match.lastindex), match[match.lastindex]
        if 0 in covered[start:end] and not _PLACEHOLDER_PATTERN.fullmatch(value):
            candidates.append((start, end, value))
    return known_spans, candidates


def _estimate_guesses(values: DataFrame, dictionary: DataFrame | None) -> DataFrame:
    def score_value(value: str, words: list[dict] | None) -> tuple:
        cost, segments = GuessEstimator(
            {entry["word"]: entry["rank"] for entry in words or ()}
        ).cheapest(value)
        return value, cost, list(dict.fromkeys(segment.pattern for segment in segments))

    if dictionary is None:
        dictionary = values.sparkSession.sql("SELECT '' AS word, 0L AS rank LIMIT 0")
    schema = "value string, cost double, patterns array<string>"
    return derive_columns(
        with_candidate_words(stash(values), dictionary),
        ["value", "words"],
        to_batch_function(score_value),
        schema,
    )


def _sort_spans(spans: Column) -> Column:
    kinds = [*SECRET_PATTERNS, HIGH_ENTROPY_KIND]

    def sort_key(span: Column) -> Column:
        return span["start"] * len(kinds) + F.array_position(F.lit(kinds), span["kind"])

    return F.array_sort(
        spans,
        lambda left, right: F.signum(sort_key(left) - sort_key(right)).cast("int"),
    )


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate ``text``, comparing full texts only when their hash occurs more than once."""
    texts = docs.select("text", fingerprint(["text"]).alias("hash")).filter(
        "text IS NOT NULL"
    )
    dup_hashes = stash(texts.groupBy("hash").count().filter("count > 1").select("hash"))
    return (
        texts.join(dup_hashes, "hash", "anti")
        .union(texts.join(dup_hashes, "hash", "semi").distinct())
        .select("text")
    )


def _strip_credentials(texts: pa.Array) -> list[pa.Array]:
    """Remove from each text all occurrences of the words in its candidate secrets."""

    def redact(text: str) -> str:
        matches = [
            *_CREDENTIAL_CONTEXT_PATTERN.finditer(text),
            *(match for _, match in _match_known_formats(text)),
        ]
        secret_words = {
            word.lower()
            for match in matches
            for word in _WORD_PATTERN.findall(match[match.lastindex])
        }
        return (
            _WORD_PATTERN.sub(
                lambda m: "" if m[0].lower() in secret_words else m[0], text
            )
            if secret_words
            else text
        )

    mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    redacted = pa.array(map(redact, texts.filter(mask).to_pylist()), texts.type)
    return [pc.replace_with_mask(texts, mask, redacted)]


def _match_known_formats(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in _COMPILED_SECRET_PATTERNS.items():
        yield from (
            (kind, match)
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        )
