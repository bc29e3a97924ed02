"""Per-language text likelihoods from naive Bayes over hashed letter unigrams and trigrams.

The model is a table of counts, so it scales to any number of languages. Languages are scored in blocks, and
neither the driver nor a task holds more than one block in memory.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsieve.functions.hashing import uniform_hash
from formsieve.llm.batches import slices, limit_arrow_batch_size
from formsieve.sources.scratch import stash

UNDETERMINED = "und"

_FEATURE_BITS = 16
_NUM_FEATURES = 2 * 2**_FEATURE_BITS
_SMOOTHING = 0.1
_WINDOW_CHARS = 2**15
_NUM_CODE_POINTS = 0x110000

# Each letter is counted in one unigram and three trigrams, so raw likelihoods overstate the evidence by this factor.
_OVERCOUNT_FACTOR = 4

# Odd constants for multiplicative hashing.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)

# Relative frequency above which a letter counts as part of a language's alphabet.
_MIN_LETTER_FREQUENCY = 1e-5


@dataclass(frozen=True)
class LanguageBlock:
    """Feature log-probabilities for a block of languages (one row each), plus the alphabet of the whole model."""

    languages: list[str]
    log_probabilities: np.ndarray
    is_letter: np.ndarray
    in_alphabet: np.ndarray

    def score(self, text: str) -> dict[str, float]:
        """Return the log-likelihood of the full text for each language.

        The result is empty if the text has no letters, or if at least half of them are outside the model's alphabet.
        """
        log_likelihoods = np.zeros(len(self.languages))
        num_letters = 0
        num_known = 0
        for unigrams, trigrams in _extract_features(text, self.is_letter):
            weights = self.log_probabilities.take(
                np.concatenate([unigrams, trigrams]), axis=1
            )
            log_likelihoods += weights.sum(axis=1, dtype=float)
            num_letters += len(unigrams)
            num_known += np.count_nonzero(self.in_alphabet.take(unigrams))
        return (
            dict(zip(self.languages, (log_likelihoods / _OVERCOUNT_FACTOR).tolist()))
            if 2 * num_known > num_letters
            else {}
        )


@dataclass(frozen=True)
class LanguageModel:
    """Occurrence counts (``seen``) per ``language`` and ``feature``, plus a table of the ``size`` known languages."""

    counts: DataFrame
    languages: DataFrame
    size: int
    mean_total: float
    in_alphabet: np.ndarray
    block_languages: int

    def blocks(self) -> Iterator[LanguageBlock]:
        """Yield all languages in alphabetical order, in blocks of up to ``block_languages``."""
        last_language = ""
        for _ in range(0, self.size, self.block_languages):
            rows = (
                self.languages.filter(F.col("language") > last_language)
                .orderBy("language")
                .take(self.block_languages)
            )
            languages = [row.language for row in rows]
            last_language = rows[-1].language
            block_counts = self.counts.filter(
                F.col("language").between(languages[0], last_language)
            )
            sparse_counts = block_counts.select(
                F.array_position(F.lit(languages), F.col("language")) - 1,
                "feature",
                "seen",
            ).toArrow()
            counts = np.zeros((len(languages), _NUM_FEATURES))
            counts[sparse_counts[0].to_numpy(), sparse_counts[1].to_numpy()] = (
                sparse_counts[2].to_numpy()
            )
            # Scale counts to a common total, or unseen features would favour the language with the least training data.
            counts = (
                counts
                * (self.mean_total / np.maximum(counts.sum(axis=1, keepdims=True), 1))
                + _SMOOTHING
            )
            log_probabilities = np.log(
                counts / counts.sum(axis=1, keepdims=True), dtype=np.float32
            )
            yield LanguageBlock(
                languages, log_probabilities, _build_letter_mask(), self.in_alphabet
            )


def language_code(tag: Column | str) -> Column:
    """Extract the lower-cased primary subtag of a language tag (``pt`` from ``pt-BR``), or null if the tag is blank."""
    return F.nullif(F.lower(F.regexp_extract(tag, r"^\s*([^\s,;_-]*)", 1)), F.lit(""))


def train_language_model(
    labelled_docs: DataFrame,
    rows_per_language: int = 3000,
    languages_per_block: int = 64,
) -> LanguageModel:
    """Fit a model on a sample of about ``rows_per_language`` rows of ``text`` for each value of ``lang``.

    Rows without a label or without letters are ignored. If none remain, a single language, ``und``, is fitted on
    all texts. Inference takes one pass over the input for every ``languages_per_block`` languages.
    """
    examples = labelled_docs.select(language_code("lang").alias("language"), "text")
    counts = _count_features(examples.filter("language IS NOT NULL"), rows_per_language)
    if counts.isEmpty():
        counts = _count_features(
            examples.withColumn("language", F.lit(UNDETERMINED)), rows_per_language
        )
        counts = counts.union(
            labelled_docs.sparkSession.sql(f"SELECT '{UNDETERMINED}', 0L, 0L")
        )

    is_unigram = F.col("feature") < 2**_FEATURE_BITS
    totals = F.sum("seen").alias("total"), F.sum(
        F.when(is_unigram, F.col("seen"))
    ).alias("letters")
    language_stats = stash(counts.groupBy("language").agg(*totals))
    alphabet_letters = (
        counts.filter(is_unigram)
        .join(language_stats, "language")
        .filter(F.col("seen") > _MIN_LETTER_FREQUENCY * F.col("letters"))
    )
    in_alphabet = np.zeros(2**_FEATURE_BITS, bool)
    in_alphabet[
        alphabet_letters.select("feature").distinct().toArrow()[0].to_numpy()
    ] = True
    num_languages, mean_total = language_stats.agg(F.count("*"), F.avg("total")).first()
    return LanguageModel(
        counts,
        language_stats.select("language"),
        num_languages,
        mean_total,
        in_alphabet,
        languages_per_block,
    )


def _count_features(df: DataFrame, rows_per_language: int) -> DataFrame:
    """Count feature occurrences in a sample of each language. Each task processes one language at a time."""
    is_letter = _build_letter_mask()

    def count_partition_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        examples = (
            row for chunk in slices(batches, "text") for row in chunk.to_pylist()
        )
        for language, language_rows in groupby(examples, lambda row: row["language"]):
            counts = np.zeros(_NUM_FEATURES, np.int64)
            for row in language_rows:
                for features in _extract_features(row["text"], is_letter):
                    np.add.at(counts, np.concatenate(features), 1)
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(feature_ids)),
                    "feature": feature_ids,
                    "seen": counts[feature_ids],
                }
            )

    with_row_counts = df.dropna().join(
        stash(df.groupBy("language").count()), "language"
    )
    sample = (
        with_row_counts.filter(
            uniform_hash(["text"]) < rows_per_language / F.col("count")
        )
        .drop("count")
        .distinct()
    )
    partial_counts = sample.sortWithinPartitions("language").mapInArrow(
        count_partition_features, "language string, feature long, seen long"
    )
    with limit_arrow_batch_size(df.sparkSession):
        return stash(
            partial_counts.groupBy("language", "feature").agg(
                F.sum("seen").alias("seen")
            )
        )


def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(_NUM_CODE_POINTS, dtype="<u4").view("<U1"))


def _extract_features(
    text: str, is_letter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature ids of each letter and of the trigram centred on it, one text window at a time."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded) - 2, _WINDOW_CHARS):
        code_points = np.frombuffer(
            padded[start : start + _WINDOW_CHARS + 2].encode("utf-32-le"), "<u4"
        )
        letter_mask = is_letter.take(code_points)
        code_points = code_points * letter_mask
        positions = np.flatnonzero(letter_mask[1:-1])
        hashes = (
            code_points[:-2] * _HASH_MULTIPLIERS[0]
            + code_points[1:-1] * _HASH_MULTIPLIERS[1]
            + code_points[2:] * _HASH_MULTIPLIERS[2]
        )
        trigrams = (hashes.take(positions) >> (32 - _FEATURE_BITS)) + 2**_FEATURE_BITS
        yield code_points[1:-1].take(positions) & (2**_FEATURE_BITS - 1), trigrams
