"""Tokenize a text chunk to count its tokens and find where it can be spliced to adjacent chunks.

A tokenizer splits text into words from left to right and encodes each word independently. Splitting the text
into chunks only affects a few words on either side of the split. A word boundary further than that from both
ends of a chunk is *stable*.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# A truncated special token splits into three words, the last of which may merge with a fourth. A truncated
# contraction, run of spaces or accented letter affects fewer words.
UNSTABLE_WORDS = 4

_RUN_CACHE_SIZE = 2**19
_ENCODE_BATCH_SIZE = 1024

# A plain word has only Latin-1 letters, which never compose with each other, and an optional final punctuation mark.
_PUNCTUATION = ".,:;!?"
_PLAIN_RUN_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]?$"

# The character that represents a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "Ġ"


class WordBoundary(NamedTuple):
    """The start of a word, with its ``offset`` in the full text and its token ``ids``.

    ``beyond`` counts the tokens discarded if the chunk is spliced here: those before the word for a head boundary,
    or those from the word onward for a tail boundary.
    """

    offset: int
    ids: list[int]
    beyond: int


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizer.json``, loaded once and sent to tasks.

    Set ``drops_white_space`` if ASCII whitespace only separates words and never produces a token. Each worker
    then caches the token count of every non-whitespace run instead of encoding it again.

    Also set ``lowers_words`` for a byte-level tokenizer that treats a run of letters as one word and only lowercases
    it. Plain words then go directly to the model, skipping normalization and pre-tokenization, which dominate the cost.
    """

    source: str
    drops_white_space: bool = False
    lowers_words: bool = False

    @classmethod
    def read(
        cls, path: str, drops_white_space: bool = False, lowers_words: bool = False
    ) -> "TokenizerFile":
        return cls(
            Path(path).read_text(encoding="utf-8"), drops_white_space, lowers_words
        )

    def encoder(self) -> "ChunkEncoder":
        return ChunkEncoder(self)


class ChunkEncoder:
    """A tokenizer without truncation, padding or added special tokens, loaded lazily by the task that uses it."""

    def __init__(self, file: TokenizerFile):
        self._file = file
        self._runs = pa.array([], pa.string())
        self._run_tokens = np.zeros(0, np.int64)

    def __reduce__(self) -> tuple:
        """Unpickle to one encoder per worker process, so that its tasks share the token count cache."""
        return _get_cached_encoder, (self._file,)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._file.source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def count(self, chunks: pa.Array) -> np.ndarray:
        """Return the token count of each chunk."""
        if not self._file.drops_white_space:
            return self._lengths(chunks)
        runs = pc.ascii_split_whitespace(chunks)
        dict_array = runs.flatten().dictionary_encode()
        token_counts = self._run_lengths(dict_array.dictionary.cast(pa.string()))[
            dict_array.indices.to_numpy()
        ]
        cumulative_counts = np.concatenate([[0], np.cumsum(token_counts)])
        return np.diff(
            cumulative_counts[np.cumsum(runs.value_lengths().to_numpy())], prepend=0
        )

    def head_boundaries(
        self, chunk: str, start: int, head_end: int
    ) -> list[WordBoundary]:
        """Return the stable boundaries before ``head_end`` in a chunk that begins at offset ``start``."""
        if head_end == start:
            return []
        space_index = (
            chunk.find(" ", head_end - start) if self._file.drops_white_space else -1
        )
        words, _ = self._words(chunk if space_index < 0 else chunk[:space_index], start)
        return [word for word in words[UNSTABLE_WORDS:] if word.offset < head_end]

    def tail_boundaries(
        self, chunk: str, start: int, tail_start: int
    ) -> list[WordBoundary]:
        """Return the stable boundaries at or after ``tail_start`` in a chunk that begins at offset ``start``."""
        if tail_start == start + len(chunk):
            return []
        skipped_chars = (
            chunk.rfind(" ", 0, tail_start - start) + 1
            if self._file.drops_white_space
            else 0
        )
        words, token_count = self._words(chunk[skipped_chars:], start + skipped_chars)
        stable_words = (
            word for word in words[:-UNSTABLE_WORDS] if word.offset >= tail_start
        )
        return [
            word._replace(beyond=token_count - word.beyond) for word in stable_words
        ]

    def _words(self, text: str, start: int) -> tuple[list[WordBoundary], int]:
        """Return the word boundaries, each with its count of preceding tokens, and the total token count.

        Normalization may expand one character into two words. They count as one, since no offset separates them.
        """
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        ids = encoding.ids
        word_ids = encoding.word_ids
        offsets = encoding.offsets
        word_starts = [
            i
            for i in range(len(ids))
            if i == 0
            or word_ids[i] != word_ids[i - 1]
            and offsets[i][0] >= offsets[i - 1][1]
        ]
        spans = pairwise([*word_starts, len(ids)])
        return [
            WordBoundary(start + offsets[first][0], ids[first:stop], first)
            for first, stop in spans
        ], len(ids)

    def _run_lengths(self, runs: pa.Array) -> np.ndarray:
        """Count tokens per run. Plain words are looked up in lowercase; trailing punctuation adds one token."""
        words = pc.if_else(
            self._is_plain(runs),
            pc.utf8_lower(pc.ascii_rtrim(runs, _PUNCTUATION)),
            runs,
        )
        n_punct = pc.subtract(pc.binary_length(runs), pc.binary_length(words))
        dict_array = words.dictionary_encode()
        return (
            self._remembered_lengths(dict_array.dictionary)[
                dict_array.indices.to_numpy()
            ]
            + n_punct.to_numpy()
        )

    def _is_plain(self, runs: pa.Array) -> np.ndarray:
        if not self._file.lowers_words:
            return np.zeros(len(runs), bool)
        return pc.match_substring_regex(runs, _PLAIN_RUN_PATTERN).to_numpy(
            zero_copy_only=False
        )

    def _remembered_lengths(self, runs: pa.Array) -> np.ndarray:
        indices = pc.index_in(runs, self._runs).fill_null(-1).to_numpy().copy()
        misses = runs.filter(indices < 0)
        indices[indices < 0] = len(self._runs) + np.arange(len(misses))
        plain = self._is_plain(misses)
        lengths = np.empty(len(misses), np.int64)
        lengths[plain], lengths[~plain] = self._word_lengths(
            misses.filter(plain)
        ), self._lengths(misses.filter(~plain))
        token_counts = np.concatenate([self._run_tokens, lengths])
        if len(token_counts) <= _RUN_CACHE_SIZE:
            self._runs, self._run_tokens = (
                pa.concat_arrays([self._runs, misses]),
                token_counts,
            )
        return token_counts[indices]

    def _word_lengths(self, words: pa.Array) -> np.ndarray:
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        byte_words = chain.from_iterable(
            pre_tokenize(" ".join(batch))[0][0].split(_BYTE_LEVEL_SPACE)
            for batch in _iter_text_batches(words)
        )
        return np.fromiter(
            map(len, map(self._tokenizer.model.tokenize, byte_words)),
            np.int64,
            len(words),
        )

    def _lengths(self, texts: pa.Array) -> np.ndarray:
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in _iter_text_batches(texts)
        )
        return np.fromiter(
            map(len, chain.from_iterable(encodings)), np.int64, len(texts)
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(file: TokenizerFile) -> ChunkEncoder:
    return file.encoder()


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    return (
        texts.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
    )
