"""Chunk encoding for SentencePiece models, which do not pre-tokenize text into words.

A token can only span two characters if they are adjacent in some vocabulary piece. Wherever they are not, the text
on either side is encoded independently, so those positions serve as word boundaries.
"""

from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from formsieve.llm.chunk_encoding import WordBoundary, ChunkEncoder, TokenizerFile

# The symbol SentencePiece uses to represent a space.
_METASPACE = "▁"

# Non-leading bytes of a multi-byte UTF-8 character.
_UTF8_CONTINUATION_BYTES = range(0x80, 0xC0)


@dataclass(frozen=True)
class PieceModelFile(TokenizerFile):
    """The contents of a SentencePiece ``.model`` file.

    Offsets are derived from piece lengths, so the model must not normalize text beyond escaping spaces. If it
    rewrites a multi-chunk text, e.g. by collapsing whitespace, the job fails with a :class:`ValueError`.
    """

    source: bytes
    drops_white_space: bool = field(default=False, init=False)
    lowers_words: bool = field(default=False, init=False)

    @classmethod
    def read(cls, path: str) -> "PieceModelFile":
        return cls(Path(path).read_bytes())

    def encoder(self) -> "PieceEncoder":
        return PieceEncoder(self)


class PieceEncoder(ChunkEncoder):
    """SentencePiece encoder that adds no BOS or EOS tokens. The model is loaded lazily by the task that uses it."""

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._file.source)

    @cached_property
    def _joinable(self) -> set[tuple[str, str]]:
        """The character bigrams that occur in at least one vocabulary piece."""
        non_byte_ids = (
            token_id
            for token_id in range(self._model.vocab_size())
            if not self._model.is_byte(token_id)
        )
        return {
            pair
            for token_id in non_byte_ids
            for pair in pairwise(self._model.id_to_piece(token_id))
        }

    def _words(self, text: str, start: int) -> tuple[list[WordBoundary], int]:
        normalized = self._model.normalize(text)
        escaped = text.replace(" ", _METASPACE)
        if normalized not in (escaped, _METASPACE + escaped):
            raise ValueError(
                "chunks cannot be spliced for a SentencePiece model that rewrites its input"
            )
        ids = self._model.encode(text)
        widths = list(map(self._width, ids, self._model.encode_as_pieces(text)))
        offsets = list(accumulate(widths, initial=0))
        word_starts = [
            index
            for index, (offset, width) in enumerate(zip(offsets, widths))
            if index == 0
            or width
            and (normalized[offset - 1], normalized[offset]) not in self._joinable
        ]
        base_offset = start + len(text) - len(normalized)
        spans = pairwise([*word_starts, len(ids)])
        return [
            WordBoundary(base_offset + offsets[first], ids[first:stop], first)
            for first, stop in spans
        ], len(ids)

    def _width(self, token: int, piece: str) -> int:
        """Return the number of characters that start in a token. Byte-fallback pieces look like ``<0x0A>``."""
        return (
            int(int(piece[1:-1], 16) not in _UTF8_CONTINUATION_BYTES)
            if self._model.is_byte(token)
            else len(piece)
        )

    def _lengths(self, texts: pa.Array) -> np.ndarray:
        return np.fromiter(
            (len(self._model.encode(text.as_py())) for text in texts),
            np.int64,
            len(texts),
        )
