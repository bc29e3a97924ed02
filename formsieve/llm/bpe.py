"""Encode and decode a corpus with a BPE vocabulary that uses an end-of-word suffix.

The output matches the ``tokenizers`` library. No shuffle is needed: each task processes its texts one slice
at a time, encodes the distinct uncached words using a trie, and maps the token ids back to the texts.
"""

import json
import re
from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from formsieve.llm.batches import derive_columns, list_array
from formsieve.llm.bpe_trie import TrieEncoder
from formsieve.llm.columns import null_to_empty

# Encoding a slice uses about 20 times its size in memory. The per-task cache is stored compactly in Arrow arrays.
_SLICE_BYTES = 2**20
_CHUNK_CACHE_SIZE = 2**18
_DECODE_BATCH_ROWS = 1024

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Latin text is already NFC-normalized, and its letters and case mappings are the same in all Unicode versions.
_NON_LATIN_PATTERN = "[^\x00-\u024f]"


class Vocabulary:
    """A lowercasing, byte-level BPE ``tokenizer.json`` with an end-of-word suffix, loaded once and sent to tasks."""

    def __init__(self, path: str):
        source = Path(path).read_text(encoding="utf-8")
        config = json.loads(source)
        pattern = _get_pretokenizer_pattern(config)
        model = config["model"]
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.encoder = TrieEncoder(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            [ids[symbol] for symbol in _bytes_to_unicode()],
            [ids[symbol + suffix] for symbol in _bytes_to_unicode()],
        )
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (ids | self.special_ids).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        special = (
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        self._special = re.compile(f"({special})")
        self._unusual = re.compile(f"{_NON_LATIN_PATTERN}|{special}")
        self._latin_word = regex.compile(pattern)
        self._normalizer = Tokenizer.from_str(source).normalizer
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._chunks = pa.array([], pa.string())
        self._chunk_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Words never span whitespace, so each distinct chunk is encoded only once."""
        chunks = pc.ascii_split_whitespace(texts)
        dict_array = chunks.flatten().dictionary_encode()
        distinct = dict_array.dictionary.cast(pa.string())
        indices = pc.index_in(distinct, self._chunks).fill_null(-1).to_numpy().copy()
        uncached = distinct.filter(indices < 0)
        indices[indices < 0] = len(self._chunks) + np.arange(len(uncached))
        ids = pa.concat_arrays(
            [self._chunk_ids, self._encode_chunks(uncached.to_pylist())]
        )
        if len(ids) <= _CHUNK_CACHE_SIZE:
            self._chunks, self._chunk_ids = (
                pa.concat_arrays([self._chunks, uncached]),
                ids,
            )
        return _concat_list_groups(
            ids.take(indices[dict_array.indices.to_numpy()]),
            chunks.value_lengths().to_numpy(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Join each list's tokens with spaces, skipping unknown and null ids. A null list gives an empty string."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        token_lists = list_array(
            tokens.drop_null(), tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        return pc.binary_join(
            _concat_list_groups(
                token_lists, ids.value_lengths().fill_null(0).to_numpy()
            ),
            " ",
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        word_to_index: dict[bytes | int, int] = {}
        word_indices, word_counts = array("i"), array("i")
        for chunk in chunks:
            words = self._words(chunk)
            word_counts.append(len(words))
            for word in words:
                word_indices.append(word_to_index.setdefault(word, len(word_to_index)))
        return _concat_list_groups(
            self._encode_words(word_to_index).take(np.asarray(word_indices)),
            word_counts,
        )

    def _words(self, chunk: str) -> list[bytes | int]:
        """Pre-tokenize a chunk that has no ASCII whitespace into normalized words and special token ids."""
        if not self._unusual.search(chunk):
            chunk = chunk.lower()
            return (
                [chunk.encode()]
                if chunk.isalpha()
                else [word.encode() for word in self._latin_word.findall(chunk)]
            )
        words = []
        for segment in self._special.split(chunk):
            if segment in self.special_ids:
                words.append(self.special_ids[segment])
            else:
                normalized = self._normalizer.normalize_str(segment)
                words += [
                    word.encode()
                    for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def _encode_words(self, word_to_index: dict[bytes | int, int]) -> pa.ListArray:
        """Return the token ids of each word, ordered by word index."""
        special_ids = [
            word for word in self.special_ids.values() if word in word_to_index
        ]
        ids = array("i", special_ids)
        lengths = array("i", [1] * len(special_ids))
        order = array("i", [word_to_index.pop(word) for word in special_ids])
        for word, tokens in self.encoder.encode(word_to_index):
            ids.extend(tokens)
            lengths.append(len(tokens))
            order.append(word_to_index[word])
        return list_array(np.asarray(ids), lengths).take(np.argsort(order))


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[Column | str] = ("doc_id",),
    decode: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns and the ``token_ids`` of each full ``text``, without adding special tokens.

    If ``decode`` is set, the same task also decodes the ids into a ``decoded`` column. Null or blank text produces no
    tokens, and literal special tokens map to their ids. Each input row produces one output row, including duplicates.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)] if decode else [ids]

    texts = docs.select(F.struct(*keep).alias("kept"), null_to_empty("text"))
    output_ddl = (
        "token_ids array<int>, decoded string" if decode else "token_ids array<int>"
    )
    encoded = derive_columns(texts, ["text"], encode_batch, output_ddl, _SLICE_BYTES)
    return encoded.select("kept.*", *encoded.columns[1:])


def decode_tokens(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the ``decoded`` text of stored ``token_ids``. See :meth:`Vocabulary.decode`."""
    ids = encoded.select(F.struct(*keep).alias("kept"), "token_ids")

    def decode_batches(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODE_BATCH_ROWS):
                rows = batch.slice(start, _DECODE_BATCH_ROWS)
                yield pa.record_batch(
                    {
                        "kept": rows["kept"],
                        "decoded": vocabulary.decode(rows["token_ids"]),
                    }
                )

    return ids.mapInArrow(
        decode_batches, ids.schema[:1].add("decoded", "string")
    ).select("kept.*", "decoded")


def _get_pretokenizer_pattern(config: dict) -> str:
    """Validate that the tokenizer config is supported and return its word-splitting regex."""
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        not model.get("end_of_word_suffix")
        or any(model.get(option) for option in unsupported_options)
        or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or [step["type"] for step in steps] != ["Split", "ByteLevel"]
        or (steps[0]["behavior"], steps[0]["invert"]) != ("Removed", True)
        or any(steps[1][option] for option in ("add_prefix_space", "use_regex"))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only lower-casing, byte-level BPE tokenizers with an end-of-word suffix are supported"
        )
    return steps[0]["pattern"]["Regex"]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    unused = iter(range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else chr(next(unused))
        for byte in range(256)
    ]


def _concat_list_groups(lists: pa.ListArray, counts: Sequence[int]) -> pa.ListArray:
    """Concatenate the first ``counts[0]`` lists, then the next ``counts[1]``, and so on."""
    group_offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
