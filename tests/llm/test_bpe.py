"""Tests for trie-based BPE encoding and decoding, using the tokenizers library as the reference."""

import os
import random
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from formsieve.llm.bpe import Vocabulary, decode_tokens, encode_texts
from formsieve.llm.bpe_trie import trie_branches
from formsieve.llm.jobs import VOCABULARY_FILE, encode_documents, load_vocabulary
from tests.compare import read_stored_rows, collect_tuples
from tests.llm.corpus import documents, make_sentence, table

FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "'s",
    "'LL",
    "'",
    " ",
    "\n",
    "\x1c",
    "\x85",
    " ",
    "e",
    "́",
]
FRAGMENTS += [
    "ΟΔΟΣ",
    "İ",
    "ǅ",
    "12",
    "½",
    "#",
    "!",
    "</w>",
    "\U0001f600",
    "漢",
    "하",
    "\x00",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    """A function that returns the reference tokenizer's token ids and decoded text for each input text."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )

    def round_trip(texts):
        encodings = (
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        )
        return [
            (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in encodings
        ]

    return round_trip


def encode_and_decode(vocabulary, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    return list(zip(ids.to_pylist(), vocabulary.decode(ids).to_pylist()))


def test_trie_branches_share_common_prefixes():
    assert list(trie_branches([b"tea", b"team", b"a", b"teams", b"ten"])) == [
        (b"a", 0),
        (b"tea", 0),
        (b"team", 2),
        (b"teams", 3),
        (b"ten", 2),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_matches_reference_on_arbitrary_text(vocabulary, library, texts):
    assert encode_and_decode(vocabulary, texts) == library(texts)


def test_matches_reference_on_all_tokens_repeated_letters_and_latin_characters(
    vocabulary, library
):
    rng = random.Random(8)
    tokens = [token.removesuffix("</w>") for token in vocabulary.tokens.to_pylist()]
    texts = [
        " ".join(tokens),
        " ".join("".join(rng.sample(tokens, 3)) for _ in range(10_000)),
    ]
    texts += [
        " ".join(map("".join, product(pair, repeat=length)))
        for pair in ("ah", "!.")
        for length in range(1, 11)
    ]
    texts += [f"a{chr(code)}b {chr(code)} 1{chr(code)}'s" for code in range(0x400)]
    assert encode_and_decode(vocabulary, texts) == library(texts)


def test_handles_edge_case_rows(spark, vocabulary, library):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "Twice"),
        (4, "Twice"),
        (5, "ab" * 100_000),
    ]
    rows += [(None, make_sentence(random.Random(1), 100_000))]
    expected = [
        (row[0], *result)
        for row, result in zip(rows, library(text for _, text in rows))
    ]
    encoded = encode_texts(documents(spark, rows), vocabulary)
    assert collect_tuples(encoded) == [row[:2] for row in expected]
    assert collect_tuples(decode_tokens(encoded, vocabulary)) == [
        row[::2] for row in expected
    ]
    assert encode_texts(documents(spark, []), vocabulary).isEmpty()
    invalid_tokens = table(
        spark,
        "doc_id long, token_ids array<int>",
        [(1, None), (2, [0, None, -1, 10**6, 1])],
    )
    assert collect_tuples(decode_tokens(invalid_tokens, vocabulary)) == [
        (1, ""),
        (2, '! "'),
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_matches_reference_on_sample_documents(spark, sample_dir, library):
    rows = read_stored_rows(sample_dir, "documents.parquet")
    assert collect_tuples(encode_documents(spark, sample_dir)) == [
        (
            row["doc_id"],
            len(ids),
            *(
                sha256(text.encode()).hexdigest()
                for text in (" ".join(map(str, ids)), decoded)
            ),
        )
        for row, (ids, decoded) in zip(rows, library(row["text"] for row in rows))
    ]
