"""Compare token counts with each tokenizer library's counts on unchunked text. All texts are synthetic."""

import os
import pickle
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from formsieve.llm.chunk_encoding import TokenizerFile
from formsieve.llm.jobs import VOCABULARY_FILE, count_document_tokens
from formsieve.llm.piece_encoding import PieceModelFile
from formsieve.llm.token_counts import count_tokens
from tests.compare import collect_dicts, read_stored_rows, collect_tuples
from tests.llm.corpus import documents, make_sentence

# Sequences a chunk boundary can split: special tokens, contractions, whitespace runs, combining marks and Hangul jamo.
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "|>",
    "'s",
    "'re",
    "'",
    "!!",
    " ",
    "   ",
    "\n",
    "\t",
    "\x0b",
    "\x85",
    "\u00a0",
]
EDGE_CASE_FRAGMENTS += [
    "\u0301",
    "\u0323",
    "\u0338",
    "=",
    "\u0130",
    "\u03a3",
    "\u1100",
    "\u1161",
    "\u11a8",
    "\u0958",
]
EDGE_CASE_FRAGMENTS += [
    "\U0001f600",
    "\x00",
    "\x1f",
    "e",
    "ab",
    "7",
    "\u4e2d",
    "<s>",
    "\u2581",
    "\U0001f9ff",
]

PIECE_MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(
    scope="module", params=[VOCABULARY_FILE, "byte_bpe_50k.json", PIECE_MODEL_FILE]
)
def tokenizer(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    if request.param == PIECE_MODEL_FILE:
        return PieceModelFile.read(path)
    has_word_ends = request.param == VOCABULARY_FILE
    return TokenizerFile.read(
        path, drops_white_space=has_word_ends, lowers_words=has_word_ends
    )


@pytest.fixture(scope="module")
def whole_count(tokenizer):
    if isinstance(tokenizer, PieceModelFile):
        model = SentencePieceProcessor(model_proto=tokenizer.source)
        return lambda text: len(model.encode(text or ""))
    reference_tokenizer = Tokenizer.from_str(tokenizer.source)
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizer.encoder()


@settings(max_examples=300, deadline=None)
@given(st.randoms(use_true_random=True))
def test_merging_at_any_shared_boundary_matches_unchunked_count(
    encoder, whole_count, rng
):
    text = "".join(rng.choices(rng.sample(EDGE_CASE_FRAGMENTS, 8), k=80))
    start = rng.randrange(1, len(text) // 2)
    stop = rng.randrange(start + 1, len(text))
    total_tokens = encoder.count(pa.array([text[:stop], text[start:]])).sum()
    heads = {
        (b.offset, *b.ids): b.beyond
        for b in encoder.head_boundaries(text[start:], start, stop)
    }
    tails = {
        (b.offset, *b.ids): b.beyond
        for b in encoder.tail_boundaries(text[:stop], 0, start)
    }
    assert {
        total_tokens - tails[key] - heads[key] for key in tails.keys() & heads.keys()
    } <= {whole_count(text)}


def test_counts_match_reference_for_simple_words_and_variants(encoder, whole_count):
    rng = random.Random(5)
    characters = [*map(chr, range(0x180)), "\u0301", "\u1e9e", "\u212a"]
    suffixes = ["", *".,:;!?'", "..", "?!", ".a", "'s", "\u0301"]
    texts = [
        f"{prefix}{char}{suffix}"
        for char in characters
        for prefix in ("", "Stra")
        for suffix in suffixes
    ]
    texts += [
        "".join(rng.choices("aeinstÄäÉéÑñßÿ.,", k=rng.randrange(1, 30)))
        for _ in range(3000)
    ]
    expected = list(map(whole_count, texts))
    assert encoder.count(pa.array(texts)).tolist() == expected
    assert encoder.count(pa.array(texts[::-1])).tolist() == expected[::-1]


def test_unpickled_encoders_share_one_instance_per_process(tokenizer):
    first, second = (pickle.loads(pickle.dumps(tokenizer.encoder())) for _ in range(2))
    assert first is second and type(first) is type(tokenizer.encoder())


def test_edge_case_texts_with_small_chunks(spark, tokenizer, whole_count):
    rng = random.Random(3)
    prose = make_sentence(rng, 400)
    texts = [
        None,
        "",
        " \n ",
        prose,
        prose,
        "x" * 9000,
        " " * 3000 + "a",
        f"{prose} {'ha' * 900} {prose} {'-' * 150}!",
    ]
    texts += [
        "".join(rng.choices(rng.sample(EDGE_CASE_FRAGMENTS, 6), k=rng.randrange(900)))
        for _ in range(60)
    ]
    rows = [*enumerate(texts), (3, prose), (3, "another text"), (None, prose)]
    counts = count_tokens(
        documents(spark, rows),
        tokenizer,
        ["doc_id", "size"],
        chunk_chars=200,
        overlap_chars=100,
    )
    expected = [
        (doc_id, "my size", len((text or "").encode()), whole_count(text))
        for doc_id, text in rows
    ]
    assert (
        collect_tuples(counts.drop("n_chunks")) == sorted(expected[:-1]) + expected[-1:]
    )


def test_widens_only_chunks_adjacent_to_failed_overlap(spark, tokenizer, whole_count):
    prose = make_sentence(random.Random(4), 30_000)
    texts = [prose, prose[:100_000] + "y" * 1500 + prose[101_500:]]
    counts = count_tokens(
        documents(spark, list(enumerate(texts))),
        tokenizer,
        chunk_chars=1000,
        overlap_chars=200,
    )
    baseline, widened = sorted(collect_dicts(counts), key=lambda row: row["doc_id"])
    assert [baseline["n_tokens"], widened["n_tokens"]] == [
        whole_count(text) for text in texts
    ]
    assert (
        baseline["n_chunks"] > 190
        and 1 <= baseline["n_chunks"] - widened["n_chunks"] <= 2
    )


def test_rejects_sentencepiece_model_that_collapses_whitespace():
    model = PieceModelFile.read(
        os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    # Append a protobuf field that sets ``normalizer_spec.remove_extra_whitespaces``.
    normalizing_model = PieceModelFile(model.source + b"\x1a\x02\x20\x01")
    with pytest.raises(ValueError, match="rewrites its input"):
        normalizing_model.encoder().head_boundaries("far    apart", 100, 110)


def test_empty_input(spark, tokenizer):
    assert count_tokens(documents(spark, []), tokenizer).isEmpty()


def test_counts_match_reference_on_sample_documents(spark, larger_sample_dir):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    docs = read_stored_rows(larger_sample_dir, "documents.parquet")
    counts = map(
        len,
        reference_tokenizer.encode_batch(
            [doc["text"] for doc in docs], add_special_tokens=False
        ),
    )
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 2048)
        for doc, count in zip(docs, counts)
    ]
    actual = collect_tuples(count_document_tokens(spark, larger_sample_dir))
    assert [row[:4] for row in actual] == expected and max(row[4] for row in actual) > 1
