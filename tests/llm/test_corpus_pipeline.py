"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import random
from collections import Counter

import corpus_pipeline
from formsieve.sources.scratch import stash
from tests.compare import collect_dicts, collect_tuples, values
from tests.llm.corpus import documents, make_sentence


def test_each_stage_handles_edge_case_rows(spark):
    rng = random.Random(11)
    texts = [make_sentence(rng, 80) for _ in range(12)]
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in enumerate(texts[:10])
    ]
    rows += [
        (20, None, "en", "a"),
        (21, "", None, None),
        (22, "1 2 3", "en", "a"),
        (23, texts[0], "en", "a"),
        (24, f"{texts[1]}\n{texts[10]}", None, "b", 7),
        (25, texts[2] + " more", "en", "a"),
        (26, make_sentence(rng, 100_000), "en", "b"),
        *[(None, texts[11], "en", None)] * 2,
    ]
    docs, results = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = stash(stage(spark, next(reversed(results.values()), docs), ""))
    *filtered, encoded = results.values()
    assert all(
        result.dtypes == docs.dtypes and set(values(result, "row")) == {"my row"}
        for result in filtered
    )

    assert values(results["language_id"], "doc_id") == [
        *range(10),
        23,
        24,
        25,
        26,
        None,
        None,
    ]
    assert values(results["line_dedup"], "doc_id") == [
        *range(10),
        24,
        25,
        26,
        None,
        None,
    ]
    assert (24, texts[10], "en", len(texts[10])) in collect_tuples(
        results["line_dedup"], "doc_id", "text", "lang", "n_chars"
    )
    assert values(results["near_dedup"], "doc_id") == [*range(10), 24, 26, None, None]
    doc_counts = Counter(values(results["source_mixing"], "doc_id"))
    assert [doc_counts[doc_id] for doc_id in (0, 2, 4, 6, 8, 26, None)] == [
        3,
        3,
        3,
        3,
        3,
        1,
        6,
    ]
    assert Counter(values(encoded, "doc_id")) == doc_counts
    assert all(
        row["n_tokens"] == len(row["token_ids"]) >= 80 for row in collect_dicts(encoded)
    )


def test_downstream_stages_handle_null_and_empty_text(spark):
    docs = documents(spark, [(1, None), (2, "")])
    assert values(corpus_pipeline.drop_repeated_lines(spark, docs, ""), "text") == [
        "",
        None,
    ]
    assert corpus_pipeline.mix_to_weights(spark, docs, "").isEmpty()
    assert values(corpus_pipeline.encode(spark, docs, ""), "n_tokens") == [0, 0]


def test_removes_duplicate_lines_from_very_long_document(spark):
    lines = [f"line number {i}" for i in range(60_000)]
    docs = documents(spark, [(1, "\n".join(lines[:100])), (2, "\n".join(lines))])
    cleaned = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert collect_tuples(cleaned, "doc_id", "text")[1] == (2, "\n".join(lines[100:]))


def test_empty_input_returns_empty_result(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
