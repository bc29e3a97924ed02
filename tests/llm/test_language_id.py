"""Tests for language identification: held-out accuracy and the metadata signals that resolve ambiguous text."""

import math
import random
from functools import cache

import pyarrow as pa
import pytest

from formsieve.llm.batches import SLICE_BYTES
from formsieve.llm.jobs import identify_corpus_languages
from formsieve.llm.language_id import (
    PROBABILITY_FLOOR,
    extract_declared_language,
    identify_languages,
    filter_identified_documents,
)
from formsieve.llm.language_model import train_language_model
from formsieve.sources.tables import read_table
from tests.compare import collect_dicts, collect_tuples, values
from tests.llm.corpus import documents, make_sentence, table

ITEMS_SCHEMA = "name string, text string, declared string, address string"

# Two synthetic languages that differ only by a letter substitution, and a word that is equally likely in both.
ALPHABET_TRANSLATION = str.maketrans("abcdefgh", "mnopqrst")
NEUTRAL_LETTERS = "xyz"


def make_text(language: str, seed: int) -> str:
    text = f"{make_sentence(random.Random(seed), 40, 'abcdefgh')} {NEUTRAL_LETTERS}"
    return text if language == "de" else text.translate(ALPHABET_TRANSLATION)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, make_text(language, seed), language)
        for language in ("de", "fr")
        for seed in range(20)
    ]
    return train_language_model(
        documents(spark, [*rows, (1, None, "de"), (2, "unlabelled", None)])
    )


def test_accuracy_on_held_out_documents(spark, larger_sample_dir):
    docs = read_table(spark, larger_sample_dir, "documents")
    model = train_language_model(docs.filter("doc_id % 2 = 0"), rows_per_language=60)
    held_out = docs.filter("doc_id % 2 = 1").selectExpr(
        "lang", "text", "string(NULL) AS declared", "source AS address"
    )
    predictions = collect_tuples(
        identify_languages(held_out, model, ["lang"]), "lang", "language"
    )
    assert (
        sum(label == language for label, language in predictions)
        >= 0.97 * len(predictions)
        > 400
    )


def test_combines_text_declaration_and_url_signals(spark, model):
    background_rows = [
        ("crowd", make_text("de", seed), "de", f"https://shop{seed}.com/")
        for seed in range(60)
    ]
    background_rows += [
        ("crowd", make_text("fr", seed), "fr", "https://blog.lune.com/")
        for seed in range(20)
    ]
    background_rows += [
        ("crowd", make_text("de", seed), None, "https://de.lune.com/")
        for seed in range(8)
    ]
    cases = {
        "nothing": (NEUTRAL_LETTERS, None, None, "de"),
        "declaration": (NEUTRAL_LETTERS, " FR-ca", None, "fr"),
        "unknown declaration": (NEUTRAL_LETTERS, "tlh", None, "de"),
        "suffix": (NEUTRAL_LETTERS, None, "http://new.fr:80/", "fr"),
        "domain": (NEUTRAL_LETTERS, None, "https://user@NEW.lune.com", "fr"),
        "host over domain": (NEUTRAL_LETTERS, None, "https://de.lune.com/x", "de"),
        "text over all": (make_text("de", 99), "fr", "https://blog.lune.com/", "de"),
        "whole text": (
            make_text("de", 1) * 300 + make_text("fr", 1) * 3000,
            "de",
            None,
            "fr",
        ),
        "null": (None, "de", "https://de.lune.com/", None),
        "no letters": ("12 + 3", "de", None, None),
        "other alphabet": ("привет мир", "de", None, None),
    }
    items = table(
        spark,
        ITEMS_SCHEMA,
        background_rows + [(name, *case[:3]) for name, case in cases.items()],
    )
    predictions = collect_tuples(
        identify_languages(items, model, ["name"]), "name", "language", "accepted"
    )
    assert len(predictions) == len(background_rows) + len(cases)
    assert {row for row in predictions if row[0] != "crowd"} == {
        (name, case[3], case[3] is not None) for name, case in cases.items()
    }


def test_filter_relabels_language_and_preserves_other_columns(spark, model):
    rows = [
        (1, make_text("de", 1), "de", "a", 5),
        *[(None, make_text("fr", 2), None)] * 2,
        (1, "", "de"),
        (None, None),
    ]
    docs = documents(spark, [*rows, (3, make_text("fr", 3), "de")])
    filtered = filter_identified_documents(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert collect_tuples(filtered, "doc_id", "lang", "n_chars", "row") == [
        (1, "de", 5, "my row"),
        (3, "fr", None, "my row"),
        *[(None, "fr", None, "my row")] * 2,
    ]


def test_posteriors_match_reference_implementation(spark, model):
    rng, (block,), languages = random.Random(6), model.blocks(), ["de", "fr"]
    hosts = [
        None,
        "wiki",
        "a.one.com",
        "b.one.com",
        "two.com",
        "a.one.fr",
        "b.one.fr",
        "two.fr",
        "one.it",
    ]
    texts = [
        " ".join(rng.choices(["a", "m", NEUTRAL_LETTERS], k=3)) for _ in range(60)
    ] + [make_text("fr", 0)] * 3
    declared = [*languages, "xx", None]
    rows = [
        (f"{i:02}", text, rng.choice(declared), rng.choice(hosts))
        for i, text in enumerate(texts)
    ]

    def normalize(weights: dict) -> dict:
        return {
            language: weight / sum(weights.values())
            for language, weight in weights.items()
        }

    @cache
    def get_text_probabilities(text: str) -> dict:
        scores = block.score(text)
        return normalize(
            {
                language: math.exp(score - max(scores.values()))
                for language, score in scores.items()
            }
        )

    def sum_probabilities(group: list, language: str) -> float:
        return sum(get_text_probabilities(row[1])[language] for row in group)

    def filter_by_host_suffix(row: tuple, depth: int) -> list:
        return [
            other
            for other in rows
            if other[3] and other[3].split(".")[-depth:] == row[3].split(".")[-depth:]
        ]

    def compute_posterior(row: tuple) -> dict:
        prior = normalize(
            {language: 1 + sum_probabilities(rows, language) for language in languages}
        )
        if row[3]:
            if row[3].endswith(".fr"):
                prior = {
                    language: 0.7 * (language == "fr") + 0.3 * prior[language]
                    for language in languages
                }
            levels = [
                filter_by_host_suffix(row, 1),
                filter_by_host_suffix(row, 2),
                [other for other in rows if other[3] == row[3]],
                [row],
            ]
            for group, subgroup in zip(levels, levels[1:]):
                others = [other for other in group if other not in subgroup]
                prior = normalize(
                    {
                        language: sum_probabilities(others, language)
                        + 5 * prior[language]
                        for language in languages
                    }
                )
        weights = {}
        for language in languages:
            tag_counts = {
                tag: sum_probabilities(
                    [other for other in rows if other[2] == tag], language
                )
                for tag in languages
            }
            tag_likelihood = normalize(
                {
                    tag: tag_counts[tag] + 0.25 + 4.5 * (tag == language)
                    for tag in tag_counts
                }
            ).get(row[2], 1)
            weights[language] = (
                get_text_probabilities(row[1])[language]
                * (prior[language] + PROBABILITY_FLOOR)
                * (tag_likelihood + PROBABILITY_FLOOR)
            )
        return normalize(weights)

    predictions = collect_tuples(
        identify_languages(table(spark, ITEMS_SCHEMA, rows), model, ["name"]),
        "name",
        "language",
        "confidence",
    )
    expected = [compute_posterior(row) for row in rows]
    assert [row[1] for row in predictions] == [
        max(posterior, key=posterior.get) for posterior in expected
    ]
    assert [row[2] for row in predictions] == pytest.approx(
        [max(posterior.values()) for posterior in expected], abs=1e-8
    )
    assert min(row[2] for row in predictions) < 0.7


def test_model_supports_two_hundred_languages(spark):
    rng = random.Random(8)
    alphabets = {
        f"l{i}": "".join(chr(0x4E00 + 3 * i + offset) for offset in range(5))
        for i in range(200)
    }
    labelled = [
        (None, make_sentence(rng, 60, alphabet), label)
        for label, alphabet in alphabets.items()
    ]
    unlabelled = [
        (doc_id, make_sentence(rng, 20, alphabet))
        for doc_id, alphabet in enumerate(alphabets.values())
    ]
    model = train_language_model(documents(spark, labelled))
    filtered = filter_identified_documents(
        documents(spark, [*unlabelled, (200, "12 + 3", "l7"), (201, None, "l8")]), model
    )
    assert model.size == 200 and collect_tuples(filtered, "doc_id", "lang") == list(
        enumerate(alphabets)
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents"))
    table(spark, "page_id long, url string, html string", []).write.parquet(
        str(tmp_path / "pages")
    )
    assert identify_corpus_languages(spark, str(tmp_path)).isEmpty()


def test_tie_resolves_to_first_language_and_unlabelled_model_defaults_to_und(
    spark, model
):
    items = table(spark, ITEMS_SCHEMA, [("tie", NEUTRAL_LETTERS)])
    assert collect_tuples(
        identify_languages(items, model, ["name"]), "language", "confidence"
    ) == [("de", 0.5)]
    unlabelled_model = train_language_model(documents(spark, [(1, NEUTRAL_LETTERS)]))
    assert [
        list(block.score(NEUTRAL_LETTERS)) for block in unlabelled_model.blocks()
    ] == [["und"]]


def test_extracts_declared_language_from_html(spark):
    pages = [
        "<HTML dir=ltr LANG='de-AT'>",
        '<meta content="fr" http-equiv="Content-Language">',
        "<p lang=es>",
        None,
    ]
    declared = table(spark, "html string", [(page,) for page in pages]).select(
        extract_declared_language("html").alias("tag")
    )
    assert values(declared, "tag") == ["de-AT", "fr", None, None]


def test_accuracy_on_sample_documents_and_pages(spark, sample_dir):
    predictions = collect_dicts(identify_corpus_languages(spark, sample_dir))
    for id_col, table_name in (("doc_id", "documents"), ("page_id", "pages")):
        rows = [row for row in predictions if row[id_col] is not None]
        assert len(rows) == read_table(spark, sample_dir, table_name).count()
        assert sum(row["language"] == row["declared"] for row in rows) >= 0.95 * len(
            rows
        )


def test_large_partition_is_split_into_small_arrow_batches(spark, model):
    def add_batch_size(batches):
        return (
            batch.append_column("size", pa.repeat(batch.nbytes, batch.num_rows))
            for batch in batches
        )

    texts = spark.range(400, numPartitions=1).selectExpr(
        "repeat('abc ', 10000) || id AS text"
    )
    texts_with_size = texts.mapInArrow(add_batch_size, "text string, size long")
    items = texts_with_size.selectExpr(
        "*", "'de' AS declared", "string(NULL) AS address"
    )
    batch_sizes = values(identify_languages(items, model, ["size"]), "size")
    assert len(batch_sizes) == 400 and max(batch_sizes) < 1.1 * SLICE_BYTES
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
