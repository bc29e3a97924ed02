"""Tests for guess cost estimation and secret span detection. All credentials are synthetic."""

import random
import re
from functools import cache
from hashlib import sha256
from itertools import combinations
from math import log10

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formsieve.llm.guess_cost import (
    COMMON_PASSWORDS,
    SEGMENT_BOUNDARY_COST,
    GuessEstimator,
    brute_force_cost,
)
from formsieve.llm.jobs import find_secrets
from formsieve.llm.secret_scan import build_corpus_dictionary, scan_secrets
from tests.compare import collect_tuples
from tests.llm.corpus import documents, words

ESTIMATOR = GuessEstimator({"horse": 1, "battery": 2})

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("P@ssw0rd1987", [("P@ssw0rd", "word"), ("1987", "date")]),
        ("horsehorsehorse", [("horse", "word"), ("horsehorse", "repeat")]),
        (
            "zxcvbnm9{Battery",
            [("zxcvbnm", "keyboard_walk"), ("9{", "brute_force"), ("Battery", "word")],
        ),
        ("24.12.2019abcdef", [("24.12.2019", "date"), ("abcdef", "keyboard_walk")]),
        ("", []),
    ],
)
def test_segments_value_by_pattern(value, expected):
    assert [
        (value[segment.start : segment.end], segment.pattern)
        for segment in ESTIMATOR.cheapest(value)[1]
    ] == expected


def reference_segments(
    value: str, ranks: dict[str, int]
) -> list[tuple[int, int, float]]:
    """List all (start, end, cost) candidates. Assumes no uppercase, and no keyboard walk or date except iop and 2064."""
    segments = []
    for start, end in combinations(range(len(value) + 1), 2):
        text = value[start:end]
        costs = [sum(map(brute_force_cost, text))]
        costs += [
            log10(guesses)
            for word, guesses in (ranks | {"iop": 94 * 3, "2064": 200}).items()
            if text == word
        ]
        for period in range(1, min(start, len(text)) + 1):
            if len(text) > 1 and text == value[start - period : end - period]:
                run_start, run_end = start - period, end
                while (
                    run_start and value[run_start - 1] == value[run_start - 1 + period]
                ):
                    run_start -= 1
                while (
                    run_end < len(value) and value[run_end] == value[run_end - period]
                ):
                    run_end += 1
                costs.append(log10(run_end - run_start))
        segments += [(start, end, cost) for cost in costs]
    return segments


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(["żéż", "żéżéñ", "ñiopñ", "é2064é", "ż", "é", "ññ", "İ"]),
        min_size=1,
        max_size=12,
    )
)
def test_cost_is_minimum_over_all_segmentations(parts):
    value = "".join(parts)
    ranks = {"żéż": 1, "żéżéñ": 900, "éññ": 40}
    candidates = reference_segments(
        value, {word: len(COMMON_PASSWORDS) + rank for word, rank in ranks.items()}
    )

    @cache
    def min_cost(offset: int) -> float:
        return min(
            (
                cost + SEGMENT_BOUNDARY_COST + min_cost(end)
                for start, end, cost in candidates
                if start == offset
            ),
            default=-SEGMENT_BOUNDARY_COST,
        )

    cost, segments = GuessEstimator(ranks).cheapest(value)
    assert (
        cost
        == pytest.approx(min_cost(0))
        == sum(segment.cost + SEGMENT_BOUNDARY_COST for segment in segments)
        - SEGMENT_BOUNDARY_COST
    )


@pytest.mark.parametrize(
    "unit",
    [
        "changemetestkey",
        "changemeadmintest",
        "".join(words(random.Random(1), 40))[:100],
    ],
)
def test_repeat_cost_depends_only_on_length_for_any_period(unit):
    (unit_cost, _), (repeated_cost, segments) = ESTIMATOR.cheapest(
        unit
    ), ESTIMATOR.cheapest(unit * 3)
    assert repeated_cost == pytest.approx(
        unit_cost + SEGMENT_BOUNDARY_COST + log10(3 * len(unit))
    )
    assert segments[-1][:3] == (len(unit), 3 * len(unit), "repeat")


def test_flags_only_hard_to_guess_values_in_credential_context(spark):
    cases = {
        "\U0001f600 pwd: k7#Vq2x!, then": ["k7#Vq2x!"],
        "the passphrase is 'wx8 Tq zz4 Lm'": ["wx8 Tq zz4 Lm"],
        "db://ann:Zx81-qLp0@host/ --password J3$kkq9Lw": ["Zx81-qLp0", "J3$kkq9Lw"],
        "Authorization: Bearer hQ7.mZ2vXp94": ["hQ7.mZ2vXp94"],
        "pwd: changeme, pin=1234, pass = xxxxxxxxxxxxxxxxxxxx, pwd=your_password_here": [],
        "the password is unremarkable, pwd=${DB_Q7X_PASSWORD}, secret = read_vault(name)": [],
        "k7#Vq2x! stands in no context": [],
    }
    docs = documents(spark, list(enumerate([*cases, "Unremarkable " * 9])))
    dictionary = build_corpus_dictionary(docs).filter("rank = 1")
    assert collect_tuples(dictionary) == [("unremarkable", 1)]
    for (_, spans), (text, secrets) in zip(
        collect_tuples(scan_secrets(docs, dictionary)), cases.items()
    ):
        assert [text[span["start"] : span["end"]] for span in spans] == secrets
        assert all(span["kind"] == "password" for span in spans)


def test_detects_alphabetic_password_regardless_of_frequency(spark, tmp_path):
    # These passwords are synthetic.
    texts = ["pwd: xkqzvbnmtrwp", *["pwd: jwqhzrkvmdxt"] * 1000]
    texts += [
        f"pwd: gzpwkxrqmvhb so type gzpwkxrqmvhb at desk {number}"
        for number in range(50)
    ]
    prose = ["the password is unremarkable", "an unremarkable day"]
    documents(spark, list(enumerate(texts + prose))).write.parquet(
        str(tmp_path / "documents")
    )
    actual = collect_tuples(find_secrets(spark, str(tmp_path)), "doc_id", "spans")
    assert actual == list(enumerate(["password:5:17"] * len(texts) + [""] * len(prose)))


def test_dictionary_counts_duplicate_texts_once(spark):
    docs = documents(
        spark, list(enumerate(["copied"] * 9 + ["usual words", "usual", None]))
    )
    assert collect_tuples(build_corpus_dictionary(docs)) == [
        ("copied", 3),
        ("usual", 1),
        ("words", 3),
    ]


def test_dictionary_includes_rare_and_long_words(spark):
    # These values are synthetic. The first two also appear in the corpus as ordinary words.
    rng = random.Random(2)
    rare = "zqxwvyruts"
    long = "".join(words(rng, 9, "qrstuvwxyz"))
    unknown = "".join(words(rng, 9, "qrstuvwxyz"))
    prose = " ".join([*words(rng, 50_000) * 2, rare, long])
    values = [rare, long.title(), long[:-1] + "a", unknown]
    docs = documents(
        spark, list(enumerate([*(f"pwd: {value}" for value in values), prose]))
    )
    assert [
        len(spans)
        for _, spans in collect_tuples(
            scan_secrets(docs, build_corpus_dictionary(docs))
        )
    ] == [0, 0, 1, 1, 0]


def test_scans_very_long_values(spark):
    texts = [
        "0f" * 10_000_000,
        "pwd: " + "?" * 200_000,
        "pwd: " + "#".join(words(random.Random(3), 5000)),
    ]
    actual = collect_tuples(scan_secrets(documents(spark, list(enumerate(texts)))))
    kinds = [[(span["kind"], span["end"]) for span in spans] for _, spans in actual]
    assert kinds == [
        [("hex", 20_000_000)],
        [("password", 200_005)],
        [("password", len(texts[2]))],
    ]
    assert actual[1][1][0]["guesses_log10"] == pytest.approx(
        brute_force_cost("?") + SEGMENT_BOUNDARY_COST + log10(200_000)
    )


def test_fixed_patterns_match_reference_regexes_on_edge_cases(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "AKIA",
        "0123456789",
        "abcdef",
    ]
    texts = [
        "".join(rng.choices([*fragments, "QRSTUVW", "\U0001f600"], k=40))
        for _ in range(400)
    ]
    rows = (
        list(enumerate([*texts, None, "", "x" * 2_000_000 + " token=" + "0a" * 20_000]))
        + [(None, texts[0])] * 2
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents"))
    actual = collect_tuples(find_secrets(spark, str(tmp_path)))
    assert len(actual) == len(rows) and all(
        sum(row[kind] for row in actual) > 20 for kind in (1, 2, 3)
    )
    for (doc_id, text), row in zip(rows, actual):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_PATTERNS.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        expected_spans = ",".join(span[2] for span in spans)
        counts = (sum(s[1] == i for s in spans) for i in range(3))
        assert row[:5] == (doc_id, *counts, sha256(expected_spans.encode()).hexdigest())
        assert (
            ",".join(
                span for span in row[5].split(",") if not span.startswith("password")
            )
            == expected_spans
        )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert scan_secrets(docs, build_corpus_dictionary(docs)).isEmpty()
