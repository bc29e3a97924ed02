"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from formsieve.llm import jobs_sql, near_dedup
from formsieve.llm.jobs import find_near_duplicates
from formsieve.llm.minhash import NUM_BINS, OnePermutationHasher, shingle_hashes
from formsieve.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.compare import assert_matches_sql, collect_tuples
from tests.llm.corpus import documents, make_sentence, words


def brute_force(texts: list[str], width: int, percent: int) -> list[tuple]:
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    shingles = [
        {
            tuple(tokens[start : start + width])
            for start in range(max(1, len(tokens) - width + 1))
        }
        for tokens in tokenized
    ]
    roots = list(range(len(texts)))
    for left, right in combinations(roots, 2):
        if 100 * len(shingles[left] & shingles[right]) >= percent * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted([roots[left], roots[right]])
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate copies with varying edit counts, an edit chain, templated pairs and pairs near the threshold."""
    rng = random.Random(seed)

    def replace_words(original, num_edits):
        copy = list(original)
        for position in rng.sample(range(len(copy)), num_edits):
            copy[position] = make_sentence(rng, 1)
        return copy

    base = words(rng, 200)
    template = words(rng, 160)
    chain = [words(rng, 120)]
    for _ in range(25):
        chain.append(replace_words(chain[-1], 2))
    templated = [template + words(rng, 22) for _ in range(30)]
    borderline = [
        tokens[:length]
        for length in (86, 87)
        for tokens in [words(rng, 102)]
        for length in (length, 102)
    ]
    texts = (
        [replace_words(base, rng.randrange(9)) for _ in range(80)]
        + chain
        + templated
        + [tokens[:-1] for tokens in templated[:15]]
        + borderline
    )
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


def test_clusters_match_brute_force(spark):
    texts = make_near_duplicate_texts(1)
    assert collect_tuples(
        cluster_near_duplicates(documents(spark, list(enumerate(texts))), 3, 85)
    ) == brute_force(texts, 3, 85)


def test_clusters_match_brute_force_when_all_documents_share_one_bucket(
    spark, monkeypatch
):
    original_sketch = near_dedup._sketch
    monkeypatch.setattr(
        near_dedup,
        "_sketch",
        lambda *args: original_sketch(*args).withColumn("buckets", F.lit([0])),
    )
    texts = make_near_duplicate_texts(2)
    assert collect_tuples(
        cluster_near_duplicates(documents(spark, list(enumerate(texts))), 3, 85)
    ) == brute_force(texts, 3, 85)


def make_templated_texts(count: int, choices: int = 50) -> list[str]:
    """Generate texts from a 200-word template with ten slots. Some pairs differ in four slots, and as many in six."""
    rng = np.random.default_rng(count)
    template = words(random.Random(0), 200)
    slot_values = rng.integers(choices, size=(count, 10))
    slot_values[::10, :6] = slot_values[5::10, :6]
    slot_values[::20, 4:6] += choices
    overrides_per_text = (
        {10 + 19 * slot: f"v{slot}x{value}" for slot, value in enumerate(row)}
        for row in slot_values
    )
    return [
        " ".join(
            overrides.get(position, word) for position, word in enumerate(template)
        )
        for overrides in overrides_per_text
    ]


def capture_candidate_pairs(
    spark, monkeypatch, texts: list[str]
) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Return the clusters, the candidate pairs from rare shingles and the pairs compared on full shingle sets."""
    candidates = []
    compared = []
    original_rare_shingle_pairs = near_dedup._rare_shingle_pairs
    original_confirm = near_dedup._confirm

    def spy_rare_shingle_pairs(*args, **kwargs):
        candidates.extend(
            collect_tuples(
                pairs := original_rare_shingle_pairs(*args, **kwargs), "node", "hub"
            )
        )
        return pairs

    def spy_confirm(pairs, **kwargs):
        compared.extend(collect_tuples(pairs))
        return original_confirm(pairs, **kwargs)

    monkeypatch.setattr(near_dedup, "_rare_shingle_pairs", spy_rare_shingle_pairs)
    monkeypatch.setattr(near_dedup, "_confirm", spy_confirm)
    return (
        collect_tuples(
            cluster_near_duplicates(documents(spark, list(enumerate(texts))), 3, 85)
        ),
        candidates,
        compared,
    )


def test_shared_template_produces_few_candidate_pairs(spark, monkeypatch):
    texts = make_templated_texts(1000)
    monkeypatch.setattr(near_dedup, "_FRAGMENT_MEMBERS", 4)
    clusters, candidates, compared = capture_candidate_pairs(spark, monkeypatch, texts)
    assert (
        clusters == brute_force(texts, 3, 85)
        and sum(not kept for *_, kept in clusters) >= 50
    )
    assert len(compared) == len(set(compared)) < 20 * len(texts)
    assert 0 < len(candidates) < 0.12 * len(texts) * (len(texts) - 1) / 2


@pytest.mark.parametrize("size", [12, 100, 3000])
def test_densified_signatures_estimate_similarity(size):
    rng = random.Random(size)
    hasher = OnePermutationHasher(0.8)
    estimates = []
    for _ in range(60):
        tokens = [f"{rng.random()}" for _ in range(size)]
        parts = tokens[: size * 3 // 4], tokens[size // 4 :]
        left, right = (
            hasher.signature(shingle_hashes(" ".join(part).encode(), 1))
            for part in parts
        )
        estimates.append((left == right).sum() / NUM_BINS)
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.02) and np.std(estimates) < 0.06
    )


def test_handles_edge_case_rows(spark):
    long_text = make_sentence(random.Random(4), 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two\x0bWORDS"),
        *[(5, "two words")] * 2,
        (None, "two words"),
    ]
    rows += [
        (6, "É"),
        (7, "é"),
        (8, "two words"),
        (9, long_text),
        (10, f"new {long_text}"),
        (11, "é"),
        (11, "É"),
    ]
    docs = documents(spark, rows)
    assert [row[:3] for row in collect_tuples(cluster_near_duplicates(docs))] == [
        *[
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 1, 6),
            (8, 1, 8),
        ],
        *[(9, 149_996, 9), (10, 149_997, 9), (11, 1, 6), (11, 1, 6), (None, 1, None)],
    ]
    assert collect_tuples(drop_near_duplicates(docs), "doc_id", "kept") == [
        (n, "my kept") for n in (1, 2, 3, 4, 6, 8, 9, None)
    ]
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_matches_sql_on_sample_documents(spark, larger_sample_dir):
    result = find_near_duplicates(spark, larger_sample_dir)
    assert_matches_sql(result, larger_sample_dir, jobs_sql.NEAR_DUPLICATE_CLASSES)
