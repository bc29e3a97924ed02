"""Tests for approximate nearest neighbour search against brute-force search."""

from collections import defaultdict

import numpy as np
import pytest

from formsieve.llm import neighbours
from formsieve.llm.dimension_scan import adaptive_distances, normalize_rows
from formsieve.llm.jobs import find_nearest_vectors
from tests.compare import read_stored_rows, collect_tuples
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(
    results: list[tuple], vectors: dict[int, list], every: int, k: int
) -> float:
    """Return the recall@k of ``results``, also asserting that their scores and ordering are correct."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    results_by_query, hits = defaultdict(list), []
    for query, rank, vec_id, score in results:
        results_by_query[query].append((-score, vec_id))
        assert rank == len(results_by_query[query])
    for query in ids[ids % every == 0]:
        scores = dict(zip(ids, (matrix * matrix[ids == query]).sum(axis=1)))
        assert len(results_by_query[query]) == k and results_by_query[query] == sorted(
            results_by_query[query]
        )
        assert all(
            -neg_score == pytest.approx(scores[candidate], rel=1e-12)
            for neg_score, candidate in results_by_query[query]
        )
        ground_truth = sorted(
            set(ids) - {query}, key=lambda candidate: (-scores[candidate], candidate)
        )[:k]
        hits += [candidate in ground_truth for _, candidate in results_by_query[query]]
    return np.mean(hits)


def test_recall_on_sample_vectors(spark, larger_sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(larger_sample_dir, "embeddings.parquet")
    }
    assert (
        compute_recall(
            collect_tuples(find_nearest_vectors(spark, larger_sample_dir)),
            vectors,
            every=20,
            k=20,
        )
        >= 0.9
    )


def test_recall_with_varying_norms_and_many_duplicate_vectors(spark, monkeypatch):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(30, 40))[rng.integers(30, size=4000)] + 0.7 * rng.normal(
        size=(4000, 40)
    )
    matrix *= rng.lognormal(sigma=0.7, size=(4000, 1))
    matrix[::3] = 5 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, VECTORS_SCHEMA, list(vectors.items()))
    monkeypatch.setattr(neighbours, "_CELL_VALUES", 40 * 150)
    result = neighbours.search(
        neighbours.build_index(vectors_df, sample_rows=1000),
        vectors_df.filter("vec_id % 7 = 0"),
        k=10,
    )
    assert compute_recall(collect_tuples(result), vectors, every=7, k=10) >= 0.9


def test_larger_index_has_more_lists_and_scans_smaller_fraction(spark, monkeypatch):
    def spy_route(index, queries, *args):
        routed = original_route(index, queries, *args)
        scanned = sum(
            index.list_sizes[probes].sum()
            for (probes,) in collect_tuples(routed, "probes")
        )
        scan_stats.append(
            (len(index.centroids), scanned / queries.count() / index.list_sizes.sum())
        )
        return routed

    scan_stats = []
    original_route = neighbours._route
    rng = np.random.default_rng(3)
    monkeypatch.setattr(neighbours, "_route", spy_route)
    centres = rng.normal(size=(150, 16))
    for num_rows in (1500, 24_000):
        matrix = centres[rng.integers(150, size=num_rows)] + 0.1 * rng.normal(
            size=(num_rows, 16)
        )
        vectors = dict(enumerate(matrix.tolist()))
        vectors_df = table(spark, VECTORS_SCHEMA, list(vectors.items()))
        index = neighbours.build_index(vectors_df, sample_rows=320)
        result = neighbours.search(
            index, vectors_df.filter(f"vec_id % {num_rows // 30} = 0"), k=10
        )
        assert (
            compute_recall(collect_tuples(result), vectors, every=num_rows // 30, k=10)
            >= 0.9
        )
    (small_index_lists, small_index_fraction), (
        large_index_lists,
        large_index_fraction,
    ) = scan_stats
    assert (
        large_index_lists > 3 * small_index_lists > 90
        and large_index_fraction < small_index_fraction / 2
    )


def test_adaptive_distances_prune_early_and_keep_true_neighbours():
    def split_blocks(matrix):
        return np.split(matrix, 8, axis=1)

    queries, candidates = (
        normalize_rows(np.random.default_rng(n).normal(size=(n, 128)))[0]
        for n in (50, 2000)
    )
    exact = 2 - 2 * queries @ candidates.T
    distances = adaptive_distances(
        split_blocks(queries), split_blocks(candidates), np.full(exact.shape, 1.7)
    )
    assert (
        np.isinf(distances[exact > 1.7]).all()
        and np.isclose(distances, exact)[exact <= 1.7].mean() > 0.999
    )
    one_hot = np.eye(128)[:1]
    assert np.isinf(
        adaptive_distances(
            split_blocks(0 * one_hot), split_blocks(one_hot), np.array([[2.0]])
        )
    ).all()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = table(
        spark, VECTORS_SCHEMA, rows + list(enumerate(invalid_vectors, start=10))
    )
    result = neighbours.search(
        neighbours.build_index(vectors_df),
        vectors_df.filter("vec_id = 1 OR vec_id >= 10"),
    )
    assert collect_tuples(result) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert neighbours.search(neighbours.build_index(empty_df), empty_df).isEmpty()
