"""Compare dual-tree assignment and vector quantization with a brute-force implementation of Lloyd's algorithm."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formsieve.llm.dual_tree import Codebook, KdTree
from formsieve.llm.jobs import compress_embeddings
from formsieve.llm.vector_codes import compress_vectors
from tests.compare import read_stored_rows, collect_tuples
from tests.llm.corpus import table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def pairwise_squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - entries).sum(axis=2)


def reference_lloyd(
    vectors: list[list[float]], entries: int = 256
) -> tuple[np.ndarray, list[bytes], list[int]]:
    """Return the codebooks, codes and quantization errors for equal-length vectors sorted by ID."""
    codebooks, codes, errors = [], [], 0
    for points in np.hsplit(
        np.array([[math.floor(1024 * x) for x in vector] for vector in vectors]), 4
    ):
        codebook = points[:entries].copy()
        for _ in range(4):
            nearest = pairwise_squared_distances(points, codebook).argmin(axis=1)
            for entry in set(nearest):
                codebook[entry] = (
                    points[nearest == entry].sum(axis=0) // (nearest == entry).sum()
                )
        codebooks.append(codebook)
        codes.append(
            pairwise_squared_distances(points, codebook).argmin(axis=1).tolist()
        )
        errors += pairwise_squared_distances(points, codebook).min(axis=1)
    return np.array(codebooks), list(map(bytes, zip(*codes))), errors.tolist()


@settings(max_examples=200, deadline=None)
@given(
    *(st.integers(1, max_value) for max_value in (150, 40, 5, 12)),
    st.sampled_from([1, 3, 1000]),
    st.integers(0, 2**32),
)
def test_assignment_matches_brute_force(
    num_points, num_entries, dim, leaf_size, max_abs, seed
):
    rng = np.random.default_rng(seed)
    points, entries = (
        rng.integers(-max_abs, max_abs + 1, (count, dim))
        for count in (num_points, num_entries)
    )
    assignment = Codebook(entries).assign(KdTree.build(points, leaf_size))
    nearest = pairwise_squared_distances(points, entries).argmin(axis=1)
    assert assignment.entries.tolist() == nearest.tolist()
    assert assignment.counts.tolist() == [
        (nearest == entry).sum() for entry in range(num_entries)
    ]
    assert assignment.sums.tolist() == [
        points[nearest == entry].sum(axis=0).tolist() for entry in range(num_entries)
    ]


def test_pruning_skips_most_distances_for_clusters_and_all_for_duplicates():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (256, 4))
    points = centroids[rng.integers(0, 256, 20_000)] + rng.integers(-5, 6, (20_000, 4))
    assert Codebook(centroids).assign(KdTree.build(points, 16)).distances < 0.05 * len(
        points
    ) * len(centroids)
    assignment = Codebook(centroids[[5, 7, 7, 9]]).assign(
        KdTree.build(centroids[[7] * 1000], 16)
    )
    assert assignment.distances == 0 and assignment.counts.tolist() == [0, 1000, 0, 0]


def test_edge_case_vectors(spark):
    rng = np.random.default_rng(1)
    valid_rows = [
        (i - 20, (rng.integers(-9, 9, 7) / 2048).tolist()) for i in range(300)
    ]
    valid_rows += [
        (2, [-1.0] * 7),
        (500, []),
        (501, [0.5]),
        (501, [0.5]),
        (None, [0.25] * 7),
    ]
    invalid_rows = [
        (-30, None),
        (-31, [1.0, None]),
        (-32, [math.nan]),
        (-33, [math.inf]),
        (-34, [0.0] * 99 + [-math.inf]),
    ]
    compressed = compress_vectors(
        table(spark, EMBEDDINGS_SCHEMA, invalid_rows + valid_rows),
        ["vec_id", "kept"],
        entries=30,
    )

    ids, vectors = zip(*sorted(valid_rows[:-1]), valid_rows[-1])
    codebooks, codes, errors = reference_lloyd(
        [vector + [0.0] * (8 - len(vector)) for vector in vectors], entries=30
    )
    assert compressed.codebooks.tolist() == codebooks.tolist()
    assert Counter(collect_tuples(compressed.codes)) == Counter(
        zip(ids, ["my kept"] * len(ids), codes, errors)
    )
    reconstructed = dict(
        collect_tuples(
            compressed.codes.select("code", compressed.restored().alias("vector"))
        )
    )
    assert (
        reconstructed[codes[-1]]
        == (codebooks[range(4), list(codes[-1])].ravel() / 1024).tolist()
    )


def test_small_empty_and_overflowing_inputs(spark):
    small_result = compress_vectors(
        table(spark, EMBEDDINGS_SCHEMA, [(1, [1.0] * 4), (0, [-1e-9] * 4)]), rounds=1
    )
    assert small_result.codebooks.tolist() == [[[-1], [1024]]] * 4
    assert collect_tuples(small_result.codes) == [
        (0, b"\0\0\0\0", 0),
        (1, b"\1\1\1\1", 0),
    ]
    empty_result = compress_vectors(table(spark, EMBEDDINGS_SCHEMA, []), rounds=1)
    assert empty_result.codebooks.size == 0 and empty_result.codes.isEmpty()
    with pytest.raises(ValueError, match="too large for 64-bit distances"):
        compress_vectors(table(spark, EMBEDDINGS_SCHEMA, [(0, [-1e30] * 4)]))


def test_compression_matches_reference_on_sample_embeddings(spark, larger_sample_dir):
    rows = sorted(
        read_stored_rows(larger_sample_dir, "embeddings.parquet"),
        key=lambda row: row["vec_id"],
    )
    codebooks, codes, errors = reference_lloyd([row["embedding"] for row in rows])
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    digest = sha256(
        ",".join(str(value) for value in codebooks.ravel().tolist()).encode()
    ).hexdigest()
    assert collect_tuples(compress_embeddings(spark, larger_sample_dir)) == [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]
