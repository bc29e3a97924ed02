"""Top-k scan over a single partition of an inverted file (IVF) index.

Based on Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient
Distance Comparison Operations" (2023). After a random rotation, the squared distance over the first d of
D dimensions is approximately d / D of the total. A candidate is pruned as soon as its partial distance
rejects the hypothesis that it is close enough to enter the query's current top k.

Inner products are converted to distances using ``q . x = |q| |x| (1 - |u - v|^2 / 2)`` for the unit vectors u and v.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_DIMENSIONS = 16

# Epsilon in the paper. At this value, each test incorrectly prunes well under 0.1% of true neighbours.
SIGNIFICANCE = 2.1

_TILE_SIZE = 512
_ROUNDING_TOLERANCE = 1e-9

# Above this fraction of active pairs in a tile, a dense matrix product is cheaper than gathering individual pairs.
_DENSITY_THRESHOLD = 0.1


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert Arrow lists to a float64 matrix, truncating or zero-padding each row to ``dimensions``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms."""
    norms = np.maximum(np.linalg.norm(matrix, axis=1), np.finfo(float).tiny ** 0.25)
    return matrix / norms[:, None], norms


class RotatedVectors:
    """Rows of ``vec_id`` and ``embedding``, with their rotated unit vectors stored in column blocks."""

    def __init__(self, table: pa.Table, rotation: np.ndarray):
        self.ids = table["vec_id"].to_numpy()
        self.original = as_matrix(table["embedding"], len(rotation))
        unit_vectors, self.lengths = normalize_rows(self.original)
        starts = range(0, len(rotation), BLOCK_DIMENSIONS)
        self.blocks = [
            unit_vectors @ rotation[:, start : start + BLOCK_DIMENSIONS]
            for start in starts
        ]


def scan_lists(
    queries: pa.Table, entries: pa.Table, rotation: np.ndarray, k: int
) -> pa.Table:
    """Return the top ``k`` entries per query among those whose ``list_id`` is in the query's ``probes``."""
    query_vectors = RotatedVectors(queries, rotation)
    index_vectors = RotatedVectors(entries, rotation)
    top_scores = np.full((queries.num_rows, k), -np.inf)
    results = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    pending, num_pending = [], 0
    for rows, columns in _iter_tiles(
        queries["probes"].combine_chunks(), entries["list_id"].to_numpy()
    ):
        scale = np.outer(query_vectors.lengths[rows], index_vectors.lengths[columns])
        radii = (
            2 - 2 * top_scores[rows].min(axis=1)[:, None] / scale + _ROUNDING_TOLERANCE
        )
        radii[query_vectors.ids[rows, None] == index_vectors.ids[columns]] = -1
        distances = adaptive_distances(
            [b[rows] for b in query_vectors.blocks],
            [b[columns] for b in index_vectors.blocks],
            radii,
        )
        scores = scale * (1 - distances / 2)
        top_scores[rows] = np.partition(
            np.hstack([top_scores[rows], scores - _ROUNDING_TOLERANCE * scale]),
            -k,
            axis=1,
        )[:, -k:]
        upper_bounds = scores + _ROUNDING_TOLERANCE * scale
        row, column = np.nonzero(upper_bounds > top_scores[rows].min(axis=1)[:, None])
        pending.append((rows[row], columns[column], upper_bounds[row, column]))
        if (num_pending := num_pending + len(row)) > 8 * top_scores.size:
            results = _rerank_candidates(
                results, pending, top_scores, query_vectors, index_vectors
            )
            pending = []
            num_pending = 0
    rows, ids, scores = _rerank_candidates(
        results, pending, top_scores, query_vectors, index_vectors
    )
    return pa.table(
        {"query_id": query_vectors.ids[rows], "vec_id": ids, "score": scores}
    )


def adaptive_distances(
    queries: list[np.ndarray], candidates: list[np.ndarray], radii: np.ndarray
) -> np.ndarray:
    """Compute pairwise squared distances block by block, returning infinity for pairs pruned by their radius."""
    dimensions = sum(block.shape[1] for block in queries)
    scanned_dims = 0
    active = np.flatnonzero(radii >= 0)
    thresholds = radii.ravel()[active]
    partial_sums = np.zeros(len(active))
    for query_block, candidate_block in zip(queries, candidates):
        if len(active) > _DENSITY_THRESHOLD * radii.size:
            partial_sums += (
                (query_block**2).sum(axis=1)[:, None]
                + (candidate_block**2).sum(axis=1)
                - 2 * query_block @ candidate_block.T
            ).ravel()[active]
        else:
            partial_sums += (
                (
                    query_block[active // len(candidate_block)]
                    - candidate_block[active % len(candidate_block)]
                )
                ** 2
            ).sum(axis=1)
        scanned_dims += query_block.shape[1]
        unpruned = np.flatnonzero(
            partial_sums
            <= thresholds
            * min(
                1,
                scanned_dims / dimensions * (1 + SIGNIFICANCE / scanned_dims**0.5) ** 2,
            )
        )
        active = active[unpruned]
        thresholds = thresholds[unpruned]
        partial_sums = partial_sums[unpruned]
    distances = np.full(radii.size, np.inf)
    distances[active] = partial_sums
    return distances.reshape(radii.shape)


def _iter_tiles(
    probes: pa.ListArray, list_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield tiles of query and entry indices to compare. Nearest lists come first to tighten the radii early."""
    probed_lists = probes.flatten().to_numpy()
    query_indices = np.repeat(np.arange(len(probes)), probes.value_lengths().to_numpy())
    is_first_probe = np.diff(query_indices, prepend=-1) > 0
    for probe_mask in (is_first_probe, ~is_first_probe):
        for list_id in np.unique(probed_lists[probe_mask]):
            rows = query_indices[probe_mask & (probed_lists == list_id)]
            columns = np.flatnonzero(list_ids == list_id)
            for column in range(0, len(columns), _TILE_SIZE):
                for row in range(0, len(rows), _TILE_SIZE):
                    yield rows[row : row + _TILE_SIZE], columns[
                        column : column + _TILE_SIZE
                    ]


def _rerank_candidates(
    results: tuple,
    pending: list,
    top_scores: np.ndarray,
    query_vectors: RotatedVectors,
    index_vectors: RotatedVectors,
) -> tuple:
    """Rescore pending pairs that can still qualify using the original vectors, and keep the top k per query."""
    scored_batches = [results]
    thresholds = top_scores.min(axis=1)
    for rows, columns, upper_bounds in pending:
        rows, columns = (
            indices[upper_bounds > thresholds[rows]] for indices in (rows, columns)
        )
        for start in range(0, len(rows), 8 * _TILE_SIZE):
            row = rows[start : start + 8 * _TILE_SIZE]
            column = columns[start : start + 8 * _TILE_SIZE]
            # Sum strictly left to right so identical vectors get identical scores wherever they are stored.
            exact_scores = np.cumsum(
                query_vectors.original[row] * index_vectors.original[column], axis=1
            )[:, -1].copy()
            scored_batches.append((row, index_vectors.ids[column], exact_scores))
    rows, ids, scores = map(np.concatenate, zip(*scored_batches))
    order = np.lexsort((ids, -scores, rows))
    order = order[
        np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        < top_scores.shape[1]
    ]
    return rows[order], ids[order], scores[order]
