"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) and an adaptive dimension scan.

Vectors are rows of ``vec_id`` and ``embedding``. Each vector is assigned to the inverted list of its nearest centroid.
To handle skew, a search partitions the lists and their queries into cells of bounded size, so a list that holds a third
of all rows, or that every query probes, is spread across many tasks. :mod:`formsieve.llm.dimension_scan` scans a cell.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formsieve.functions.hashing import uniform_hash
from formsieve.llm.batches import list_array
from formsieve.llm.dimension_scan import as_matrix, scan_lists, normalize_rows
from formsieve.sources.scratch import stash

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLE_ROWS_PER_LIST = 16
_KMEANS_ITERATIONS = 8
_ROWS_PER_BATCH = 1024

# Approximate maximum number of values on each side of a cell. Cells are made smaller if cores would otherwise be idle.
_CELL_VALUES = 2**19


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: the stored ``entries`` (``vec_id``, ``embedding``, ``list_id``) and a small query routing model."""

    entries: DataFrame
    centroids: np.ndarray
    list_sizes: np.ndarray
    rotation: np.ndarray


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows with a non-null id and a non-null, non-zero vector whose values are all finite.

    Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """
    return (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def build_index(
    vectors: DataFrame, sample_rows: int = 16_384, seed: int = 0
) -> VectorIndex:
    """Index the rows from :func:`clean_vectors`. No machine fits centroids on more than about ``sample_rows`` rows.

    The number of lists is about the square root of the row count. If one sample is too small for that many, it is used
    to fit coarse regions, and executors subdivide each region using a separate sample. The defaults support a million
    lists, or a trillion rows. Vectors shorter than the longest are treated as zero-padded.
    """
    valid = _filter_valid_vectors(vectors)
    deduplicated = clean_vectors(vectors)
    num_rows, dimensions = valid.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    sample = as_matrix(
        _sample(valid, num_rows, sample_rows, seed)["embedding"], dimensions
    )
    rng = np.random.default_rng(seed)
    num_regions = max(
        1, min(math.isqrt(num_rows), len(sample) // _SAMPLE_ROWS_PER_LIST)
    )
    regions = (
        _fit_centroids(normalize_rows(sample)[0], num_regions, rng)
        if len(sample)
        else np.ones((1, dimensions))
    )
    subcentroids = list(regions[:, None])
    if _SAMPLE_ROWS_PER_LIST * math.isqrt(num_rows) > sample_rows:
        region_fractions = np.bincount(
            (sample @ regions.T).argmax(axis=1), minlength=num_regions
        ) / len(sample)
        sample_rates = np.minimum(
            _SAMPLE_ROWS_PER_LIST / math.sqrt(num_rows),
            sample_rows / np.maximum(region_fractions * num_rows, 1),
        )
        subcentroids = _fit_region_centroids(valid, regions, sample_rates, seed)
    centroids = np.vstack(subcentroids)
    list_offsets = np.cumsum([0, *map(len, subcentroids)])
    num_lists = len(centroids)

    def assign_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in _iter_matrices(batches, dimensions, len(regions)):
            region_ids = (matrix @ regions.T).argmax(axis=1)
            list_ids = list_offsets[region_ids]
            for region in np.unique(region_ids[np.diff(list_offsets)[region_ids] > 1]):
                list_ids[region_ids == region] += (
                    matrix[region_ids == region] @ subcentroids[region].T
                ).argmax(axis=1)
            yield chunk.append_column("list_id", pa.array(list_ids))

    entries = stash(
        deduplicated.mapInArrow(
            assign_lists, _extend_schema(deduplicated, "list_id long")
        )
    )
    list_sizes = dict(entries.groupBy("list_id").count().collect())
    rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    return VectorIndex(
        entries,
        centroids,
        np.array([list_sizes.get(list_id, 0) for list_id in range(num_lists)]),
        rotation,
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    pilot_queries: int = 200,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    The score is the exact inner product of the original vectors in double precision, and ties are broken by the
    smaller id. An entry with the query's own id is excluded. A query returns fewer than ``k`` rows only if the
    index has too few entries, so the result is empty if either input is empty.

    The number of lists to probe is calibrated: up to ``pilot_queries`` queries are first answered by brute force,
    and all queries then probe as many lists as are needed to reach the target ``recall`` on that ground truth.
    """
    queries = stash(clean_vectors(queries))
    rotation = index.rotation
    pilot_sample = _sample(queries, queries.count(), pilot_queries, seed=1)
    rows_per_core = math.ceil(
        index.list_sizes.sum() / queries.sparkSession.sparkContext.defaultParallelism
    )
    cell_rows = max(
        k, min(_CELL_VALUES // len(rotation), max(rows_per_core, _ROWS_PER_BATCH))
    )
    shard_of_list = _assign_lists_to_shards(index.list_sizes, cell_rows)
    routed = stash(
        _route(
            index,
            queries,
            _estimate_nprobe(index, pilot_sample, k, recall),
            k,
            shard_of_list,
        )
    )

    # Both tables have at most one row per list, so they are small enough to broadcast.
    spark = queries.sparkSession
    queries_per_shard = dict(routed.groupBy("shard").count().collect())
    parts_per_shard = np.maximum(
        1, np.ceil(np.bincount(shard_of_list, index.list_sizes) / cell_rows)
    ).astype(int)
    layout = [
        (shard, int(parts_per_shard[shard]), math.ceil(count / cell_rows))
        for shard, count in queries_per_shard.items()
    ]
    layout = F.broadcast(
        spark.createDataFrame(layout, "shard long, parts long, slices long")
    )
    shards = F.broadcast(
        spark.createDataFrame(
            list(enumerate(shard_of_list.tolist())), "list_id long, shard long"
        )
    )

    query_cells = _partition_into_grid(
        routed.join(layout, "shard"), once="slice", everywhere="part"
    )
    entry_cells = _partition_into_grid(
        index.entries.join(shards, "list_id").join(layout, "shard"),
        once="part",
        everywhere="slice",
    )
    matches = query_cells.cogroup(entry_cells).applyInArrow(
        lambda left, right: scan_lists(left, right, rotation, k), _MATCH_SCHEMA
    )
    return _select_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _sample(vectors: DataFrame, num_rows: int, limit: int, seed: int) -> pa.Table:
    sample_key = uniform_hash(["vec_id"], seed)
    return (
        vectors.filter(sample_key < 2 * limit / max(num_rows, 1))
        .orderBy(sample_key)
        .limit(limit)
        .toArrow()
    )


def _fit_centroids(
    unit_vectors: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids with spherical k-means."""
    centroids = unit_vectors[
        rng.choice(len(unit_vectors), num_centroids, replace=False)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids * 1e-6
        for chunk in np.array_split(
            unit_vectors, math.ceil(len(unit_vectors) / _ROWS_PER_BATCH)
        ):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = normalize_rows(sums)[0]
    return centroids


def _fit_region_centroids(
    vectors: DataFrame, regions: np.ndarray, sample_rates: np.ndarray, seed: int
) -> list[np.ndarray]:
    """Fit the list centroids of each region. ``sample_rates`` is the fraction of each region's rows to train on."""
    dimensions = regions.shape[1]

    def sample_by_region(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in _iter_matrices(batches, dimensions, len(regions)):
            region_ids = (matrix @ regions.T).argmax(axis=1)
            yield chunk.append_column("region", pa.array(region_ids)).filter(
                chunk["draw"].to_numpy() < sample_rates[region_ids]
            )

    def fit_region(sample: pa.Table) -> pa.Table:
        unit_vectors, _ = normalize_rows(
            as_matrix(sample.sort_by("draw")["embedding"], dimensions)
        )
        num_lists = math.ceil(len(unit_vectors) / _SAMPLE_ROWS_PER_LIST)
        centroids = _fit_centroids(unit_vectors, num_lists, np.random.default_rng(seed))
        return pa.table(
            {"region": sample["region"][:1], "centroids": [centroids.ravel()]}
        )

    sampled = vectors.withColumn("draw", uniform_hash(["vec_id"], seed + 2)).filter(
        F.col("draw") < float(sample_rates.max())
    )
    by_region = sampled.mapInArrow(
        sample_by_region, _extend_schema(sampled, "region long")
    ).groupBy("region")
    fitted = dict(
        by_region.applyInArrow(
            fit_region, "region long, centroids array<double>"
        ).collect()
    )
    return [
        np.reshape(fitted.get(region, centroid), (-1, dimensions))
        for region, centroid in enumerate(regions)
    ]


def _estimate_nprobe(
    index: VectorIndex, pilot_sample: pa.Table, k: int, recall: float
) -> int:
    """Estimate how many lists to probe to reach the target ``recall`` on the pilot queries."""
    pilot_ids = pilot_sample["vec_id"].to_numpy()
    pilot_matrix = as_matrix(pilot_sample["embedding"], len(index.rotation))

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                pilot_matrix @ as_matrix(batch["embedding"], pilot_matrix.shape[1]).T
            )
            top_idx = np.argpartition(-scores, min(k, batch.num_rows - 1), axis=1)[
                :, : k + 1
            ]
            pilot_idx = np.repeat(np.arange(len(top_idx)), top_idx.shape[1])
            entry_idx = top_idx.ravel()
            columns = {
                "query_id": pilot_ids[pilot_idx],
                "vec_id": batch["vec_id"].take(entry_idx),
                "score": scores[pilot_idx, entry_idx],
            }
            yield pa.record_batch(
                columns
                | {"pilot": pilot_idx, "list_id": batch["list_id"].take(entry_idx)}
            )

    matches = index.entries.mapInArrow(
        search_brute_force, f"{_MATCH_SCHEMA}, pilot long, list_id long"
    ).filter("query_id != vec_id")
    ground_truth = _select_top_k(matches, k).select("pilot", "list_id").collect()
    ranks = _nearest_lists(pilot_matrix, index.centroids).argsort(axis=1)
    return 1 + int(
        np.quantile(
            [ranks[pilot_idx, list_id] for pilot_idx, list_id in ground_truth] or [0],
            recall,
            method="higher",
        )
    )


def _nearest_lists(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(-matrix @ centroids.T, axis=1, kind="stable")


def _assign_lists_to_shards(list_sizes: np.ndarray, cell_rows: int) -> np.ndarray:
    """Return the shard id of each list. Small lists are packed together, and an oversized list gets its own shard."""
    shards, shard, shard_rows = [], 0, 0
    for size in list_sizes:
        if shard_rows and shard_rows + size > cell_rows:
            shard, shard_rows = shard + 1, 0
        shards.append(shard)
        shard_rows += size
    return np.array(shards)


def _route(
    index: VectorIndex,
    queries: DataFrame,
    probes: int,
    k: int,
    shard_of_list: np.ndarray,
) -> DataFrame:
    """Return one row per query and shard, with a ``probes`` column of the lists to probe there, nearest first."""
    centroids = index.centroids
    list_sizes = index.list_sizes

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in _iter_matrices(
            batches, centroids.shape[1], len(centroids)
        ):
            nearest = _nearest_lists(matrix, centroids)
            needs_more_candidates = (
                np.cumsum(list_sizes[nearest], axis=1) - list_sizes[nearest] <= k
            )
            query_idx, ranks = np.nonzero(
                needs_more_candidates | (np.arange(len(list_sizes)) < probes)
            )
            list_ids = nearest[query_idx, ranks]
            routing_keys = query_idx * len(list_sizes) + shard_of_list[list_ids]
            unique_keys, lengths = np.unique(routing_keys, return_counts=True)
            routed = chunk.take(unique_keys // len(list_sizes)).append_column(
                "shard", pa.array(unique_keys % len(list_sizes))
            )
            yield routed.append_column(
                "probes",
                list_array(list_ids[np.argsort(routing_keys, kind="stable")], lengths),
            )

    return queries.mapInArrow(
        route_queries, _extend_schema(queries, "shard long, probes array<long>")
    )


def _partition_into_grid(df: DataFrame, once: str, everywhere: str):
    """Group rows into their shard's grid cells: hash-partitioned along ``once`` and replicated along ``everywhere``."""
    cell_exprs = [
        f"pmod(xxhash64(vec_id), {once}s) AS {once}",
        f"explode(sequence(0L, {everywhere}s - 1)) AS {everywhere}",
    ]
    return (
        df.selectExpr("*", *cell_exprs)
        .drop("parts", "slices")
        .groupBy("shard", "part", "slice")
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _iter_matrices(
    batches: Iterable[pa.RecordBatch], dimensions: int, centroids: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices with their embedding matrices, sized to produce at most a few million centroid scores each."""
    chunk_rows = max(1, min(_ROWS_PER_BATCH, 2**22 // centroids))
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_rows):
            chunk = batch.slice(start, chunk_rows)
            yield chunk, as_matrix(chunk["embedding"], dimensions)


def _extend_schema(df: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType(df.schema.fields + StructType.fromDDL(extra_fields_ddl).fields)
