"""Cluster near-duplicate documents using banded one-permutation MinHash (LSH) and star-shaped candidate edges.

1. Documents with identical shingle sets are linked directly, and only the lowest id proceeds to the next step.
2. In each LSH bucket, every member is compared with one hub using their full shingle sets. This takes one edge
   per member instead of all pairs, and resolves nearly all buckets.
3. Members can be similar to each other without matching the hub, so a bucket is unresolved while its other
   members span several clusters. Members with too many cluster-exclusive shingles to match another cluster are
   pruned, and the rest are compared with a second hub, the most representative member of the largest cluster.
4. Buckets that are still unresolved are split by their rarest shingles (prefix filtering). Two similar sets must
   share one of those, so no match is lost, and documents that share only a template are never paired.

From step 3 on, candidate edges must first pass lossless size and bitmap filters. No pair is compared twice, and
bucket size is not capped: any two members end up in one cluster, are compared, or are provably below the threshold.

Bucket statistics are aggregated map-side before any shuffle, and joined back in a way that lets adaptive
query execution split a skewed bucket of any size.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsieve.llm.batches import derive_columns, list_array, to_batch_function, slices
from formsieve.llm.columns import null_to_empty, pack_rows
from formsieve.llm.minhash import (
    PARITY_WORDS,
    OnePermutationHasher,
    parities,
    shingle_hashes,
    shingle_set,
)
from formsieve.llm.selection import bitmap_filtered_join
from formsieve.operators.components import connected_components
from formsieve.operators.joins import inner_join
from formsieve.sources.scratch import stash

# Documents sharing a rare shingle are hashed into fragments of about this size to spread the join across tasks.
_FRAGMENT_MEMBERS = 256

_MEMBER_COLUMNS = ["root", "size", "reach", "parities"]


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``min_percent``.
    ``component_id`` is the smallest id in the connected component, and that document is the one kept. The LSH
    false negative rate is about 1 in 10,000 for pairs at the threshold, and far lower for more similar pairs.

    Texts are not truncated. A text that is null or has no words is never linked. Neither is a row with a null id,
    which has no component and is kept. Rows that share an id are treated as one document with the edges of all
    their texts. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("shingle_words must be positive and min_percent from 1 to 100")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("node"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    sketches = stash(
        _sketch(texts, shingle_words, OnePermutationHasher(min_percent / 100, seed))
    )
    linkable = sketches.filter("node IS NOT NULL AND size > 0")
    digest_groups = linkable.groupBy("digest").agg(
        F.min("node").alias("low"), F.count("*").alias("copies")
    )
    exact_edges = inner_join(
        linkable, digest_groups.filter("copies > 1"), ["digest"]
    ).selectExpr("node AS high", "low")

    distinct_sketches = linkable.groupBy("digest", "size", "buckets").agg(
        F.min("node").alias("node")
    )
    members = distinct_sketches.select(
        "node", "size", F.explode("buckets").alias("bucket")
    )
    near_edges = _link_buckets(members, texts, shingle_words, min_percent)
    roots = connected_components(
        near_edges.union(exact_edges.filter("high != low"))
    ).toDF("node", "root")
    return sketches.join(roots, "node", "left").selectExpr(
        "node AS doc_id",
        "size AS n_shingles",
        "coalesce(root, node) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`cluster_near_duplicates` marks as kept, unchanged."""
    duplicate_ids = (
        cluster_near_duplicates(docs, shingle_words, min_percent)
        .filter("NOT kept")
        .select("doc_id")
    )
    return (
        pack_rows(docs, F.col("doc_id"))
        .join(stash(duplicate_ids), "doc_id", "anti")
        .select("row.*")
    )


def _sketch(texts: DataFrame, width: int, hasher: OnePermutationHasher) -> DataFrame:
    def compute_sketch(text: bytes) -> tuple:
        hashes = shingle_hashes(text, width)
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes.tobytes()),
            hasher.buckets(hashes),
        )

    return derive_columns(
        texts,
        ["text"],
        to_batch_function(compute_sketch),
        "size long, digest binary, buckets array<long>",
    )


def _link_buckets(
    members: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return verified edges (``high``, ``low``) that connect every pair of similar members in a bucket."""
    hubs = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    members = stash(
        inner_join(members, hubs.filter("hub != last").drop("last"), ["bucket"])
    )
    texts = stash(
        bitmap_filtered_join(
            texts, stash(members.select("node").distinct()), "node"
        ).distinct()
    )
    verify_edges = partial(_confirm, texts=texts, width=width, percent=percent)

    members = members.filter("node != hub")
    compared = stash(_to_edges(members))
    roots = connected_components(verify_edges(compared))
    members = members.selectExpr(
        "bucket", "node", "size", f"size * 100 div {percent} AS reach"
    )
    if (members := _filter_linkable_members(_with_roots(members, roots))).isEmpty():
        return roots
    members = _with_bounds(members, texts, width, percent)
    hamming_distance = " + ".join(
        f"bit_count(parities[{word}] ^ hub_parities[{word}])"
        for word in range(PARITY_WORDS)
    )
    is_candidate = f"""root != hub_root AND size <= hub_reach AND hub_size <= reach
        AND ({hamming_distance}) * {100 + percent} <= (size + hub_size) * {100 - percent}"""
    for generate_pairs in (
        _assign_bucket_hubs,
        partial(_rare_shingle_pairs, texts=texts, width=width, percent=percent),
    ):
        if (members := _filter_linkable_members(members)).isEmpty():
            break
        edges = stash(
            _to_edges(generate_pairs(members).filter(is_candidate)).join(
                compared, ["high", "low"], "anti"
            )
        )
        if not edges.isEmpty():
            roots = connected_components(roots.union(verify_edges(edges)))
            compared = compared.union(edges)
            members = _with_roots(members, roots)
    return roots


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined = members.drop("root").join(roots.toDF("node", "root"), "node", "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def _filter_linkable_members(members: DataFrame) -> DataFrame:
    """Keep the members that could still match another cluster (identified by ``root``) in their bucket.

    ``reach`` is the largest set size that a member could match. The smaller of two matching sets must have
    ``reach >= size``, so a bucket with no such member is resolved.
    """
    materialized = stash(members)
    bound_exprs = ["min(size) AS smallest", "max(reach) AS farthest"]
    is_unresolved = "min(root) != max(root) AND max(reach - size) >= 0 AS is_open"
    buckets = (
        materialized.groupBy("bucket")
        .agg(*map(F.expr, [is_unresolved, *bound_exprs]))
        .filter("is_open")
    )
    candidates = inner_join(materialized, buckets, ["bucket"]).filter(
        "reach >= smallest AND size <= farthest"
    )
    return stash(candidates.select(materialized.columns))


def _with_bounds(
    members: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Add each member's ``parities`` bitmap, and tighten its ``reach`` using the shingles exclusive to its cluster.

    A match requires ``overlap * (100 + percent) >= percent * (size + other size)``; exclusive shingles add no overlap.
    """
    clustered = stash(texts.join(members.select("node", "root").distinct(), "node"))
    postings = stash(
        clustered.mapInArrow(
            partial(_count_shingle_owners, width=width),
            "shingle long, root long, nodes array<long>",
        )
    )
    shingle_flags = postings.groupBy("shingle").agg(
        F.expr("count(root) < count(*) OR min(root) != max(root) AS spread")
    )
    exclusive = postings.filter("root IS NOT NULL").join(
        shingle_flags.filter("spread"), "shingle", "anti"
    )
    counts = (
        exclusive.select(F.explode("nodes").alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    # For a node with several texts the count is summed over all of them, so it is not a valid bound for any one.
    counts = counts.join(
        texts.groupBy("node").count().filter("count = 1"), "node", "semi"
    )
    max_match_size = F.expr(
        f"(size - coalesce(private, 0)) * {100 + percent} div {percent} - size"
    )
    compute_bitmaps = to_batch_function(
        lambda text: (len(hashes := shingle_hashes(text, width)), parities(hashes))
    )
    bitmaps = derive_columns(
        clustered.drop("root"),
        ["text"],
        compute_bitmaps,
        "size long, parities array<long>",
    )
    bounds = stash(
        bitmaps.join(counts, "node", "left")
        .withColumn("reach", max_match_size)
        .drop("private")
    )
    return members.drop("reach").join(
        bounds.filter(f"100 * reach >= {percent} * size"), ["node", "size"]
    )


def _count_shingle_owners(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch slice's distinct shingles, with the root and nodes of those found in only one of its clusters."""
    for chunk in slices(batches, "text"):
        shingle_sets = [
            shingle_hashes(text, width).view(np.int64)
            for text in chunk["text"].to_pylist()
        ]
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles)
        row_idx = np.repeat(
            np.arange(len(shingle_sets)), [len(hashes) for hashes in shingle_sets]
        )[order]
        nodes = chunk["node"].to_numpy()[row_idx]
        roots = chunk["root"].to_numpy()[row_idx]
        distinct, starts, counts = np.unique(
            shingles[order], return_index=True, return_counts=True
        )
        is_exclusive = np.minimum.reduceat(roots, starts) == np.maximum.reduceat(
            roots, starts
        )
        postings = list_array(
            nodes[np.repeat(is_exclusive, counts)], counts * is_exclusive
        )
        yield pa.record_batch(
            {
                "shingle": distinct,
                "root": pa.array(roots[starts], mask=~is_exclusive),
                "nodes": postings,
            }
        )


def _assign_bucket_hubs(members: DataFrame) -> DataFrame:
    """Join each member to its bucket's ``hub``: the member of the largest cluster with the fewest exclusive shingles."""
    representative = F.max_by(
        _hub_struct(), F.expr("struct(reach - size, ~node)")
    ).alias("typical")
    clusters = members.groupBy("bucket", "root").agg(
        F.count("*").alias("count"), representative
    )
    hubs = clusters.groupBy("bucket").agg(
        F.expr("max_by(typical, struct(count, root)) AS typical")
    )
    return inner_join(members, hubs.select("bucket", "typical.*"), ["bucket"])


def _rare_shingle_pairs(
    members: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return cross-cluster candidate pairs (member, ``hub``) that share a group from :func:`_find_rarest_shingles`.

    Members of a group's largest cluster are never paired with each other. Two members that also share the
    preceding group were already paired there, and are skipped.
    """
    member_attrs = stash(members.select("node", "root", "size", "parities").distinct())
    clustered = texts.join(member_attrs.select("node", "root").distinct(), "node")
    postings = stash(_find_rarest_shingles(clustered, width, percent))
    min_sizes = postings.groupBy("group").agg(F.min("size").alias("smallest"))
    postings = stash(
        inner_join(postings, min_sizes, ["group"]).filter("reach >= smallest")
    )
    groups = (
        postings.groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(
            F.expr("IF(count(*) > 1, max(struct(count, root)).root, NULL) AS largest"),
            F.ceil(F.sum("count") / _FRAGMENT_MEMBERS).alias("fragments"),
        )
    )
    postings = inner_join(postings, groups.dropna(), ["group"]).join(
        member_attrs, ["node", "root", "size"]
    )
    # The largest cluster gets the negative fragment ids. Other members probe those and every fragment up to their own.
    fragment_expr = "pmod(xxhash64(node), fragments) - IF(root = largest, fragments, 0)"
    postings = stash(postings.withColumn("own", F.expr(fragment_expr)))
    hubs = postings.withColumn("hub", _hub_struct()).selectExpr(
        "group", "own AS fragment", "before AS hub_before", "hub.*"
    )
    probes = postings.filter("root != largest").selectExpr(
        "*", "explode(sequence(-fragments, own)) AS fragment"
    )
    pairs = probes.join(hubs, ["group", "fragment"])
    return pairs.filter(
        "(fragment < own OR hub < node) AND (before = hub_before) IS NOT TRUE"
    )


def _find_rarest_shingles(clustered: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each text's shingle groups that could be the rarest it shares with a match in another cluster.

    Shingles that occur in the same texts form one ``group``; those exclusive to one cluster are dropped. The overlap of
    two texts is at most their rarest shared group plus all later groups in frequency order, which bounds their ``reach``.
    """
    hash_shingles = to_batch_function(
        lambda text: (shingle_hashes(text, width).view(np.int64),)
    )
    sets = derive_columns(
        clustered.withColumn("item", F.xxhash64("node", "text")),
        ["text"],
        hash_shingles,
        "set array<long>",
    )
    sets = stash(sets.withColumn("size", F.size("set").cast("long")))
    postings = sets.selectExpr("item", "root", "explode(set) AS shingle")
    agg_exprs = (
        "count(*) AS holders",
        "bit_xor(item) AS group",
        "min(root) != max(root) AS spread",
    )
    shared_shingles = (
        postings.groupBy("shingle").agg(*map(F.expr, agg_exprs)).filter("spread")
    )
    groups = shared_shingles.groupBy("holders", "group").agg(
        F.min("shingle").alias("shingle"), F.count("*").alias("weight")
    )

    # Each window partition has at most one row per shingle of a single text.
    frequency_window = Window.partitionBy("item").orderBy(F.desc("holders"), "group")
    max_overlap = F.sum("weight").over(frequency_window)
    rarer_group = F.lead("group").over(frequency_window)
    text_groups = (
        postings.drop("root")
        .join(stash(groups), "shingle")
        .withColumns({"remaining": max_overlap, "before": rarer_group})
    )
    max_match_size = f"remaining * {100 + percent} div {percent} - size AS reach"
    bounded = text_groups.join(sets.drop("set"), "item").selectExpr(
        "group", "before", "node", "root", "size", max_match_size
    )
    return bounded.filter(f"100 * reach >= {percent} * size")


def _hub_struct() -> Column:
    return F.struct(
        F.col("node").alias("hub"),
        *(F.col(name).alias(f"hub_{name}") for name in _MEMBER_COLUMNS),
    )


def _to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "greatest(node, hub) AS high", "least(node, hub) AS low"
    ).distinct()


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Keep the (``high``, ``low``) node ``pairs`` whose exact Jaccard similarity is at least ``percent``."""
    pairs = pairs.join(texts.toDF("high", "high_text"), "high").join(
        texts.toDF("low", "low_text"), "low"
    )

    def filter_similar_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=2)(partial(shingle_set, width=width))
        for batch in batches:
            is_similar = []
            for low_text, high_text in zip(batch["low_text"], batch["high_text"]):
                low_set = get_shingles(low_text.as_py())
                high_set = get_shingles(high_text.as_py())
                overlap = len(low_set & high_set)
                is_similar.append(
                    overlap > 0
                    and 100 * overlap
                    >= percent * (len(low_set) + len(high_set) - overlap)
                )
            yield batch.select(["high", "low"]).filter(pa.array(is_similar, pa.bool_()))

    return pairs.mapInArrow(filter_similar_pairs, "high long, low long")
