"""Build a trie of shared conversation prefixes and count the tokens that prefix caching would save.

1. Each turn is hashed to 120 bits, and each conversation becomes a path of hashes. The text is then dropped.
2. The paths are globally sorted and split into equal-sized shards, so a hot prefix or a heavily
   duplicated conversation is spread across many shards.
3. Each shard computes its subtree statistics using balanced parentheses (:mod:`formsieve.llm.trie_shards`).
4. Only nodes on a spine (the last path of a shard) have partial aggregates in multiple shards. These are merged.

A very long conversation is split into bands of turns. Each band is a path rooted at the node where the previous
band ends. Totals for the deeper bands are computed first and then attached to the paths that lead to them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsieve.llm.columns import null_to_empty
from formsieve.llm.trie_shards import SHARD_NODE_SCHEMA, measure_shard
from formsieve.llm.turn_order import with_position
from formsieve.operators.skew import join_group_aggregates
from formsieve.operators.sorting import number_rows
from formsieve.sources.scratch import stash

# The shard size is reduced when necessary so that every task gets several shards.
_SHARDS_PER_PARTITION, _MIN_SHARD_PATHS = 4, 16

_BAND_KEY = ["conv_id", "top_depth"]
_SUBTREE_STAT_COLUMNS = ["n_children", "n_leaves", "saved_tokens"]
_SMALLEST = ["shard", "conv_id"]
_COUNTS = ["n_convs", *_SUBTREE_STAT_COLUMNS]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix. The root is the empty prefix.

    Attributes:
        nodes: one row per node, with the ``node`` and ``parent`` hashes, ``depth`` and ``n_children``.
            ``n_convs`` counts the conversations with this prefix, ``conv_id`` is their minimum id, and
            ``parent_conv_id`` is the parent's minimum id. ``n_leaves`` and ``saved_tokens`` cover the subtree,
            including the node itself. Each node saves the tokens of its last turn ``n_convs - 1`` times.
        endings: the ``conv_ids`` of the conversations that end at each ``node``, in ascending order both within
            a row and from one ``piece`` of a node to the next.
    """

    nodes: DataFrame
    endings: DataFrame


def with_turn_positions(turns: DataFrame) -> DataFrame:
    """Replace ``turn`` with a 1-based ``position`` in rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A null role or text is treated as empty. Null turns sort first, and ties are broken by role and text. Duplicate
    rows count as separate turns, and rows with a null ``conv_id`` are dropped. All other columns are ignored.
    """
    valid = turns.select(
        "conv_id", "turn", null_to_empty("role"), null_to_empty("text")
    ).filter("conv_id IS NOT NULL")
    return with_position(valid, [F.asc_nulls_first("turn"), "role", "text"]).drop(
        "turn"
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_paths: int = 4096,
    band_turns: int = 256,
) -> PrefixTrie:
    """Build the prefix trie of ``turns``, which must have the columns returned by :func:`with_turn_positions`.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root. ``tokens`` is the
    size of a turn, defaulting to its text length in code points, and must be the same for equal turns. A task holds
    at most ``shard_paths * band_turns`` turns at once; neither setting affects the result.

    Turns are equal if their roles and full texts match, with null treated as empty. Other columns are ignored.
    Input with no conversations produces no nodes, not even a root.
    """
    if min(shard_paths, band_turns) < 1:
        raise ValueError("shard_paths and band_turns must be positive")
    bands = stash(
        _split_into_bands(
            turns,
            conversations,
            F.length("text") if tokens is None else tokens,
            band_turns,
        )
    )
    num_partitions = int(bands.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_paths = min(
        shard_paths,
        bands.count() // (_SHARDS_PER_PARTITION * num_partitions) + _MIN_SHARD_PATHS,
    )
    is_only_band = F.expr("top_depth = 0 AND ends")
    paths = _as_paths(bands.filter(is_only_band))
    if not (multi_band := bands.filter(~is_only_band)).isEmpty():
        paths = paths.unionByName(stash(_link_bands(multi_band, shard_paths)))
    shard_stats = _compute_shard_stats(paths, shard_paths)
    endings = shard_stats.filter("size(ends) > 0").selectExpr(
        "node", "shard AS piece", "ends AS conv_ids"
    )
    return PrefixTrie(
        _merge_spines(shard_stats)
        .filter("depth = 0 OR depth > top_depth")
        .drop("top_depth"),
        endings,
    )


def _split_into_bands(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column, band_turns: int
) -> DataFrame:
    """Collect hashed turns into ``steps`` per ``conv_id`` and ``top_depth``. ``ends`` flags the last, partial band."""
    turns = turns.withColumns({name: null_to_empty(name) for name in ("role", "text")})
    digest = F.sha2(F.concat_ws(":", "position", F.length("role"), "role", "text"), 256)
    hashed = turns.select(
        F.col("conv_id").cast("long"),
        "position",
        digest.alias("digest"),
        tokens.alias("tokens"),
    )
    high, low = (
        f"bigint(conv(substr(digest, {start}, 15), 16, 10))" for start in (1, 16)
    )
    step = f"struct(position, struct({high} AS high, {low} AS low, bigint(coalesce(tokens, 0)) AS tokens) AS step)"
    current_band = f"struct(bigint(position - 1 - (position - 1) % {band_turns}) AS top_depth, {step} AS placed)"
    next_band = "struct(bigint(position) AS top_depth, NULL AS placed)"
    bands = f"slice(array({current_band}, {next_band}), 1, IF(position % {band_turns} = 0, 2, 1))"
    steps = hashed.selectExpr("conv_id", f"inline({bands})")
    if conversations is not None:
        empty_bands = conversations.selectExpr("bigint(conv_id)", "0L AS top_depth")
        steps = steps.unionByName(empty_bands, allowMissingColumns=True)
    sorted_steps = F.expr("sort_array(collect_list(placed)).step AS steps")
    grouped = (
        steps.filter("conv_id IS NOT NULL")
        .groupBy("conv_id", "top_depth")
        .agg(sorted_steps)
    )
    return grouped.withColumn("ends", F.size("steps") < band_turns)


def _as_paths(bands: DataFrame) -> DataFrame:
    """Prepend the ``top`` node (the root by default) to ``steps``, and default the ``below`` statistics to zero."""
    top = (
        "top"
        if "top" in bands.columns
        else "struct(0L AS high, 0L AS low, 0L AS tokens)"
    )
    below = (
        "below"
        if "below" in bands.columns
        else f"struct({', '.join(f'0L AS {name}' for name in _SUBTREE_STAT_COLUMNS)})"
    )
    return bands.selectExpr(
        *_BAND_KEY, "ends", f"array_prepend(steps, {top}) AS steps", f"{below} AS below"
    )


def _link_bands(bands: DataFrame, shard_paths: int) -> DataFrame:
    """Build the paths of multi-band conversations. Window partitions hold only one narrow row per band.

    A top node's subtree totals are attributed to its minimum ``conv_id``, so each ancestor counts them once.
    """
    asc_window = Window.partitionBy("conv_id").orderBy("top_depth")
    desc_window = Window.partitionBy("conv_id").orderBy(F.desc("top_depth"))
    shallower, deeper = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (asc_window, desc_window)
    )

    def prefix_hash(half: str) -> Column:
        band_hash = F.expr(f"aggregate(steps.{half}, 0L, (key, step) -> key ^ step)")
        return F.zeroifnull(F.bit_xor(band_hash).over(shallower)).alias(half)

    top = F.struct(
        prefix_hash("high"), prefix_hash("low"), F.lit(0).cast("long").alias("tokens")
    )
    with_top = stash(bands.join(bands.select(*_BAND_KEY, top.alias("top")), _BAND_KEY))
    top_stats = _merge_spines(
        _compute_shard_stats(
            _as_paths(with_top.filter("top_depth > 0")), shard_paths
        ).filter("depth = top_depth")
    )
    # A band's top node is already counted as a leaf in the previous band.
    below = {
        "n_children": F.lag("n_children").over(desc_window),
        "n_leaves": F.sum(F.col("n_leaves") - 1).over(deeper),
        "saved_tokens": F.sum("saved_tokens").over(deeper),
    }
    band_stats = with_top.select(*_BAND_KEY).join(top_stats, _BAND_KEY, "left")
    totals = F.struct(
        *(F.zeroifnull(below[name]).alias(name) for name in _SUBTREE_STAT_COLUMNS)
    )
    return _as_paths(
        with_top.join(band_stats.select(*_BAND_KEY, totals.alias("below")), _BAND_KEY)
    )


def _compute_shard_stats(paths: DataFrame, shard_paths: int) -> DataFrame:
    """Sort the paths into shards, copy each shard's last path to the next, and compute per-shard node statistics."""
    numbered = number_rows(paths, ["top_depth", "steps", "conv_id"], "place")
    primary_shard = f"(place - 1) div {shard_paths}"
    sharded = numbered.selectExpr(
        "*", f"explode(sequence({primary_shard}, place div {shard_paths})) AS shard"
    )
    sharded = sharded.withColumn("is_member", F.expr(f"shard = {primary_shard}"))
    return stash(
        sharded.groupBy("shard").applyInArrow(measure_shard, SHARD_NODE_SCHEMA)
    )


def _merge_spines(shard_stats: DataFrame) -> DataFrame:
    """Merge shard statistics into one row per node and band, using the global minimum ``conv_id`` for spine parents."""
    shard_stats = shard_stats.drop("ends")
    totals = F.struct(
        *(F.min(name).alias(name) for name in _SMALLEST),
        *(F.sum(name).alias(name) for name in _COUNTS),
    )
    spines = join_group_aggregates(
        shard_stats.filter("on_spine"),
        ["top_depth", "node"],
        {"whole": totals},
        ["shard"],
    )
    spines = stash(
        spines.withColumns(
            {name: F.col("whole")[name] for name in ["conv_id", *_COUNTS]}
        )
    )
    nodes = shard_stats.filter("NOT on_spine").unionByName(
        spines.filter("shard = whole.shard").drop("whole")
    )
    parents = spines.selectExpr(
        "shard", "top_depth", "node AS parent", "conv_id AS merged_id"
    )
    return nodes.join(parents, ["shard", "top_depth", "parent"], "left").selectExpr(
        "node",
        "IF(depth > 0, parent, NULL) AS parent",
        "conv_id",
        "depth",
        "IF(depth > 0, coalesce(merged_id, parent_conv_id), NULL) AS parent_conv_id",
        *_COUNTS,
        "top_depth",
    )
