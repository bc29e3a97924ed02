"""Compute prefix trie statistics for one shard of sorted paths using a balanced-parentheses encoding.

Sorted paths form a depth-first traversal of their trie: each path closes the previous path's nodes beyond their
common prefix and opens its own remaining steps. A subtree is therefore a contiguous range of parentheses, nodes
and paths, so all its aggregates are differences of ranks or of prefix sums.

Each shard also receives the last path of the previous shard (the *spine*) as a non-member row. This identifies
the nodes that are already open, for which the shard reports only its own contribution. A node's partial
aggregates can then be summed across shards.
"""

import numpy as np
import pyarrow as pa

from formsieve.llm.batches import list_array
from formsieve.llm.parentheses import Parentheses

SHARD_NODE_SCHEMA = """shard long, top_depth long, node struct<high: long, low: long>, parent struct<high: long, low: long>,
    depth long, on_spine boolean, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
    saved_tokens long, ends array<long>"""


def measure_shard(shard: pa.Table) -> pa.Table:
    """Return partial aggregates (:data:`SHARD_NODE_SCHEMA`) for each node on the shard's member paths.

    Each row of ``shard`` is one path, ordered by ``place``. Each of its ``steps`` holds a hash (``high``, ``low``)
    and a ``tokens`` count; the first step represents the top node at ``top_depth``. ``below`` holds the
    ``n_children``, additional ``n_leaves`` and ``saved_tokens`` beyond the last step. ``ends`` is false if the
    conversation continues past the path.
    """
    paths = shard.sort_by("place").combine_chunks().to_batches()[0]
    is_member, ends, conv_ids = (
        paths[name].to_numpy(False) for name in ("is_member", "ends", "conv_id")
    )
    steps = paths["steps"].flatten()
    lengths = paths["steps"].value_lengths().to_numpy().astype(np.int64)
    hashes = np.column_stack([steps.field("high"), steps.field("low")])
    offsets = _prefix_sums(lengths)[:-1]
    path_idx = np.repeat(np.arange(len(paths)), lengths)
    levels = np.arange(len(steps)) - offsets[path_idx]

    # Each step beyond the common prefix with the previous path is a new node. This yields the nodes in preorder.
    prefix_lengths = _common_prefix_lengths(hashes, lengths, path_idx, levels)
    step_idx = np.flatnonzero(levels >= prefix_lengths[path_idx])
    node_idx = np.arange(len(step_idx))
    first_path = path_idx[step_idx]
    open_pos = 2 * node_idx - levels[step_idx]
    forest = Parentheses(np.bincount(open_pos, minlength=2 * len(node_idx)) > 0)
    close_pos = forest.find_close(open_pos)
    subtree_end = forest.nodes_before(close_pos)

    last_node = np.cumsum(lengths - prefix_lengths) - 1
    member_ranges = np.column_stack(
        [first_path + ~is_member[first_path], np.searchsorted(last_node, subtree_end)]
    )
    n_convs = member_ranges[:, 1] - member_ranges[:, 0]
    is_new = is_member[first_path]

    def sum_by_last_node(name: str) -> np.ndarray:
        totals = np.zeros(len(node_idx), np.int64)
        np.add.at(totals, last_node, paths["below"].field(name).to_numpy() * is_member)
        return totals

    def sum_over_subtrees(values: np.ndarray) -> np.ndarray:
        cumulative = _prefix_sums(values)
        return cumulative[subtree_end] - cumulative[node_idx]

    # Exclude the leaf "()" at the end of the spine, which the previous shard already counted.
    n_leaves = (
        forest.leaves_before(close_pos) - forest.leaves_before(open_pos) - ~is_new
    )
    parent_idx = _find_parent_indices(levels[step_idx])
    n_children = np.bincount(
        parent_idx[is_new & (levels[step_idx] > 0)], minlength=len(node_idx)
    )
    min_conv_ids = np.minimum.reduceat(np.append(conv_ids, 0), member_ranges.ravel())[
        ::2
    ]
    saved_tokens = (n_convs - is_new) * steps.field("tokens").to_numpy()[step_idx]

    # A node's key is the XOR of the step hashes along its path. Each hash also covers the step's depth.
    prefix_xor = np.bitwise_xor.accumulate(np.vstack([[0, 0], hashes]))
    keys = prefix_xor[step_idx + 1] ^ prefix_xor[offsets[first_path]]
    is_terminal = ends & is_member
    node_stats = {
        "shard": paths["shard"].take(first_path),
        "top_depth": paths["top_depth"].take(first_path),
        "node": _to_key_structs(keys),
        "parent": _to_key_structs(keys ^ hashes[step_idx]),
        "depth": paths["top_depth"].to_numpy()[first_path] + levels[step_idx],
        "on_spine": ~is_new | (member_ranges[:, 1] == len(paths)),
        "conv_id": min_conv_ids,
        "parent_conv_id": min_conv_ids[parent_idx],
        "n_convs": n_convs,
        "n_children": n_children + sum_by_last_node("n_children"),
        "n_leaves": n_leaves + sum_over_subtrees(sum_by_last_node("n_leaves")),
        "saved_tokens": sum_over_subtrees(
            saved_tokens + sum_by_last_node("saved_tokens")
        ),
        "ends": list_array(
            conv_ids[is_terminal],
            np.bincount(last_node[is_terminal], minlength=len(node_idx)),
        ),
    }
    return pa.table(node_stats).filter(n_convs > 0)


def _common_prefix_lengths(
    hashes: np.ndarray, lengths: np.ndarray, path_idx: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Return the length of each path's longest common prefix with the previous path."""
    prev_lengths = np.concatenate([[0], lengths[:-1]])[path_idx]
    differs = (levels >= prev_lengths) | (
        hashes != hashes[np.arange(len(hashes)) - prev_lengths]
    ).any(axis=1)
    return np.minimum.reduceat(
        np.where(differs, levels, lengths[path_idx]), _prefix_sums(lengths)[:-1]
    )


def _find_parent_indices(levels: np.ndarray) -> np.ndarray:
    """Return each non-root node's parent index: the nearest preceding node in preorder that is one level up."""
    sort_keys = levels * len(levels) + np.arange(len(levels))
    order = np.argsort(sort_keys)
    return order[np.searchsorted(sort_keys[order], sort_keys - len(levels)) - 1]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _to_key_structs(pairs: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays([pairs[:, 0], pairs[:, 1]], ["high", "low"])
