"""Tests for the prefix trie against a reference that enumerates every prefix. All conversations are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formsieve.llm.jobs import find_shared_prefixes, summarise_trie
from formsieve.llm.jobs_sql import SHARED_PREFIXES
from formsieve.llm.parentheses import Parentheses
from formsieve.llm.prefix_trie import build_prefix_trie, with_turn_positions
from formsieve.settings import SKEWED_GROUP_ROWS
from tests.compare import assert_matches_sql, collect_tuples
from tests.llm.corpus import table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(rows: list[tuple], empty_conv_ids: list[int]) -> Counter:
    paths = defaultdict(tuple, dict.fromkeys(empty_conv_ids, ()))
    normalized = [
        (conv, -1 if turn is None else turn, role or "", text or "")
        for conv, turn, role, text in rows
    ]
    for conv, _, role, text in sorted(row for row in normalized if row[0] is not None):
        paths[conv] += ((role, text),)
    convs_by_prefix = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            convs_by_prefix[path[:depth]].append(conv)
    child_counts = Counter(node[:-1] for node in convs_by_prefix if node)
    leaf_counts, saved_chars = Counter(), Counter()
    for node, convs in convs_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_chars[node[:depth]] += (
                (len(convs) - 1) * len(node[-1][1]) if node else 0
            )

    def summarise_node(node: tuple, convs: list[int]) -> tuple:
        endings_digest = sha256(
            ",".join(str(conv) for conv in convs if paths[conv] == node).encode()
        ).hexdigest()
        parent = convs_by_prefix[node[:-1]][0] if node else None
        return (
            convs[0],
            len(node),
            parent,
            len(convs),
            child_counts[node],
            leaf_counts[node],
            saved_chars[node],
            endings_digest,
        )

    return Counter(
        summarise_node(node, convs) for node, convs in convs_by_prefix.items()
    )


def make_edge_case_conversations() -> list[tuple]:
    rng = random.Random(2)
    messages = [
        ("user", "hi"),
        ("user", "h\U0001f600"),
        ("us", "erhi"),
        (None, None),
        ("", ""),
        ("assistant", "x" * 5000),
    ]
    ids = rng.sample(range(-200, 2000), 260)
    rows = [
        (conv, turn, *rng.choice(messages[: 6 - turn % 5]))
        for conv in ids[:200]
        for turn in range(conv % 7 + 1)
    ]
    rows += [(conv, turn, *messages[0]) for conv in ids[200:250] for turn in range(4)]
    rows += [
        (conv, turn, "user", str(turn % (conv % 3 + 20)))
        for conv in ids[250:]
        for turn in range(conv % 9 + 20)
    ]
    return rows + [
        (ids[0], None, "user", "first"),
        (ids[1], 0, "a", "tie"),
        rows[9],
        (None, 0, "user", "lost"),
    ]


@settings(deadline=None)
@given(
    st.randoms(use_true_random=True),
    st.integers(1, 3000),
    st.sampled_from([0.3, 0.5, 0.7, 1.0]),
)
def test_parentheses_match_stack_reference(rng, num_nodes, open_probability):
    bits = []
    stack = []
    close_positions = {}
    remaining = num_nodes
    while remaining or stack:
        is_open = bool(remaining) and (not stack or rng.random() < open_probability)
        if is_open:
            stack.append(len(bits))
        else:
            close_positions[stack.pop()] = len(bits)
        bits.append(is_open)
        remaining -= is_open
    forest = Parentheses(np.array(bits))
    text = "".join(")("[bit] for bit in bits)
    assert forest.find_close(np.array(list(close_positions))).tolist() == list(
        close_positions.values()
    )
    positions = np.array(rng.choices(range(len(bits)), k=20))
    assert forest.leaves_before(positions).tolist() == [
        text[: position + 1].count("()") for position in positions
    ]
    assert forest.nodes_before(positions).tolist() == [
        text[:position].count("(") for position in positions
    ]


@pytest.mark.parametrize(
    ("shard_paths", "band_turns", "hot_rows"),
    [(4096, 256, 999), (1, 256, 999), (7, 4, 15)],
)
def test_edge_cases_match_reference_for_any_shard_and_band_size(
    spark, configured, shard_paths, band_turns, hot_rows
):
    rows = make_edge_case_conversations()
    empty_conv_ids = [-999, 5000]
    conv_ids_df = table(
        spark,
        "conv_id long",
        [(conv,) for conv in [*empty_conv_ids, *empty_conv_ids, rows[0][0], None]],
    )
    with configured({SKEWED_GROUP_ROWS.key: hot_rows}):
        turns = with_turn_positions(table(spark, TURNS_SCHEMA, rows))
        trie = build_prefix_trie(
            turns, conv_ids_df, shard_paths=shard_paths, band_turns=band_turns
        )
    assert Counter(collect_tuples(summarise_trie(trie))) == reference_trie(
        rows, empty_conv_ids
    )
    assert trie.endings.agg(F.max(F.size("conv_ids"))).first()[0] <= shard_paths


def test_savings_use_custom_token_counts(spark):
    rows = [(conv, 0, "user", "three short words") for conv in range(5)]
    trie = build_prefix_trie(
        with_turn_positions(table(spark, TURNS_SCHEMA, rows)),
        tokens=F.size(F.split("text", " ")),
    )
    assert collect_tuples(trie.nodes, "depth", "n_convs", "saved_tokens") == [
        (0, 5, 12),
        (1, 5, 12),
    ]


def test_handles_empty_input(spark):
    assert summarise_trie(
        build_prefix_trie(with_turn_positions(table(spark, TURNS_SCHEMA, [])))
    ).isEmpty()


def test_matches_sql_on_sample_conversations(spark, larger_sample_dir):
    assert_matches_sql(
        find_shared_prefixes(spark, larger_sample_dir),
        larger_sample_dir,
        SHARED_PREFIXES,
    )
