"""Tests for reply trees and the chat template against a pure Python tree traversal. All chats are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from formsieve.llm.chat_template import (
    PART_TURNS,
    extract_masked_text,
    summarise_conversations,
    parse_turns,
)
from formsieve.llm.jobs import summarise_formatted_chats
from formsieve.llm.jobs_sql import CHAT_DIGESTS
from formsieve.llm.reply_trees import format_reply_chains, format_reply_trees
from formsieve.settings import SKEWED_GROUP_ROWS
from tests.compare import assert_matches_sql, collect_dicts, collect_tuples
from tests.llm.corpus import table
from tests.physical_plans import NO_BROADCAST_CONF, shuffles

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "</turn",
    "<",
    "\\",
    "\\\\",
    "\n",
    "$1",
    "a",
    "\U0001f600",
    "<\\turn>",
]


def digest(text):
    return sha256(text.encode()).hexdigest()


def summarise(turns):
    return summarise_conversations(format_reply_chains(turns), F.col("tree_id"))


def test_top_branches_of_random_trees_round_trip(spark):
    rng = random.Random(1)
    rows = [
        (
            tree,
            node,
            rng.randrange(max(0, node - max_parent_offset), node) if node else None,
        )
        + (
            rng.choice(["user", "assistant", "a<text>\n"]),
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(5))),
        )
        + (float(rng.randrange(3)),)
        for tree, (size, max_parent_offset) in enumerate(
            [(1, 1), (40, 1), (60, 3), (60, 60), (9, 9)]
        )
        for node in range(size)
    ]
    messages = {row[:2]: row for row in rows}
    expected = {}
    for tree in range(5):
        paths = []
        for leaf in {row[1] for row in rows if row[0] == tree} - {
            row[2] for row in rows if row[0] == tree
        }:
            paths.append([messages[tree, leaf]])
            while paths[-1][0][2] is not None:
                paths[-1].insert(0, messages[tree, paths[-1][0][2]])
        paths.sort(
            key=lambda path: (
                -sum(row[5] for row in path) / len(path),
                -len(path),
                path[-1][1],
            )
        )
        for rank, path in enumerate(paths[:3], start=1):
            loss_text = "".join(row[4] for row in path if row[3] == "assistant")
            expected[tree, rank] = (
                path[-1][1],
                [{"role": row[3], "text": row[4]} for row in path],
                loss_text,
            )

    formatted = format_reply_trees(table(spark, MESSAGES_SCHEMA, rows), branches=3)
    text = F.col("formatted")
    spans = F.col("loss_spans")
    result = collect_dicts(
        formatted.withColumns(
            {"turns": parse_turns(text), "loss": extract_masked_text(text, spans)}
        )
    )
    assert {
        (r["tree_id"], r["branch_rank"]): (r["leaf_id"], r["turns"], r["loss"])
        for r in result
    } == expected
    assert all(row["formatted"].count("</turn>") == len(row["turns"]) for row in result)


def test_handles_edge_case_messages(spark):
    rows = [
        *[(None, 1, None, None, None, None)] * 2,
        (None, 2, 1, "assistant", "x</turn>", float("nan")),
        (1, 5, 99, "user", "orphan", 1.0),
        (1, None, 5, "user", "no id", 9.0),
        *[
            (2, 1, 2, "user", "cycle", 1.0),
            (2, 2, 1, "user", "cycle", 1.0),
            (2, 3, 2, "user", "below it", 1.0),
        ],
        (3, 1, 1, "user", "its own parent", 1.0),
    ]
    result = format_reply_trees(table(spark, MESSAGES_SCHEMA, rows))
    assert collect_tuples(
        result, "tree_id", "branch_score", "formatted", "loss_spans"
    ) == [
        (1, 1.0, "<turn>user<text>orphan</turn>\n", []),
        (
            None,
            0.0,
            "<turn><text></turn>\n<turn>assistant<text>x<\\/turn></turn>\n",
            [{"start": 41, "end": 50}],
        ),
    ]
    assert format_reply_trees(table(spark, MESSAGES_SCHEMA, [])).isEmpty()


def test_flat_conversations_keep_every_row_in_order(spark, either_path):
    long_text = "é\\" * 500_000
    rows = [
        (1, None, "user", "last"),
        (1, 7, "user", "b"),
        (1, 7, "user", "a"),
        (1, 2, None, None),
    ]
    rows += [(None, 0, "assistant", long_text)] * 2
    assert [
        row[:5] for row in collect_tuples(summarise(table(spark, TURNS_SCHEMA, rows)))
    ] == [
        (1, 4, digest("\n\nuser\na\nuser\nb\nuser\nlast\n"), 0, digest("")),
        (
            None,
            2,
            digest(f"assistant\n{long_text}\n" * 2),
            2_000_000,
            digest(long_text * 2),
        ),
    ]


def test_concatenated_parts_match_unsplit_conversation(spark):
    rng = random.Random(2)
    rows = [
        (
            conversation,
            turn,
            rng.choice(["user", "assistant"]),
            "".join(rng.choices(FRAGMENTS, k=4)),
        )
        for conversation, length in [(1, 1), (2, 3), (3, 4), (None, 7)]
        for turn in range(length)
    ]
    turns = table(spark, TURNS_SCHEMA, rows)
    unsplit_df = format_reply_chains(turns)
    split_df = format_reply_chains(turns, part_turns=3)
    parts = collect_tuples(split_df, "tree_id", "part", "parts", "formatted")
    assert [row[1:3] for row in parts] == [
        (0, 1),
        (0, 1),
        (0, 2),
        (1, 2),
        (0, 3),
        (1, 3),
        (2, 3),
    ]
    for tree, formatted in collect_tuples(unsplit_df, "tree_id", "formatted"):
        assert "".join(row[3] for row in parts if row[0] == tree) == formatted
    assert collect_tuples(
        summarise_conversations(split_df, F.col("tree_id"))
    ) == collect_tuples(summarise_conversations(unsplit_df, F.col("tree_id")))


def test_oversized_conversation_keeps_every_turn_in_order(spark, configured):
    turns = [
        (7, turn, ("user", "assistant")[turn % 2], f"é {turn} </turn>")
        for turn in range(PART_TURNS + 9)
    ]
    turns += [(7, None, "assistant", "again")] * 300
    with configured({SKEWED_GROUP_ROWS.key: 20}):
        result = summarise(table(spark, TURNS_SCHEMA, [*turns, (8, 0, "user", "hi")]))
    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
    loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
    assert [row[:5] for row in collect_tuples(result)] == [
        (7, len(turns), digest(transcript), len(loss_text), digest(loss_text)),
        (8, 1, digest("user\nhi\n"), 0, digest("")),
    ]
    assert summarise(table(spark, TURNS_SCHEMA, [])).isEmpty()


def test_formatting_shuffles_text_once(spark, configured, sample_dir):
    with configured(NO_BROADCAST_CONF):
        ((schema, *_),) = shuffles(
            format_reply_chains(
                spark.read.parquet(f"{sample_dir}/conversations.parquet")
            )
        )
    assert "text:string" in schema


def test_summarises_sample_and_extra_conversations(spark, larger_sample_dir):
    extra_turns = table(spark, TURNS_SCHEMA, [(-1, 0, "assistant", "</turn>")]).select(
        "conv_id", "turn", "role", "text"
    )
    result = summarise_formatted_chats(spark, larger_sample_dir, extra_turns)
    assert_matches_sql(result.filter("conv_id >= 0"), larger_sample_dir, CHAT_DIGESTS)
    assert collect_tuples(result.filter("conv_id < 0"), "n_turns", "loss_sha256") == [
        (1, digest("</turn>"))
    ]
