"""Tests for patience alignment and duplicate block removal, using injected duplicates."""

import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from formsieve.llm.jobs import remove_repeated_lines
from formsieve.llm.line_dedup import deduplicate_lines
from formsieve.llm.patience import find_common_blocks, patience_matches
from tests.compare import read_stored_rows, collect_tuples
from tests.llm.corpus import documents, make_sentence

LETTERS = st.text("abcdefgh", max_size=30)


def test_unique_items_anchor_the_alignment():
    assert patience_matches("xxxab", "abxxx") == [(3, 0), (4, 1)]
    assert patience_matches("a--b", "a-c-b") == [(0, 0), (1, 1), (2, 3), (3, 4)]


@given(LETTERS, LETTERS)
def test_blocks_are_common_and_cover_every_shared_item(earlier, later):
    blocks = list(find_common_blocks(earlier, later))
    assert all(later[block.start : block.stop] in earlier for block in blocks)
    assert {index for block in blocks for index in block} == {
        index for index, item in enumerate(later) if item in earlier
    }


def test_removes_duplicate_blocks_from_later_documents(spark):
    rng = random.Random(3)
    a, b, c, d, e, notice, *unique_lines = (make_sentence(rng, 10) for _ in range(70))
    verse = [f"verse {i}" for i in range(8)]
    book = [f"page {i}" for i in range(3000)]
    cases = {
        1: ([a, "ok", b, c, c], [a, "ok", b, c, c]),
        2: ([d, f"  {a}\r", "", "ok", b, e], [d, e]),
        3: ([c, unique_lines[0], a, a, e], [unique_lines[0]]),
        4: (
            [unique_lines[1], "ok", unique_lines[2]],
            [unique_lines[1], "ok", unique_lines[2]],
        ),
        5: ([a, "ok", b, c, c], []),
        6: (book, book),
        7: ([unique_lines[3], *book[100:2900], unique_lines[4]], unique_lines[3:5]),
        8: ([notice, *verse], [notice, *verse]),
        **{
            doc_id: ([*verse, unique_lines[doc_id], notice], [unique_lines[doc_id]])
            for doc_id in range(9, 60)
        },
    }
    docs = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, (lines, _) in cases.items()]
    )
    actual = collect_tuples(
        deduplicate_lines(docs), "doc_id", "text", "removed_lines", "copied_from"
    )
    expected = [
        (doc_id, "\n".join(remaining), len(original) - len(remaining))
        for doc_id, (original, remaining) in cases.items()
    ]
    assert [row[:3] for row in actual] == expected
    assert [row[3] for row in actual[:4]] == [[], [1], [1, 2], []]


def test_short_line_blocks_match_brute_force_search(spark):
    rng = random.Random(5)
    common_lines = [f"item {i} " + "x" * rng.randrange(1, 14) for i in range(14)] + [
        make_sentence(rng, 10)
    ]
    texts = [[line] for line in common_lines] + [
        rng.sample(common_lines, rng.randrange(2, 9)) for _ in range(150)
    ]
    for prefix in "abcdefgh":
        rare_lines = [f"{prefix}{line[1:]}" for line in common_lines]
        texts += [[line] for line in rare_lines] + [
            rng.sample(rare_lines, rng.randrange(2, 9)) for _ in range(35)
        ]
    doc_frequency = Counter(line for lines in texts for line in lines)
    expected, seen = [], set()
    for lines in texts:
        blocks = {
            tuple(lines[start:stop])
            for stop in range(len(lines) + 1)
            for start in range(stop)
        }
        duplicate_lines = {
            line
            for block in blocks & seen
            if len("".join(block)) >= 30
            for line in block
        }
        duplicate_lines |= {
            line for line in lines if (line,) in seen and doc_frequency[line] > 16
        }
        expected.append(
            "\n".join(line for line in lines if line not in duplicate_lines)
        )
        seen |= blocks
    docs = documents(spark, list(enumerate(map("\n".join, texts))))
    assert collect_tuples(deduplicate_lines(docs), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_removes_single_short_line_above_document_frequency_threshold(spark):
    frequent_rows = [
        (doc_id, f"top {doc_id}\nAll rights reserved.\nend {doc_id}")
        for doc_id in range(17)
    ]
    rare_rows = [
        (doc_id, f"top {doc_id}\nYes.\nmiddle {doc_id}\nYes.")
        for doc_id in range(17, 33)
    ]
    actual = collect_tuples(
        deduplicate_lines(documents(spark, frequent_rows + rare_rows)),
        "doc_id",
        "text",
        "removed_lines",
        "copied_from",
    )
    assert actual[0] == (*frequent_rows[0], 0, [])
    assert actual[1:17] == [
        (doc_id, f"top {doc_id}\nend {doc_id}", 1, [0]) for doc_id in range(1, 17)
    ]
    assert actual[17:] == [(*row, 0, []) for row in rare_rows]


def test_preserves_braces_and_statements_in_source_code(spark):
    template = "int f#(int x) {\n  if (x > #) {\n    g(#);\n  }\n  else\n    h(#);\nreturn 0;\n}"
    programs = [template.replace("#", str(i)) for i in range(40)]
    docs = documents(
        spark,
        [(doc_id, f"{text}\nMIT licence.") for doc_id, text in enumerate(programs)],
    )
    assert (
        collect_tuples(deduplicate_lines(docs), "doc_id", "text")[1:]
        == list(enumerate(programs))[1:]
    )


def test_detects_long_block_of_short_lines_across_sections(spark):
    lines = [f"{i:03}" for i in range(700)]
    docs = documents(
        spark, [(1, "\n".join(lines)), (2, "\n".join(["own", *lines[180:280]]))]
    )
    assert collect_tuples(
        deduplicate_lines(docs, min_block_chars=300), "doc_id", "removed_lines"
    ) == [(1, 0), (2, 100)]


def test_handles_edge_case_rows(spark):
    line = "a line that is long enough to be a block"
    long_text = "word " * 400_000
    rows = [
        (None, line),
        (2, line),
        (2, line),
        (2, "other"),
        (3, None),
        (4, ""),
        (5, "\n \n"),
        (6, long_text),
        (7, long_text),
    ]
    docs = documents(spark, rows).withColumnRenamed("count", "removed_lines")
    actual = deduplicate_lines(docs)
    assert actual.columns == [*docs.columns, "copied_from"]
    expected = [*rows[1:-1], (7, ""), (None, "")]
    assert collect_tuples(actual, "doc_id", "text", "lines") == [
        (*row, "my lines") for row in expected
    ]
    assert deduplicate_lines(documents(spark, [])).isEmpty()


def test_keeps_long_lines_only_in_first_document_on_sample_data(
    spark, larger_sample_dir
):
    cleaned = dict(
        collect_tuples(
            remove_repeated_lines(spark, larger_sample_dir), "doc_id", "text"
        )
    )
    seen = set()
    for row in read_stored_rows(larger_sample_dir, "documents.parquet"):
        before, after = (
            [line.strip() for line in text.split("\n")]
            for text in (row["text"], cleaned[row["doc_id"]])
        )
        assert [line for line in after if line and line not in seen] == [
            line for line in before if line and line not in seen
        ]
        assert not any(len(line) >= 30 and line in seen for line in after)
        seen.update(before)
