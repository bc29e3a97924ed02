"""Tests that check quotient filters against exact counts, and exact duplicate detection against reference SQL."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from formsieve.llm import jobs_sql, quotient_filter
from formsieve.llm.__main__ import main
from formsieve.llm.exact_dedup import exact_duplicates
from formsieve.llm.jobs import find_exact_duplicates
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    query_rows,
    read_stored_rows,
)
from tests.llm.corpus import documents


@given(
    st.integers(0, 60),
    st.lists(
        st.lists(st.integers(0, 2**60) | st.integers(0, 9)), min_size=1, max_size=4
    ),
)
def test_merge_is_lossless_for_any_filter_size(bits, partitions):
    partitions = [[value % 2**bits for value in partition] for partition in partitions]
    merged = quotient_filter.merge(
        [
            quotient_filter.build(np.array(partition, np.uint64), bits)
            for partition in partitions
        ]
    )
    assert list(zip(*quotient_filter.entries(merged))) == sorted(
        Counter(sum(partitions, [])).items()
    )


def test_filter_is_smaller_than_raw_fingerprints_despite_duplicates():
    fingerprints = np.random.default_rng(0).integers(0, 2**48, 100_000, np.uint64)
    packed_filter = quotient_filter.build(
        np.concatenate([fingerprints, np.repeat(fingerprints[0], 50_000)]), 48
    )
    assert sum(
        len(field) for field in packed_filter if isinstance(field, bytes)
    ) < 4.5 * len(fingerprints)


@pytest.mark.parametrize("bits", [2, 9, 56])
def test_handles_fingerprint_collisions_and_edge_case_rows(spark, tmp_path, bits):
    rng = random.Random(10)
    long_text = "long " * 400_000
    texts = [
        "".join(rng.choices("aA \t\n\x0b\x1c ", k=rng.randrange(5))) for _ in range(400)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *["hot"] * 200,
                None,
                long_text,
                long_text.replace(" ", "\r\n"),
                long_text + "er",
            ]
        )
    )
    docs = documents(
        spark, [*rows, *rows[:5], (None, "hot"), (None, "no id"), (3, "a reused id")]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sql(
        exact_duplicates(docs, bits), str(tmp_path), jobs_sql.EXACT_DUPLICATES
    )


def test_empty_input_returns_empty_result(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()


def test_matches_sql_on_sample_documents(spark, larger_sample_dir):
    assert_matches_sql(
        find_exact_duplicates(spark, larger_sample_dir),
        larger_sample_dir,
        jobs_sql.EXACT_DUPLICATES,
    )


def test_cli_output_matches_sql(spark, sample_dir, output_dir):
    main(["find_exact_duplicates", "--input", sample_dir, "--output", output_dir])
    assert_same_rows(
        read_stored_rows(output_dir, "result"),
        query_rows(sample_dir, jobs_sql.EXACT_DUPLICATES),
    )
