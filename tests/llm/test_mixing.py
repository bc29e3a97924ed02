"""Tests for source mixing against a pure Python implementation of seat-by-seat apportionment."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from formsieve.llm.jobs import mix_sources
from formsieve.llm.mixing import cyclic_weights, apply_mix, plan_mix
from tests.compare import collect_dicts, read_stored_rows, collect_tuples
from tests.llm.corpus import documents


def expected_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        allocations = {
            s: Fraction(
                (sizes.total() - sum(targets.values())) * w,
                sum(uncapped_weights.values()),
            )
            for s, w in uncapped_weights.items()
        }
        if not (
            over_cap := [
                source
                for source, allocation in allocations.items()
                if allocation > 3 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def check_usage(usage: list[dict], rows: list[tuple], block_words: int) -> None:
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = expected_targets(sizes)
    assert len(usage) == len(rows)
    for row in usage:
        assert row["source_size"] == sizes[row["source"]] and row[
            "target"
        ] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    for source, target in targets.items():
        assert abs(sampled_words[source] - target) <= (
            0 if target == 3 * sizes[source] else block_words / 2
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    counts = {"big": 300, "B": 60, "a": 2, "é": 25, "z": 9, None: 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w\t" * rng.randrange(60), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        *rows[:3],
        (None, None, None, "void"),
        (None, "", None, "B"),
        (1, "w " * 20_000, None, "big"),
    ]


def test_meets_targets_regardless_of_partitioning(spark, configured, rows):
    docs = documents(spark, rows)
    weights = cyclic_weights(docs, (5, 2, 1))
    usage = plan_mix(docs, weights, block_words=16).usage
    check_usage(collect_dicts(usage), rows, 16)
    assert "Python" not in usage._jdf.queryExecution().executedPlan().toString()
    with configured({"spark.sql.shuffle.partitions": "3"}):
        assert collect_tuples(
            plan_mix(documents(spark, rows[::-1], 7), weights, block_words=16).usage
        ) == collect_tuples(usage)
        assert collect_tuples(
            plan_mix(docs, weights, block_words=16, seed=1).usage
        ) != collect_tuples(usage)


def test_shard_quotas_match_sainte_lague_and_blocks_are_full(spark):
    weights = {"a": 53.0, "b": 24.0, "c": 23.0}
    docs = documents(
        spark,
        [
            (n, "w " * 7, None, source)
            for n, source in enumerate([*weights, "unweighted"] * 50)
        ],
    )
    mix = plan_mix(
        docs,
        spark.createDataFrame(weights.items(), ["source", "weight"]),
        block_words=20,
        blocks_per_shard=7,
    )
    block_counts, quotas = Counter(), Counter()
    for block in range(70):
        next_source = max(
            weights, key=lambda source: weights[source] / (2 * block_counts[source] + 1)
        )
        block_counts[next_source] += 1
        quotas[block // 7, next_source] += 1
    assert collect_tuples(mix.quotas) == sorted(
        (*key, blocks) for key, blocks in quotas.items()
    )
    assert collect_tuples(mix.quotas)[:3] == [(0, "a", 3), (0, "b", 2), (0, "c", 2)]
    assert collect_tuples(mix.pieces.groupBy("block").sum("words")) == [
        (block, 20) for block in range(1, 71)
    ]
    mixed = apply_mix(docs, mix)
    assert mixed.dtypes == docs.dtypes
    assert dict(collect_tuples(mixed.groupBy("source").count())) == {
        source: round(n * 20 / 7) for source, n in block_counts.items()
    }


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    mix = plan_mix(docs, cyclic_weights(docs, (1,)))
    assert mix.usage.isEmpty() and mix.quotas.isEmpty()


def test_meets_targets_on_sample_documents(spark, sample_dir):
    rows = [
        tuple(row.values())[:4]
        for row in read_stored_rows(sample_dir, "documents.parquet")
    ]
    check_usage(collect_dicts(mix_sources(spark, sample_dir)), rows, block_words=4)
