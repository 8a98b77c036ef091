"""Tests that source mixing meets its targets using highest-averages (Sainte-Lague) quotas."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from loadwright.llm import jobs
from loadwright.llm.mixing import MixSettings, apportion_blocks, mix_sources
from tests.llm.corpora import documents, words
from tests.support import assert_rows, frame


def reference_capped_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        remaining, uncapped = sum(sizes.values()) - sum(capped.values()), [
            name for name in sizes if name not in capped
        ]
        targets = {
            name: remaining * weights[name] / sum(weights[other] for other in uncapped)
            for name in uncapped
        }
        newly_capped = {
            name: 3.0 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_quotas_match_sequential_block_allocation(spark):
    targets = [5000.0, 300.0, 300.0, 100.0, 77.7, 1.0, 0.0, 900.0]
    allocated = Counter()
    expected = Counter()
    for block in range(1000):
        selected_rank = max(
            range(len(targets)),
            key=lambda rank: (targets[rank] / (2 * allocated[rank] + 1), -rank),
        )
        allocated[selected_rank] += 1
        expected[block // 37, selected_rank] += 1
    sources = frame(spark, "rank int, target double", *enumerate(targets)).withColumn(
        "total_blocks", lit(1000)
    )
    assert_rows(
        apportion_blocks(sources, 37).select("shard", "rank", "blocks"),
        [(*key, n) for key, n in expected.items()],
    )


def test_mix_respects_caps_and_block_sizes_with_edge_case_rows(spark):
    rng = random.Random(14)
    sources = rng.choices(
        ["hot", "a", "b", None, "unweighted"], [10, 3, 3, 2, 1], k=200
    )
    rows = [
        (doc_id, None, source, rng.randrange(60))
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (200, None, "tiny", 7),
        (201, None, "empty", None),
        (202, None, "a", 2000),
        (None, None, "b", 9),
        rows[0],
    ]
    weights = {
        "hot": 1.0,
        "a": 2.0,
        "b": 5.0,
        None: 1.5,
        "tiny": 5.0,
        "empty": 2.0,
        "absent": 3.0,
    }
    docs = documents(spark, rows, "source string, tokens int")
    settings = MixSettings(1.0, 3, 16, 1, 50)
    mix = mix_sources(
        docs,
        col("tokens"),
        frame(spark, "source string, weight double", *weights.items()),
        settings,
    )

    sizes = Counter()
    sampled = Counter()
    sampled_by_doc = Counter()
    for *_, source, size in rows:
        sizes[source] += size or 0
    targets = reference_capped_targets(sizes, {"unweighted": 0, **weights})
    mixed = mix.documents.collect()
    for row in mixed:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled[row.source] += row.taken
        sampled_by_doc[row.doc_id] += row.taken
    assert len(mixed) == len(rows) and all(
        abs(sampled[name] - target) <= 16 for name, target in targets.items()
    )

    block_sizes = Counter()
    for piece in mix.pieces.collect():
        block_sizes[piece.shard, piece.source, piece.block] += piece.length
        sampled_by_doc[piece.doc_id] -= piece.length
    assert not any(sampled_by_doc.values())
    assert all(
        size == 16 or sampled[source] == 3 * sizes[source]
        for (_, source, _), size in block_sizes.items()
    )
    assert_rows(
        mix.quotas,
        [
            (*key, count)
            for key, count in Counter(key[:2] for key in block_sizes).items()
        ],
    )


def test_source_mix_job_meets_targets_and_is_deterministic(spark, sample):
    rows = {row["doc_id"]: row for row in sample.rows("documents")}
    sizes = Counter()
    sampled = Counter()
    for row in rows.values():
        sizes[row["source"]] += len(words(row["text"]))
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    targets = reference_capped_targets(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(source_names)}
    )

    mixed = jobs.source_mix(spark, sample.path).collect()
    expected = [
        (doc_id, len(words(row["text"])), sizes[row["source"]], targets[row["source"]])
        for doc_id, row in rows.items()
    ]
    assert_rows([row[:4] for row in mixed], expected)
    for row in mixed:
        assert 0 <= row.taken <= 3 * row.size
        sampled[rows[row.doc_id]["source"]] += row.taken
    assert sampled == pytest.approx(targets, rel=0.005)

    repartitioned_df = spark.read.parquet(
        f"{sample.path}/documents.parquet"
    ).repartition(5)
    assert_rows(
        jobs.mix_by_word_count(repartitioned_df).documents.drop("source"), mixed
    )
