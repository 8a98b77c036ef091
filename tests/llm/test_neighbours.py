"""Tests that graph-based maximum inner product search achieves high recall."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from loadwright.llm import jobs
from loadwright.llm.neighbours import GraphIndex
from loadwright.llm.proximity_graph import (
    NO_POINT,
    GraphSettings,
    beam_search,
    build_graph,
    robust_prune,
)
from tests.support import assert_rows, frame


def generate_unit_vectors(distribution: str, num_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(num_vectors, 48))
    if distribution == "uneven lengths":
        return vectors * rng.lognormal(0, 1, (num_vectors, 1))
    if distribution == "clusters":
        return vectors[rng.integers(30, size=num_vectors)] + 0.2 * vectors
    if distribution == "one tight cluster":
        vectors[::3] = vectors[0] + 1e-3 * vectors[::3]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "kind", ["uniform", "uneven lengths", "clusters", "one tight cluster"]
)
def test_single_graph_recall(kind):
    vectors = generate_unit_vectors(kind, 2000)
    queries = vectors[::20]
    actual = beam_search(
        vectors, build_graph(vectors), queries, GraphSettings().search_beam
    )[:, :20]
    expected = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                len(set(approx) & set(exact)) / 20
                for approx, exact in zip(actual, expected)
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("relaxation", "kept"), [(1.0, [1, 3, NO_POINT]), (1.2, [1, 3, 4])]
)
def test_pruning_drops_occluded_edges_but_keeps_long_edges_when_relaxed(
    relaxation, kept
):
    vectors = np.array([[0.0, 0], [1, 0], [2, 0], [0, 3], [50, 0]])
    settings = GraphSettings(degree=3, relaxation=relaxation)
    assert robust_prune(
        vectors, np.array([0]), np.array([[4, 3, 2, 1, 1, 0, NO_POINT]]), settings
    ).tolist() == [kept]


def test_recall_across_multiple_shards_and_blocks(spark):
    rows = enumerate(generate_unit_vectors("uniform", 1500).tolist())
    vectors = frame(spark, "vec_id bigint, embedding array<float>", *rows)
    index = GraphIndex.build(vectors, shard_vectors=400)
    queries = vectors.where("vec_id % 20 = 0")
    assert index.points.agg(F.sum(size("ids"))).first()[0] == 1500
    assert index.recall(queries, 20) >= 0.9
    reordered_index = GraphIndex(index.points.orderBy("ids"), index.shards)
    assert_rows(
        reordered_index.search(queries, 5, block_queries=20), index.search(queries, 5)
    )


def test_search_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (4, [2.0, 9.0]),
        (6, [-1.0, 0.0]),
    ]
    rows += [
        (6, [-3.0, 0.0]),
        (7, [9.0, 9.0, 9.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = frame(spark, "vec_id bigint, embedding array<float>", *rows).withColumn(
        "shard", lit("clash")
    )
    actual = GraphIndex.build(vectors, shard_vectors=5).search(
        vectors.where("vec_id = 0 OR vec_id > 6"), 20
    )
    assert_rows(
        actual, [(0, 1, 3, 2.0), (0, 2, 4, 2.0), (0, 3, 5, 2.0), (0, 4, 6, -1.0)]
    )


def test_identical_vectors_break_ties_by_smallest_id(spark):
    vectors = frame(
        spark,
        "vec_id bigint, embedding array<float>",
        *((vec_id, [1.0, 1.0]) for vec_id in range(300))
    )
    actual = GraphIndex.build(vectors, shard_vectors=100).search(
        vectors.where("vec_id = 1"), 3
    )
    assert_rows(actual, [(1, 1, 0, 2.0), (1, 2, 2, 2.0), (1, 3, 3, 2.0)])


def test_nearest_embeddings_job_recall_against_brute_force(spark, sample):
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], float)
        for row in sample.rows("embeddings")
    }
    vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if np.isfinite(vector).all() and vector.any()
    }
    expected = set()
    for query in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        ranked = sorted(
            (-vectors[query] @ vector, vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query
        )
        expected |= {(query, vec_id) for _, vec_id in ranked[:20]}
    actual = sorted(jobs.nearest_embeddings(spark, sample.path).collect())
    assert len(actual) == len(expected) and len(
        expected & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.9 * len(expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert all(
        math.isclose(
            row.score, vectors[row.query_id] @ vectors[row.vec_id], rel_tol=1e-12
        )
        for row in actual
    )
