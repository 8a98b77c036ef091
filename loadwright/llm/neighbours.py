"""Approximate nearest neighbour search by inner product, using one robust-pruned proximity graph per shard.

Vectors are hash-partitioned by id, so clusters and duplicate vectors do not cause shard skew. Queries are split into
blocks, every block searches every shard, and only the top k results of each search are shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from loadwright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    slices_by_weight,
)
from loadwright.llm.proximity_graph import (
    NO_POINT,
    GraphSettings,
    beam_search,
    build_graph,
)
from loadwright.operators.ordering import get_top_n_per_group
from loadwright.workspace import checkpoint

SHARD_VECTORS = 8192
BLOCK_QUERIES = 4096

_SCORES_AT_ONCE = 2**14

# Maps (shard vectors, shard edges, query vectors, number of candidates) to each query's candidate points.
_Finder = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class GraphIndex:
    """A sharded proximity graph index.

    ``points`` has one numbered row per distinct vector in each shard, with its ``ids`` and ``edges``.

    Vectors and queries need ``vec_id`` and ``embedding`` columns; other columns are ignored. A row is skipped if its id
    is null, or if its embedding is null, empty, all zeros or contains a null or non-finite value. Only vectors of the
    same dimension are compared. Rows with the same id are deduplicated by highest score. Empty input returns no rows.
    """

    points: DataFrame
    shards: int
    settings: GraphSettings = GraphSettings()

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        settings: GraphSettings = GraphSettings(),
        shard_vectors: int = SHARD_VECTORS,
    ) -> "GraphIndex":
        """Index all valid vectors, with about ``shard_vectors`` vectors per shard."""
        valid_vectors = _filter_valid_vectors(vectors)
        num_shards = max(1, math.ceil(vectors.count() / shard_vectors))

        def build_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            _, first_indices, point_indices = np.unique(
                _to_embedding_matrix(rows),
                axis=0,
                return_index=True,
                return_inverse=True,
            )
            point_id_pairs = np.unique(
                np.column_stack([point_indices.ravel(), rows["vec_id"].to_numpy()]),
                axis=0,
            )
            ids = to_list_array(
                point_id_pairs[:, 1],
                lengths_to_offsets(np.bincount(point_id_pairs[:, 0])),
            )
            order = np.random.default_rng(0).permutation(len(first_indices))
            distinct_rows = rows.take(first_indices[order]).drop_columns("vec_id")
            edges = build_graph(_to_embedding_matrix(distinct_rows), settings)
            adjacency_lists = to_list_array(
                edges.ravel(), np.arange(len(edges) + 1) * edges.shape[1]
            )
            graph = {
                "point": np.arange(len(edges), dtype=np.int32),
                "ids": ids.take(order),
                "edges": adjacency_lists,
            }
            return pa.table(
                dict(zip(distinct_rows.column_names, distinct_rows.columns)) | graph
            )

        vector_type = valid_vectors.schema["embedding"].dataType.simpleString()
        schema = f"embedding {vector_type}, dimension int, shard int, point int, ids array<bigint>, edges array<int>"
        by_shard = valid_vectors.withColumn(
            "shard", _hash_partition_id(num_shards)
        ).groupBy("dimension", "shard")
        return cls(
            checkpoint(by_shard.applyInArrow(build_shard, schema)), num_shards, settings
        )

    def search(
        self, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
    ) -> DataFrame:
        """Find each query's approximate ``k`` nearest neighbours by beam search, excluding the query's own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product of the
        original vectors. Ties are broken by lower id.
        """
        beam_width = self.settings.search_beam

        def search_graph(
            vectors: np.ndarray,
            edges: np.ndarray,
            query_vectors: np.ndarray,
            num_candidates: int,
        ) -> np.ndarray:
            return beam_search(
                vectors, edges, query_vectors, max(beam_width, num_candidates)
            )

        return self._nearest(queries, k, block_queries, search_graph)

    def search_exactly(
        self, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
    ) -> DataFrame:
        """Find the exact ``k`` nearest neighbours by brute force, in the same format as ``search``."""

        def search_brute_force(
            vectors: np.ndarray,
            _: np.ndarray,
            query_vectors: np.ndarray,
            num_candidates: int,
        ) -> np.ndarray:
            return np.stack(
                [
                    np.argsort(-(vectors @ query), kind="stable")[
                        : 2 * num_candidates
                    ].copy()
                    for query in query_vectors
                ]
            )

        return self._nearest(queries, k, block_queries, search_brute_force)

    def recall(self, queries: DataFrame, k: int) -> float:
        """Return the recall@k of ``search`` against exact search, or 1 if there are no true neighbours."""
        approximate = self.search(queries, k).select(
            "query_id", "vec_id", lit(1).alias("hit")
        )
        joined = self.search_exactly(queries, k).join(
            approximate, ["query_id", "vec_id"], "left"
        )
        return joined.agg(
            coalesce(try_divide(count("hit"), count("*")), lit(1.0))
        ).first()[0]

    def _nearest(
        self, queries: DataFrame, k: int, block_queries: int, find_candidates: _Finder
    ) -> DataFrame:
        num_blocks = max(1, math.ceil(queries.count() / block_queries))

        def search_shard(points: pa.Table, query_block: pa.Table) -> pa.Table:
            batches = [
                pa.record_batch(
                    [[], [], []],
                    pa.schema({"query_id": "int64", "vec_id": "int64", "score": "f8"}),
                )
            ]
            if len(points) and len(query_block):
                points = points.sort_by("point")
                vectors = _to_embedding_matrix(points)
                query_vectors = _to_embedding_matrix(query_block)
                edges = (
                    pc.list_flatten(points["edges"]).to_numpy().reshape(len(points), -1)
                )
                candidates = find_candidates(vectors, edges, query_vectors, k + 1)
                ids = points["ids"].combine_chunks()
                query_ids = query_block["vec_id"].to_numpy()
                for chunk in slices_by_weight(
                    np.full(len(query_block), candidates.shape[1]), _SCORES_AT_ONCE
                ):
                    batches.append(
                        _select_top_k(
                            vectors,
                            ids,
                            query_vectors[chunk],
                            query_ids[chunk],
                            candidates[chunk],
                            k,
                        )
                    )
            return pa.Table.from_batches(batches)

        group_keys = ["dimension", "shard", "block"]
        points = self.points.withColumn("block", _explode_partition_ids(num_blocks))
        query_blocks = (
            _filter_valid_vectors(queries)
            .withColumn("block", _hash_partition_id(num_blocks))
            .withColumn("shard", _explode_partition_ids(self.shards))
        )
        cogrouped = points.groupBy(*group_keys).cogroup(
            query_blocks.groupBy(*group_keys)
        )
        results = cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        results = (
            results.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        top_k = get_top_n_per_group(
            results, ["query_id"], [desc("score"), asc("vec_id")], k
        )
        return top_k.select("query_id", "rank", "vec_id", "score")


def _select_top_k(
    vectors: np.ndarray,
    ids: pa.Array,
    queries: np.ndarray,
    query_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Score the candidate points and return the top ``k`` ids per query, excluding the query's own id."""
    rows, columns = np.nonzero(candidates != NO_POINT)
    points = candidates[rows, columns]
    # Sum from left to right so that identical vectors get identical scores in every shard.
    scores = np.cumsum(vectors[points] * queries[rows], axis=1)[:, -1]
    offsets = ids.offsets.to_numpy()
    # A point's ids are sorted ascending and share one score, so only the first k + 1 can reach the top k.
    id_counts = np.minimum(np.diff(offsets)[points], k + 1)
    vec_ids = ids.values.to_numpy()[concat_ranges(offsets[points], id_counts)]
    candidate_indices = segment_ids(id_counts)
    is_not_self = vec_ids != query_ids[rows[candidate_indices]]
    vec_ids = vec_ids[is_not_self]
    rows = rows[candidate_indices[is_not_self]]
    scores = scores[candidate_indices[is_not_self]]
    order = np.lexsort([vec_ids, -scores, rows])[
        concat_ranges(0, np.bincount(rows)) < k
    ]
    return pa.record_batch(
        {
            "query_id": query_ids[rows[order]],
            "vec_id": vec_ids[order],
            "score": scores[order],
        }
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    dimension = size("embedding").alias("dimension")
    return vectors.where(is_valid).select(
        col("vec_id").cast("bigint"), "embedding", dimension
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
