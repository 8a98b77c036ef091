"""Near-duplicate detection using an inverted-index similarity join on MinHash signatures.

Two signatures collide at a coordinate with probability equal to the documents' Jaccard similarity. The join finds all
candidate pairs with a minimum number of collisions, then verifies each pair against its full shingle sets.

1. Exact deduplication: documents with identical sets are linked to the lowest id, and only that one is indexed.
2. Each (coordinate, value) pair has a posting list, and the length of every list is counted.
3. Prefix filtering: a document is indexed only in its shortest lists, enough of them that any match above the threshold
   must appear in one. Its long lists are never scanned; their collisions are counted directly from the signatures.
4. Every member of a list is compared with the list's hub, which resolves a cluster of any size with one pair per member.
5. Lists that still span several groups are compared in bounded tiles, skipping runs of already connected documents and
   pairs ruled out by their parity sketches. This finds all remaining edges without capping list length or matches per
   document, and the tiles emit very few false positives.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from loadwright.errors import ConfigurationError
from loadwright.llm import parcels as post
from loadwright.llm.arrays import (
    to_binary_array,
    byte_lengths,
    flatten_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    slices_by_weight,
    run_start_mask,
    split_text_batches,
)
from loadwright.llm.components import connected_components
from loadwright.llm.minhash import (
    compute_parity_sketches,
    count_shared_shingles,
    build_shingle_sets,
    compute_signatures,
)
from loadwright.operators.joins import lookup_side
from loadwright.workspace import checkpoint

_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, parity binary, signature binary"
)
_POSTING_SCHEMA = (
    "doc_id bigint, n_shingles bigint, parity binary, signature array<int>, centrality double, lists array<bigint>,"
    " prefix binary"
)
_PAIR_SCHEMA = "left bigint, right bigint"

_PAIR_BATCH_SIZE = 2**13
_VERIFY_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class SimilaritySettings:
    """Match criteria and tuning parameters for the similarity join.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.
    ``miss_rate`` bounds the probability that a pair exactly at the threshold has too few collisions across the signature
    ``coordinates``. ``shard_documents`` and ``tile_documents`` bound memory per task, and increasing ``parity_words``
    prunes more comparisons for long documents; none of these three affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-9
    shard_documents: int = 2048
    tile_documents: int = 256
    parity_words: int = 16

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ConfigurationError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        if self.min_collisions < 1:
            raise ConfigurationError(
                f"{self.coordinates} coordinates are too few for the threshold {self.threshold}"
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff that keeps the false negative rate within ``miss_rate``."""
        n, p = self.coordinates, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def reached_by(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair's Jaccard similarity meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection_sizes * ratio.denominator >= union_sizes * ratio.numerator


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Group near-duplicates and return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Each connected component is identified by its lowest document id, and that document is kept. Texts are never
    truncated. A text that is null or has no words has no shingles and matches nothing. Rows with the same id count as
    one document, which has the matches of all its texts and the size of its largest shingle set. Rows with a null id
    match nothing, have no component and are kept. Other columns are ignored, and empty input returns no rows.
    """
    sketches, components = _find_components(docs, settings)
    shingle_counts = (
        sketches.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"))
    )
    joined = shingle_counts.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    all_docs = joined.unionByName(
        sketches.where("doc_id IS NULL").select("doc_id", "n_shingles"),
        allowMissingColumns=True,
    )
    component_id = coalesce("component", "doc_id").alias("component_id")
    return all_docs.select(
        "doc_id", "n_shingles", component_id, col("component").isNull().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, preserving all columns.

    Rows with the same id are deduplicated by keeping the one whose text sorts last.
    """
    sketches, components = _find_components(docs, settings)
    rows = docs.select(struct("*").alias("row"))
    repeated_ids = (
        sketches.groupBy("doc_id")
        .count()
        .where("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )
    dropped_ids = components.select(col("node").alias("doc_id"))
    join_condition = col("row.doc_id") == col("doc_id")
    unique_id_rows = rows.join(
        lookup_side(dropped_ids.union(repeated_ids)), join_condition, "left_anti"
    )
    repeated_id_rows = rows.join(
        lookup_side(repeated_ids.subtract(dropped_ids)), join_condition, "left_semi"
    )
    deduplicated = repeated_id_rows.groupBy("row.doc_id").agg(
        max_by("row", struct("row.text")).alias("row")
    )
    return unique_id_rows.union(deduplicated.select("row")).select("row.*")


def _find_components(
    docs: DataFrame, settings: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches of all rows and the connected component of every id except the lowest in each group."""
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    observation = Observation()
    sketches = texts.mapInArrow(
        lambda batches: _compute_sketches(batches, settings), _SKETCH_SCHEMA
    )
    sketches = checkpoint(sketches.observe(observation, count("*").alias("rows")))
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")

    digest_groups = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    exact_match_edges = valid_sketches.join(
        checkpoint(digest_groups.where("copies > 1")), "digest"
    ).select("doc_id", "first")
    shared_columns = (
        first(name).alias(name) for name in ("n_shingles", "parity", "signature")
    )
    distinct_sketches = (
        valid_sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *shared_columns)
        .drop("digest")
    )

    prefix_index = checkpoint(
        _build_prefix_index(distinct_sketches, observation.get["rows"], settings)
    )
    candidate_texts = checkpoint(
        texts.join(lookup_side(prefix_index.select("doc_id")), "doc_id", "left_semi")
    )
    hub_edges = _verify_pairs(
        _find_hub_pairs(prefix_index, settings), candidate_texts, settings
    )
    groups = connected_components(exact_match_edges.union(hub_edges))
    cross_group_edges = _verify_pairs(
        _find_cross_group_pairs(prefix_index, groups, settings),
        candidate_texts,
        settings,
    )
    return sketches, connected_components(groups.union(cross_group_edges))


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], settings: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], settings.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "parity": _as_binary(
                    compute_parity_sketches(shingle_sets, settings.parity_words)
                ),
                "signature": _as_binary(
                    compute_signatures(shingle_sets, settings.coordinates)
                ),
            }
        )


def _build_prefix_index(
    sketches: DataFrame, num_rows: int, settings: SimilaritySettings
) -> DataFrame:
    """Return the documents that may have a match, each with the posting ``lists`` it is indexed in.

    All documents sort their lists in the same order, by length and then by coordinate. Any pair with enough collisions
    therefore shares a list among their first ``coordinates - min_collisions + 1``. Single-document lists are skipped.
    """
    num_shards = max(1, math.ceil(num_rows / settings.shard_documents))
    prefix_length = settings.coordinates - settings.min_collisions + 1

    def compute_list_keys(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        list_ids = (np.arange(settings.coordinates) << 32) | _as_matrix(
            shard["signature"], "<u4"
        )
        return list_ids, post.to_count_keys(
            mix64(list_ids.ravel().view(np.uint64)), num_shards
        )

    def count_postings(shard: pa.Table) -> pa.Table:
        return post.tally(shard["shard"][0].as_py(), compute_list_keys(shard)[1])

    def select_prefixes(shard: pa.Table, global_counts: pa.Table) -> pa.Table:
        list_ids, keys = compute_list_keys(shard)
        lengths = post.lookup_global_counts(keys, global_counts).reshape(list_ids.shape)
        prefix_mask = np.zeros(list_ids.shape, bool)
        np.put_along_axis(
            prefix_mask,
            np.argsort(lengths, axis=1, kind="stable")[:, :prefix_length],
            True,
            axis=1,
        )
        prefix_mask &= lengths > 1
        columns = {name: shard[name] for name in ("doc_id", "n_shingles", "parity")} | {
            "signature": to_list_array(
                list_ids.astype(np.int32).ravel(),
                np.arange(len(list_ids) + 1) * list_ids.shape[1],
            ),
            "centrality": np.log(lengths).sum(axis=1),
            "lists": to_list_array(
                list_ids[prefix_mask], lengths_to_offsets(prefix_mask.sum(axis=1))
            ),
            "prefix": _as_binary(np.packbits(prefix_mask, axis=1)),
        }
        return pa.table(columns).filter(prefix_mask.any(axis=1))

    def group_by_shard() -> GroupedData:
        return sketches.withColumn(
            "shard", pmod(xxhash64("signature"), lit(num_shards)).cast("int")
        ).groupBy("shard")

    global_counts = post.aggregate_duplicate_counts(
        group_by_shard().applyInArrow(count_postings, post.COUNT_MESSAGE_SCHEMA)
    )
    return (
        group_by_shard()
        .cogroup(global_counts.groupBy("address"))
        .applyInArrow(select_prefixes, _POSTING_SCHEMA)
    )


def _find_hub_pairs(prefix_index: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Pair each document with the hubs of its posting lists, keeping pairs with at least ``min_collisions``.

    A list's hub is the member with the longest posting lists, which makes it the most representative of its cluster.
    """
    postings = prefix_index.select(
        col("doc_id").alias("left"), "centrality", explode("lists").alias("list")
    )
    hub = max_by("left", struct("centrality", bitwise_not("left"))).alias("right")
    pairs = postings.join(checkpoint(postings.groupBy("list").agg(hub)), "list").select(
        "left", "right"
    )
    pairs = pairs.where(col("left") != col("right")).distinct()
    collisions = size(
        F.filter("left_signature", lambda value, i: value == col("right_signature")[i])
    )
    return (
        _join_pair_documents(pairs, prefix_index, "signature")
        .where(collisions >= settings.min_collisions)
        .select("left", "right")
    )


def _find_cross_group_pairs(
    prefix_index: DataFrame, groups: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Find candidate pairs from different groups that share a posting list and have at least ``min_collisions``.

    Each list's members are split into blocks, with its largest group blocked separately from the rest. A tile compares
    two blocks. Blocks of the largest group never need to be compared with each other.
    """
    doc_groups = prefix_index.select("doc_id", "lists").join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    group = coalesce("component", "doc_id").alias("group")
    postings = doc_groups.select("doc_id", group, explode("lists").alias("list"))

    def count_blocks(num_members: Column) -> Column:
        return ceil(num_members / settings.tile_documents).cast("int")

    group_sizes = postings.groupBy("list", "group").count()
    list_stats = group_sizes.groupBy("list").agg(
        max_by("group", struct("count", "group")).alias("largest"),
        count_blocks(F.sum("count") - F.max("count")).alias("outer_blocks"),
        count_blocks(F.max("count")).alias("inner_blocks"),
    )
    outer_blocks = col("outer_blocks")
    inner_blocks = col("inner_blocks")
    in_largest_group = col("group") == col("largest")
    block = when(
        in_largest_group, outer_blocks + pmod(F.hash("doc_id"), inner_blocks)
    ).otherwise(pmod(F.hash("doc_id"), outer_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_largest_group, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    assignments = postings.join(checkpoint(list_stats.where(outer_blocks > 0)), "list")
    assignments = assignments.select(
        "doc_id", "group", "list", block.alias("block"), paired_blocks.alias("partners")
    )
    assignments = assignments.join(prefix_index, "doc_id").withColumn(
        "partner", explode("partners")
    )

    member = struct(
        "doc_id", "group", "block", "n_shingles", "parity", "signature", "prefix"
    )
    tile_keys = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    tiles = assignments.groupBy("list", *tile_keys).agg(
        collect_list(member).alias("members")
    )
    return tiles.mapInArrow(
        lambda batches: (
            pairs
            for batch in batches
            for pairs in _find_tile_candidates(batch, settings)
        ),
        _PAIR_SCHEMA,
    )


def _find_tile_candidates(
    tiles: pa.RecordBatch, settings: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Count collisions within tiles and yield candidate pairs, each only from the first posting list it shares."""
    tile_sizes = tiles["members"].value_lengths().to_numpy()
    members, tile_ids = tiles["members"].flatten(), segment_ids(tile_sizes)
    members = members.take(np.lexsort([members.field("group").to_numpy(), tile_ids]))
    doc_ids, groups, blocks, sizes = (
        members.field(name).to_numpy()
        for name in ("doc_id", "group", "block", "n_shingles")
    )
    signatures = (
        members.field("signature").flatten().to_numpy().reshape(len(members), -1)
    )
    parity = _as_matrix(members.field("parity"), "<u8")
    prefix_mask = np.unpackbits(
        _as_matrix(members.field("prefix"), "u1"), axis=1, count=signatures.shape[1]
    ).view(bool)
    coordinates = (tiles["list"].to_numpy() >> 32)[tile_ids]
    block_id_sums = (tiles["low"].to_numpy() + tiles["high"].to_numpy())[tile_ids]
    min_collisions = settings.min_collisions

    # Pair each member with all later members of its tile, skipping the rest of its own group.
    is_run_start = run_start_mask(tile_ids) | run_start_mask(groups)
    run_ends = np.append(np.flatnonzero(is_run_start), len(tile_ids))[
        np.cumsum(is_run_start)
    ]
    pair_counts = np.cumsum(tile_sizes)[tile_ids] - run_ends
    for chunk in slices_by_weight(pair_counts, _PAIR_BATCH_SIZE):
        left = chunk.start + segment_ids(pair_counts[chunk])
        right = concat_ranges(run_ends[chunk], pair_counts[chunk])
        in_tile = blocks[left] + blocks[right] == block_id_sums[left]
        left, right = left[in_tile], right[in_tile]
        hamming_distances = np.bitwise_count(
            parity.take(left, axis=0) ^ parity.take(right, axis=0)
        ).sum(axis=1, dtype=np.int32)
        min_differences = np.maximum(
            hamming_distances, np.abs(sizes[left] - sizes[right])
        )
        total_sizes = sizes[left] + sizes[right]
        may_match = settings.reached_by(
            total_sizes - min_differences, total_sizes + min_differences
        )
        left, right = left[may_match], right[may_match]
        collisions = signatures[left] == signatures[right]
        first_shared = (collisions & prefix_mask[left] & prefix_mask[right]).argmax(
            axis=1
        )
        is_candidate = (first_shared == coordinates[left]) & (
            np.count_nonzero(collisions, axis=1) >= min_collisions
        )
        if is_candidate.any():
            yield pa.record_batch(
                {
                    "left": doc_ids[left[is_candidate]],
                    "right": doc_ids[right[is_candidate]],
                }
            )


def _verify_pairs(
    pairs: DataFrame, docs: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_bytes = byte_lengths(batch["left_text"]) + byte_lengths(
                batch["right_text"]
            )
            for rows in (
                batch[chunk]
                for chunk in slices_by_weight(pair_bytes, _VERIFY_BATCH_BYTES)
            ):
                texts = (
                    pa.concat_arrays([rows["left_text"], rows["right_text"]])
                    .fill_null("")
                    .dictionary_encode()
                )
                shingle_sets = build_shingle_sets(
                    texts.dictionary, settings.shingle_words
                )
                pair_indices = texts.indices.to_numpy().reshape(2, -1)
                sizes = np.array([len(shingles) for shingles in shingle_sets])[
                    pair_indices
                ]
                overlaps = np.array(
                    [
                        len(shingle_sets[b])
                        and count_shared_shingles(shingle_sets[a], shingle_sets[b])
                        for a, b in pair_indices.T.tolist()
                    ]
                )
                is_match = (overlaps > 0) & settings.reached_by(
                    overlaps, sizes.sum(axis=0) - overlaps
                )
                yield rows.select(["left", "right"]).filter(is_match)

    return _join_pair_documents(pairs, docs, "text").mapInArrow(
        verify_batches, _PAIR_SCHEMA
    )


def _join_pair_documents(pairs: DataFrame, docs: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from ``docs`` onto the left and right side of each pair."""
    for side in ("left", "right"):
        pairs = pairs.join(
            docs.select(
                col("doc_id").alias(side), col(column).alias(f"{side}_{column}")
            ),
            side,
        )
    return pairs


def _as_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _as_matrix(values: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    return flatten_bytes(values)[0].view(dtype).reshape(len(values), -1)
