"""Remove repeated word sequences using prefix-partitioned suffix trees.

The suffix tree of the full corpus is never built. Suffixes are partitioned by prefix, prefixes are extended until every
partition fits in memory, and each task builds the subtrees below its own prefixes (as in ERA; Mansour et al., 2011).

The tree is sparse: its leaves are the suffixes that start at an anchor (see ``stretches``), and the anchor is the
partitioning prefix. Every window-length repeat contains an anchor at the same offset in each occurrence, so its
occurrences share a deep internal node. The node's depth gives the match length to the right, and the short left context
stored with each leaf gives the match length to the left.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadwright.llm.stretches import (
    MAX_GROUP_SIZE,
    SHARD_BYTES,
    Group,
    RepeatSearch,
    WordUnits,
    anchor_lengths,
)


def remove_repeated_words(
    docs: DataFrame,
    window: int = 35,
    *,
    num_prefix_lengths: int = 3,
    max_suffixes: int = MAX_GROUP_SIZE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once, within or across documents.

    All occurrences are removed, including the first, and matches are computed on the original input. Matching is
    case-sensitive and ignores the type and amount of whitespace. A prefix with more than ``max_suffixes`` suffixes is
    extended through ``num_prefix_lengths`` lengths, up to the full window. These settings and ``shard_bytes`` bound
    task memory and do not affect the result.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word offsets, and
    the remaining ``text`` with its original whitespace. Null text is treated as empty, and long text is never
    truncated. The id does not affect matching and may be null, so duplicate rows count as repeats of each other. Other
    columns are ignored, and empty input returns no rows.
    """
    detector = partial(maximal_repeats, window=window)
    search = RepeatSearch(
        WordUnits,
        anchor_lengths(window, max(2, num_prefix_lengths)),
        detector,
        shard_bytes,
        max_suffixes,
    )
    return search.remove_from(docs).select(
        "doc_id",
        col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        col("kept").cast("string").alias("text"),
    )


class Nodes(NamedTuple):
    """All internal nodes at one depth: the ``leaves`` below them, and each leaf's node id in ``numbers``."""

    depth: int
    leaves: np.ndarray
    numbers: np.ndarray


class Subtrees:
    """A compacted trie over the rows of a matrix, stored as its sorted leaves and branching depths (the LCP array)."""

    def __init__(self, suffixes: np.ndarray):
        self.leaves = np.lexsort(suffixes.T[::-1])
        self.fork_depths = _adjacent_lcp_lengths(suffixes[self.leaves])

    def internal_nodes(self, min_depth: int) -> Iterator[Nodes]:
        """Yield the internal nodes at least ``min_depth`` words below the root, grouped by depth."""
        for depth in np.unique(self.fork_depths[self.fork_depths >= min_depth]):
            node_ids = np.append(0, np.cumsum(self.fork_depths < depth))
            is_branching = np.zeros(node_ids[-1] + 1, bool)
            is_branching[node_ids[1:][self.fork_depths == depth]] = True
            leaf_mask = is_branching[node_ids]
            yield Nodes(int(depth), self.leaves[leaf_mask], node_ids[leaf_mask])


def maximal_repeats(group: Group, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's word span (start, end) covered by maximal repeats of at least ``window`` words."""
    tokens = pc.split_pattern(group.content, " ")
    word_ids = tokens.flatten().dictionary_encode().indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    anchor_offsets = group.lead.astype(np.int64)
    anchor_starts = offsets[:-1] + anchor_offsets
    # Exclude the empty token produced by the trailing space.
    suffix_lengths = offsets[1:] - 1 - anchor_starts
    suffixes = _build_word_matrix(
        word_ids, anchor_starts, suffix_lengths, np.arange(window)
    )
    left_contexts = _build_word_matrix(
        word_ids,
        anchor_starts,
        anchor_offsets,
        -1 - np.arange(anchor_offsets.max() + 1),
    )
    context_ranks = np.argsort(np.lexsort(left_contexts.T[::-1]))

    # A leaf that represents several identical segments acts as an internal node whose depth is its full length.
    left, right = (
        np.where(group.copies > 1, extent, 0)
        for extent in (anchor_offsets, suffix_lengths)
    )
    for depth, leaves, node_ids in Subtrees(suffixes).internal_nodes(
        window - anchor_offsets.max()
    ):
        # With a node's leaves sorted by left context, each leaf's longest left match is with an adjacent leaf.
        leaves = leaves[np.lexsort([context_ranks[leaves], node_ids])]
        context_lcp = np.where(
            np.diff(node_ids) == 0, _adjacent_lcp_lengths(left_contexts[leaves]), 0
        )
        left_extension = np.maximum(
            np.append(context_lcp, 0), np.append(0, context_lcp)
        )
        is_long_enough = left_extension + depth >= window
        np.maximum.at(left, leaves[is_long_enough], left_extension[is_long_enough])
        np.maximum.at(right, leaves[is_long_enough], depth)
    return anchor_offsets - left, anchor_offsets + right


def _build_word_matrix(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build one row of ``lengths`` word ids per start position, padded with a sentinel unique to that row."""
    sentinels = -1 - np.arange(len(starts), dtype=word_ids.dtype)
    in_bounds = np.arange(len(offsets)) < lengths[:, None]
    return np.where(
        in_bounds,
        word_ids.take(starts[:, None] + offsets, mode="clip"),
        sentinels[:, None],
    )


def _adjacent_lcp_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent rows."""
    return np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)
