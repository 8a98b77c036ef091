"""Deduplicate byte substrings across documents with blockwise suffix arrays, keeping them in the earliest document.

``stretches`` partitions candidate segments so that equal substrings end up in the same group. Each group's suffix array
is built one bucket at a time (Kärkkäinen, 2007). Suffixes are compared directly for one period of a difference cover,
and remaining ties are broken by the precomputed ranks of the difference cover sample. Equal substrings are then
adjacent in the array.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from loadwright.llm.arrays import (
    flatten_bytes,
    read_unaligned_numbers,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from loadwright.llm.stretches import (
    MAX_GROUP_SIZE,
    SHARD_BYTES,
    ByteUnits,
    Group,
    RepeatSearch,
    anchor_lengths,
)

# A minimum difference cover modulo 32: every residue is the difference of two of its members.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

BUCKET_SUFFIXES = 2**16

_DIGIT_BYTES = 4
_SPLITTER_SAMPLE = 63


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    *,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    max_group: int = MAX_GROUP_SIZE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also occurs in a document with a smaller id.

    The first document containing a substring keeps all its occurrences. Matches never cross document boundaries and are
    computed on the original input. The keyword-only arguments bound task memory and do not affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the
    ``kept`` bytes, which are binary because a span may split a multi-byte character. Null text is treated as empty, and
    long text is never truncated. Null ids sort last. Rows with the same id are not deduplicated against each other.
    Other columns are ignored, and empty input returns no rows.
    """
    detector = partial(seen_earlier, length=min_length, bucket_suffixes=bucket_suffixes)
    search = RepeatSearch(
        ByteUnits, anchor_lengths(min_length, 2), detector, shard_bytes, max_group
    )
    return search.remove_from(docs).withColumnRenamed("n_units", "n_bytes")


def seen_earlier(
    group: Group, length: int, bucket_suffixes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's byte span (start, end) covered by substrings that occur before its first document."""
    text, offsets = flatten_bytes(group.content)
    sizes = np.diff(offsets)
    sorter = SuffixSorter(text)
    suffix_array, is_run_start = [], []
    for bucket in sorter.sorted_buckets(
        concat_ranges(offsets[:-1], sizes - length + 1), bucket_suffixes
    ):
        predecessors = np.append(
            suffix_array[-1][-1] if suffix_array else bucket[0], bucket[:-1]
        )
        is_run_start.append(sorter.compare_prefixes(bucket, predecessors, length) != 0)
        suffix_array.append(bucket)
    is_run_start[0][0] = True

    suffixes = np.concatenate(suffix_array)
    run_starts = np.flatnonzero(np.concatenate(is_run_start))
    segment_indices = segment_ids(sizes)[suffixes]
    doc_ids = group.first_id[segment_indices]
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, run_starts),
        np.diff(run_starts, append=len(doc_ids)),
    )
    segment_indices = segment_indices[is_duplicate]
    match_offsets = suffixes[is_duplicate] - offsets[segment_indices]
    # Every window in a segment contains its anchor, so the duplicates form one contiguous span.
    starts, ends = sizes.copy(), np.zeros_like(sizes)
    np.minimum.at(starts, segment_indices, match_offsets)
    np.maximum.at(ends, segment_indices, match_offsets + length)
    return np.minimum(starts, ends), ends


class SuffixSorter:
    """Sorts any subset of a text's suffixes, using working memory for the difference cover sample and one bucket."""

    def __init__(self, text: np.ndarray):
        self._digits = read_unaligned_numbers(text, f">u{_DIGIT_BYTES}", PERIOD)
        residues = np.arange(PERIOD)
        self._cover_places = np.searchsorted(DIFFERENCE_COVER, residues)
        in_cover = np.isin((residues[:, None] + residues) % PERIOD, DIFFERENCE_COVER)
        self._shifts = (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)
        self._ranks = self._rank_sample(len(text))

    def sorted_buckets(
        self, suffixes: np.ndarray, limit: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``suffixes`` in consecutive buckets of at most ``limit`` entries."""
        stack = [suffixes]
        while stack:
            bucket = stack.pop()
            if len(bucket) <= max(limit, 1):
                yield self._sorted(bucket)
                continue
            sample = self._sorted(bucket[:: max(1, len(bucket) // _SPLITTER_SAMPLE)])
            splitter = np.broadcast_to(sample[len(sample) // 2], bucket.shape)
            comparisons = self.compare_prefixes(bucket, splitter, PERIOD)
            is_tied = comparisons == 0
            comparisons[is_tied] = self._compare_by_cover(
                bucket[is_tied], splitter[is_tied]
            )
            stack += [bucket[comparisons >= 0], bucket[comparisons < 0]]

    def compare_prefixes(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Compare each pair of suffixes by their first ``length`` bytes, returning -1, 0 or 1."""
        comparisons = np.zeros(len(left), np.int8)
        unresolved = np.arange(len(left))
        for depth in range(0, length, _DIGIT_BYTES):
            excess_bits = 8 * max(0, depth + _DIGIT_BYTES - length)
            left_digits, right_digits = (
                self._digits[side + depth].astype(np.int64) >> excess_bits
                for side in (left, right)
            )
            comparisons[unresolved] = np.sign(left_digits - right_digits)
            equal = np.flatnonzero(left_digits == right_digits)
            unresolved, left, right = unresolved[equal], left[equal], right[equal]
        return comparisons

    def _sorted(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all runs of ties at once by sample rank."""
        order = self._ordered_by_period(suffixes)
        rng = np.random.default_rng(0)
        while order.has_ties():
            order.refine(
                lambda tied: 1 + self._compare_by_cover(tied, order.random_members(rng))
            )
        return order.suffixes

    def _ordered_by_period(self, suffixes: np.ndarray) -> "_PartialOrder":
        order = _PartialOrder(suffixes)
        for depth in range(0, PERIOD, _DIGIT_BYTES):
            order.refine(lambda tied: self._digits[tied + depth])
        return order

    def _compare_by_cover(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes tied on their first ``PERIOD`` bytes, using the sample ranks at the same offset into both."""
        shifts = self._shifts[left % PERIOD, right % PERIOD]
        return np.sign(
            self._ranks[self._sample_index(left + shifts)]
            - self._ranks[self._sample_index(right + shifts)]
        )

    def _rank_sample(self, size: int) -> np.ndarray:
        """Rank the suffixes in the difference cover sample by prefix doubling.

        Positions past the end of the text get negative ranks that decrease with distance, so a suffix sorts before any
        longer suffix that has it as a prefix.
        """
        sample = (
            np.arange(0, size + PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        ranks = (size - 1 - sample).astype(np.int32)
        order, prefix_length = self._ordered_by_period(sample[sample < size]), PERIOD

        def get_rank_after_prefix(tied: np.ndarray) -> np.ndarray:
            next_positions = tied + prefix_length
            next_ranks = ranks.take(self._sample_index(next_positions), mode="clip")
            return prefix_length + np.where(
                next_positions < size, next_ranks, size - 1 - next_positions
            )

        while True:
            ranks[self._sample_index(order.suffixes)] = np.cumsum(order.opens_run)
            if not order.has_ties():
                return ranks
            order.refine(get_rank_after_prefix)
            prefix_length *= 2

    def _sample_index(self, positions: np.ndarray) -> np.ndarray:
        periods = positions // PERIOD
        return (
            periods * len(DIFFERENCE_COVER)
            + self._cover_places[positions - periods * PERIOD]
        )


class _PartialOrder:
    """Suffixes that are sorted except within runs of ties."""

    def __init__(self, suffixes: np.ndarray):
        self.suffixes = suffixes.copy()
        self.opens_run = np.arange(len(suffixes)) == 0
        self._tied = np.arange(len(suffixes))

    def has_ties(self) -> bool:
        return len(self._tied) > 0

    def refine(self, key: Callable[[np.ndarray], np.ndarray]) -> None:
        """Sort each run by an additional 32-bit key, which is computed only for the tied suffixes."""
        tied = self.suffixes[self._tied]
        keys = (np.cumsum(self.opens_run[self._tied]) << 32) | key(tied)
        order = np.argsort(keys, kind="stable")
        is_run_start = run_start_mask(keys[order])
        self.suffixes[self._tied], self.opens_run[self._tied] = (
            tied[order],
            is_run_start,
        )
        self._tied = self._tied[~(is_run_start & np.roll(is_run_start, -1))]

    def random_members(self, rng: np.random.Generator) -> np.ndarray:
        """Pick one random pivot per run and return it for every tied suffix in that run."""
        run_starts = np.flatnonzero(self.opens_run[self._tied])
        run_lengths = np.diff(run_starts, append=len(self._tied))
        return np.repeat(
            self.suffixes[self._tied[run_starts + rng.integers(run_lengths)]],
            run_lengths,
        )
