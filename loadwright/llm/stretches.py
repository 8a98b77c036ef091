"""Co-locate all occurrences of a repeated window without shuffling every suffix of the corpus.

A *window* is a fixed number of consecutive *units* (bytes or words) in one document. Every window has an *anchor*: a
substring selected only by the window's content, so equal windows have equal anchors. Adjacent windows usually select
the same anchor (mod-minimizers; Groot Koerkamp and Pibiri, 2024) and are merged into a *segment*, or stretch.

1. Hash-partition the documents into shards of bounded size. This is the only shuffle of the full text.
2. Count the anchors across all shards. A segment whose anchor occurs once contains no repeat and is not shuffled.
3. If an anchor is too frequent for one task, select longer anchors for its windows and count those in turn. The
   longest anchor is the window itself, whose occurrences are all equal.
4. Each shard deduplicates its remaining segments and sends each to its anchor's group, where a suffix array or tree
   finds the repeated span.
5. Each shard applies these responses to all occurrences of its segments.

Hashes are used only to partition segments. Repeats are detected by comparing the actual bytes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from loadwright.errors import ConfigurationError
from loadwright.llm import parcels as post
from loadwright.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    dictionary_encode_slices,
    hash_slices,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
)
from loadwright.llm.words import Words
from loadwright.operators.frames import union_all

SHARD_BYTES = 4 * 2**20
MAX_GROUP_SIZE = 8192

# Anchor selection packs a position into the low 16 bits of a uint32, so a chunk plus a window must fit in that range.
_POSITION_MASK = np.uint32(2**16 - 1)
_CHUNK_SIZE = 2**15
MAX_WINDOW = 2**15

_MIN_GRAM_LENGTH = 4
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)

_SEGMENT_SCHEMA = post.message_schema(
    number="int", content="binary", lead="smallint", copies="int", first_id="bigint"
)
_RESPONSE_SCHEMA = post.message_schema(number="int", start="int", end="int")
_CLEANED_SCHEMA = "doc_id bigint, n_units bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"


class ByteUnits:
    """A byte-level view of a shard's texts."""

    def __init__(self, texts: pa.ChunkedArray):
        self.data, self.offsets = flatten_bytes(texts)
        self.values = self.data

    def byte_positions(self, unit_indices: np.ndarray) -> np.ndarray:
        """Return the byte offset of each given unit in ``data``."""
        return unit_indices

    def without(
        self, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return the texts with the given sorted byte spans removed."""
        return _remove_spans(self.data, self.offsets, doc_indices, starts, ends)


class WordUnits:
    """A word-level view of a shard's texts. Each word in ``data`` is followed by a single space."""

    def __init__(self, texts: pa.ChunkedArray):
        self._words = words = Words.of(texts)
        self._positions = lengths_to_offsets(words.lengths + 1)
        self.offsets = words.offsets
        self.values = words.hashes()
        is_word_byte = np.ones(self._positions[-1], bool)
        is_word_byte[self._positions[1:] - 1] = False
        self.data = np.full(len(is_word_byte), ord(" "), np.uint8)
        self.data[is_word_byte] = words.data[
            _build_span_mask(
                len(words.data), words.starts, words.starts + words.lengths
            )
        ]

    def byte_positions(self, unit_indices: np.ndarray) -> np.ndarray:
        """Return the byte offset of each given unit in ``data``."""
        return self._positions[unit_indices]

    def without(
        self, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return the original texts with the given sorted word spans and their trailing whitespace removed."""
        words = self._words
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends],
            words.text_offsets[doc_indices + 1],
        )
        return _remove_spans(
            words.data, words.text_offsets, doc_indices, words.starts[starts], byte_ends
        )


class Group(NamedTuple):
    """The distinct segments compared by one task.

    ``lead`` is the anchor's offset in units, ``copies`` is the number of occurrences in the corpus, and ``first_id`` is
    the smallest id of a document containing the segment.
    """

    content: pa.Array
    lead: np.ndarray
    copies: np.ndarray
    first_id: np.ndarray

    @classmethod
    def merged(
        cls,
        content: pa.Array,
        segment_indices: np.ndarray,
        anchor_offsets: np.ndarray,
        counts: np.ndarray | None,
        doc_ids: np.ndarray,
    ) -> "Group":
        """Aggregate occurrences into a group. ``segment_indices`` maps each occurrence to its entry in ``content``."""
        merged_offsets = np.zeros(len(content), np.int16)
        first_id = np.full(len(content), np.iinfo(np.int64).max)
        merged_offsets[segment_indices] = anchor_offsets
        np.minimum.at(first_id, segment_indices, doc_ids)
        return cls(
            content, merged_offsets, np.bincount(segment_indices, counts), first_id
        )


# Returns the start and end, in units, of the span to remove from each segment's first document; equal if there is none.
RepeatDetector = Callable[[Group], tuple[np.ndarray, np.ndarray]]


class _Stretches(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    leads: np.ndarray
    keys: np.ndarray

    def where(self, mask: np.ndarray) -> "_Stretches":
        return _Stretches(*(values[mask] for values in self))


@dataclass(frozen=True)
class RepeatSearch:
    """A distributed search for repeated windows. ``anchor_lengths`` is ascending and ends with the window length.

    ``shard_bytes`` is the mean size of the text a task holds in memory, and ``max_group`` is the maximum number of
    segments that may share an anchor before a longer anchor splits them. Neither affects the result.
    """

    units: type[ByteUnits] | type[WordUnits]
    anchor_lengths: tuple[int, ...]
    judge: RepeatDetector
    shard_bytes: int = SHARD_BYTES
    max_group: int = MAX_GROUP_SIZE

    def remove_from(self, docs: DataFrame) -> DataFrame:
        """Remove repeats; return each row's ``doc_id``, ``n_units``, ``n_removed``, removed ``spans`` and ``kept`` bytes."""
        texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
        num_shards = math.ceil(
            (texts.agg(F.sum(octet_length("text"))).first()[0] or 1) / self.shard_bytes
        )
        shard_id = pmod(xxhash64("doc_id", "text"), lit(num_shards)).cast("int")

        def group_by_shard() -> GroupedData:
            # Every step groups the same rows by the same key, so Spark shuffles them once and reuses that exchange.
            return texts.withColumn("shard", shard_id).groupBy("shard")

        def map_shards(
            message_dfs: list[DataFrame],
            func: Callable[[_Shard], pa.Table],
            schema: str,
        ) -> DataFrame:
            if not message_dfs:
                return group_by_shard().applyInArrow(
                    lambda rows: func(_Shard(self, num_shards, rows, None)), schema
                )
            cogrouped = group_by_shard().cogroup(
                union_all(message_dfs).groupBy("address")
            )
            return cogrouped.applyInArrow(
                lambda rows, messages: func(_Shard(self, num_shards, rows, messages)),
                schema,
            )

        global_counts: list[DataFrame] = []
        for level in range(max(1, len(self.anchor_lengths) - 1)):
            local_counts = map_shards(
                global_counts,
                lambda shard, level=level: shard.tally(level),
                post.COUNT_MESSAGE_SCHEMA,
            )
            global_counts.append(
                post.aggregate_duplicate_counts(local_counts).withColumn(
                    "level", lit(level)
                )
            )
        segments = map_shards(global_counts, _Shard.send, _SEGMENT_SCHEMA)
        responses = segments.groupBy("address").applyInArrow(
            lambda messages: self._answer(messages), _RESPONSE_SCHEMA
        )
        return map_shards([*global_counts, responses], _Shard.clean, _CLEANED_SCHEMA)

    def _answer(self, messages: pa.Table) -> pa.Table:
        """Detect repeats in one group and send each shard the span to remove from its first document with each segment."""
        content = (
            pc.list_flatten(messages["content"]).combine_chunks().dictionary_encode()
        )
        segment_indices = content.indices.to_numpy()
        anchor_offsets, counts, doc_ids = (
            post.unpack(messages, name) for name in ("lead", "copies", "first_id")
        )
        group = Group.merged(
            content.dictionary, segment_indices, anchor_offsets, counts, doc_ids
        )
        starts, ends = _propagate_spans(
            group, segment_indices, doc_ids, *self.judge(group)
        )
        repeat_indices = np.flatnonzero(starts < ends)
        responses = {
            "number": post.unpack(messages, "number"),
            "start": starts,
            "end": ends,
        }
        columns = {
            name: values[repeat_indices].astype(np.int32)
            for name, values in responses.items()
        }
        return post.pack(
            messages["address"][0].as_py(),
            post.get_sender_ids(messages, "number")[repeat_indices],
            **columns,
        )


def anchor_lengths(window: int, count: int) -> tuple[int, ...]:
    """Return up to ``count`` lengths, from just over half the window (where anchors are sparsest) to the full window."""
    if not 1 <= window <= MAX_WINDOW:
        raise ConfigurationError(
            f"the window must be between 1 and {MAX_WINDOW}, not {window}"
        )
    lengths = np.linspace(min(window // 2 + 3, window), window, count)
    return tuple(sorted({round(length) for length in lengths}))


class _Shard:
    """One shard's documents and incoming messages.

    Rows are sorted so that segment indices are deterministic across steps and task retries.
    """

    def __init__(
        self,
        search: RepeatSearch,
        num_shards: int,
        rows: pa.Table,
        messages: pa.Table | None,
    ):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.search = search
        self.shards = num_shards
        self.parcels = messages
        self.window = search.anchor_lengths[-1]
        self.number = rows["shard"][0].as_py()
        self.ids = rows["doc_id"]
        self.units = search.units(rows["text"])

    def tally(self, level: int) -> pa.Table:
        """Count the anchors at ``level`` for the windows whose shorter anchors were all too frequent."""
        _, pending = self._sort_out(level)
        return post.tally(self.number, self._cut(pending, level).keys)

    def send(self) -> pa.Table:
        """Build the messages that route each distinct candidate segment to its anchor's group."""
        segments, group, segment_indices, _ = self._candidates()
        buckets = np.zeros(len(group.content), np.int64)
        buckets[segment_indices] = post.get_key_buckets(segments.keys)
        records = group._replace(copies=group.copies.astype(np.int32))._asdict()
        return post.pack(
            self.number,
            buckets,
            number=np.arange(len(buckets), dtype=np.int32),
            **records,
        )

    def clean(self) -> pa.Table:
        """Remove the spans reported in the responses from every occurrence of each segment."""
        segments, group, segment_indices, doc_ids = self._candidates()
        responses = np.zeros((2, len(group.content)), np.int64)
        responses[:, post.unpack(self.parcels, "number")] = [
            post.unpack(self.parcels, name) for name in ("start", "end")
        ]
        starts, ends = (
            segments.starts + offsets
            for offsets in _propagate_spans(group, segment_indices, doc_ids, *responses)
        )
        has_repeat = starts < ends
        doc_indices, starts, ends = self._maximal_spans(
            starts[has_repeat], np.minimum(ends, segments.ends)[has_repeat]
        )

        doc_offsets = self.units.offsets[doc_indices]
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self.ids,
                "n_units": np.diff(self.units.offsets),
                "n_removed": np.bincount(
                    doc_indices, ends - starts, len(self.ids)
                ).astype(np.int64),
                "spans": to_list_array(
                    spans,
                    lengths_to_offsets(
                        np.bincount(doc_indices, minlength=len(self.ids))
                    ),
                ),
                "kept": self.units.without(doc_indices, starts, ends),
            }
        )

    def _sort_out(self, num_levels: int) -> tuple[list[_Stretches], np.ndarray]:
        """Return the segments whose anchors occur 2 to ``max_group`` times, and a mask of windows needing a longer one."""
        offsets = self.units.offsets
        size = self.units.offsets[-1]
        pending = _build_span_mask(
            size, offsets[:-1], np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        )
        resolved = []
        for level in range(num_levels):
            segments = self._cut(pending, level)
            global_counts = post.lookup_global_counts(
                segments.keys,
                self.parcels.filter(pc.equal(self.parcels["level"], level)),
            )
            resolved.append(
                segments.where(
                    (global_counts > 1) & (global_counts <= self.search.max_group)
                )
            )
            skewed = segments.where(global_counts > self.search.max_group)
            pending = _build_span_mask(
                size, skewed.starts, skewed.ends - self.window + 1
            )
        return resolved, pending

    def _candidates(self) -> tuple[_Stretches, Group, np.ndarray, np.ndarray]:
        """Return candidate occurrences, their distinct segments, and each occurrence's segment index and document id."""
        last_level = len(self.search.anchor_lengths) - 1
        resolved, pending = self._sort_out(max(1, last_level))
        segments = _Stretches(
            *map(np.concatenate, zip(*resolved, self._cut(pending, last_level)))
        )
        content, segment_indices = dictionary_encode_slices(
            self.units.data, *self._byte_slices(segments.starts, segments.ends)
        )
        doc_ids = self.ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
            self._documents_at(segments.starts)
        ]
        return (
            segments,
            Group.merged(content, segment_indices, segments.leads, None, doc_ids),
            segment_indices,
            doc_ids,
        )

    def _cut(self, window_mask: np.ndarray, level: int) -> _Stretches:
        """Merge adjacent windows in ``window_mask`` that share an anchor into segments."""
        length = self.search.anchor_lengths[level]
        anchor_offsets = np.zeros(len(window_mask), np.int16)
        for start in range(0, len(window_mask), _CHUNK_SIZE):
            if length < self.window and window_mask[start : start + _CHUNK_SIZE].any():
                chunk_anchors = choose_anchors(
                    self.units.values[start : start + _CHUNK_SIZE + self.window - 1],
                    self.window,
                    length,
                )
                anchor_offsets[start : start + len(chunk_anchors)] = chunk_anchors
        same_anchor = np.zeros(len(window_mask) + 1, bool)
        same_anchor[1:-1] = (
            window_mask[1:]
            & window_mask[:-1]
            & (anchor_offsets[1:] == anchor_offsets[:-1] - 1)
        )
        starts = np.flatnonzero(window_mask & ~same_anchor[:-1])
        ends = np.flatnonzero(window_mask & ~same_anchor[1:]) + self.window
        anchor_starts = starts + anchor_offsets[starts]
        hashes = hash_slices(
            self.units.data, *self._byte_slices(anchor_starts, anchor_starts + length)
        )
        return _Stretches(
            starts,
            ends,
            anchor_offsets[starts],
            post.to_count_keys(hashes, self.shards),
        )

    def _maximal_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent spans within each document; return their document indices, starts and ends."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        doc_indices = self._documents_at(starts)
        is_span_start = run_start_mask(doc_indices)
        is_span_start[1:] |= starts[1:] > max_ends[:-1]
        return (
            doc_indices[is_span_start],
            starts[is_span_start],
            max_ends[np.roll(is_span_start, -1)],
        )

    def _documents_at(self, unit_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.units.offsets, unit_indices, "right") - 1

    def _byte_slices(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        byte_starts = self.units.byte_positions(starts)
        return byte_starts, self.units.byte_positions(ends) - byte_starts


def choose_anchors(values: np.ndarray, window: int, length: int) -> np.ndarray:
    """Return the offset of the ``length``-unit anchor within each window of ``values``.

    The offset is the position of the window's minimum-hash n-gram, modulo the number of possible anchor positions.
    """
    num_positions = window - length + 1
    gram_length = min(
        length, _MIN_GRAM_LENGTH + (length - _MIN_GRAM_LENGTH) % num_positions
    )
    units = values.astype(np.uint32)
    hashes = np.zeros(len(units) - gram_length + 1, np.uint32)
    for shift in range(gram_length):
        hashes += units[shift : shift + len(hashes)]
        hashes *= _GRAM_MULTIPLIER
    positions = np.arange(len(hashes), dtype=np.uint32)
    minimizers = (hashes & ~_POSITION_MASK) | positions
    covered = 1
    while shift := min(covered, window - gram_length + 1 - covered):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        covered = covered + shift
    offsets = (minimizers & _POSITION_MASK) - positions[: len(minimizers)]
    return offsets - offsets // num_positions * num_positions


def _propagate_spans(
    group: Group,
    segment_indices: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate each segment's span to its occurrences. After its first document, the whole segment is a repeat."""
    is_later_doc = doc_ids > group.first_id[segment_indices]
    return np.where(is_later_doc, 0, starts[segment_indices]), np.where(
        is_later_doc, 2 * MAX_WINDOW, ends[segment_indices]
    )


def _build_span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside the given sorted, disjoint spans."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) & 1 == 1, np.diff(boundaries))


def _remove_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    removed_counts = np.bincount(doc_indices, ends - starts, len(offsets) - 1).astype(
        np.int64
    )
    return to_binary_array(
        data[~_build_span_mask(len(data), starts, ends)],
        offsets - lengths_to_offsets(removed_counts),
    )
