"""Pack tokenized documents into training windows using sum-of-squares bin packing (Csirik et al., 2006).

Each task packs its partition in a single streaming pass, so there is no shuffle and every text is tokenized once.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from loadwright.errors import ConfigurationError
from loadwright.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    split_text_batches,
)
from loadwright.llm.tokens import BroadcastTokenizer

MAX_OPEN_WINDOWS = 4096

_SEQUENCE_SCHEMA = (
    "n_tokens bigint, ids binary, "
    "pieces array<struct<doc_id:bigint,start:bigint,length:bigint,doc_tokens:bigint,offset:bigint>>"
)
_TOKENS_PER_BATCH = 2**20
_UNAVAILABLE = 2**30


def pack_documents(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    capacity: int = 1024,
    *,
    top_up: bool = True,
    max_open_windows: int = MAX_OPEN_WINDOWS,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Each document fills as many complete sequences as possible, and the remainder is placed by the sum-of-squares rule.
    Open windows are flushed when the task ends or their number exceeds ``max_open_windows``. With ``top_up``, the least
    full windows are split to fill the others, leaving at most one partial window per flush.

    Returns one row per sequence: a unique ``sequence_id``, ``n_tokens``, the unpadded token ``ids`` as little-endian
    uint32 values, and ``pieces``. Each piece holds ``length`` tokens starting at ``start`` in document ``doc_id``
    (``doc_tokens`` tokens long) and at ``offset`` in the sequence. Null text is treated as empty and yields only the
    end token. Rows with null or duplicate ids are packed too. Other columns are ignored; empty input returns no rows.
    """
    if capacity < 1:
        raise ConfigurationError(f"the capacity must be positive, not {capacity}")

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in split_text_batches(batches):
            tokens, offsets = tokenizer.encode(batch["text"])
            for doc_id, start, end in zip(
                batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
            ):
                yield Piece(doc_id, 0, end - start, tokens[start:end])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = SumOfSquaresPacker(capacity).pack(
            tokenize_documents(batches), top_up, max_open_windows
        )
        while closed_windows := list(
            islice(windows, max(1, _TOKENS_PER_BATCH // capacity))
        ):
            yield _build_sequence_batch(closed_windows)

    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return texts.mapInArrow(pack_partition, _SEQUENCE_SCHEMA).select(
        monotonically_increasing_id().alias("sequence_id"), "*"
    )


class Piece(NamedTuple):
    """A contiguous slice of a document's tokens, beginning at ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "Piece":
        """Return a slice with copied token ids, so that an open window does not keep the whole batch in memory."""
        return Piece(
            self.doc_id, self.start + start, self.doc_tokens, self.ids[start:end].copy()
        )


class SumOfSquaresPacker:
    """Online bin packer that places each piece to minimize the sum of squared open-window counts per fill level.

    This spreads open windows across many fill levels, so most later pieces find an exact fit.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.level_counts = np.zeros(capacity + 1, np.int32)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        self._open = 0
        # Change in the sum of squares when a window leaves or reaches a level. Empty and full windows are excluded.
        self._leaving = np.full(capacity + 1, _UNAVAILABLE, np.int32)
        self._reaching = np.ones(capacity + 1, np.int32)
        self._leaving[0] = self._reaching[capacity] = 0

    def pack(
        self, documents: Iterable[Piece], top_up: bool, max_open: int
    ) -> Iterator[list[Piece]]:
        """Pack documents into windows, yielding each window as soon as it is closed."""
        for document in documents:
            for start in range(0, len(document.ids), self.capacity):
                if full_window := self.place(
                    document.part(start, start + self.capacity)
                ):
                    yield full_window
            if self._open > max_open:
                yield from self._close_all(top_up)
        yield from self._close_all(top_up)

    def place(self, piece: Piece) -> list[Piece] | None:
        """Place a piece, breaking ties by highest fill level, and return its window if it is now full."""
        size = len(piece.ids)
        if size == self.capacity:
            return [piece]
        max_level = self.capacity - size
        level = max_level - int(
            (self._leaving[max_level::-1] + self._reaching[: size - 1 : -1]).argmin()
        )
        window = self._take(level) if level else []
        window.append(piece)
        if level == max_level:
            return window
        self._windows[level + size].append(window)
        self._recount(level + size, 1)
        return None

    def _close_all(self, top_up: bool) -> Iterator[list[Piece]]:
        levels = np.repeat(np.arange(self.capacity + 1), self.level_counts).tolist()
        windows = deque(self._take(level) for level in levels)
        while windows:
            fullest_window = windows.pop()
            remaining_capacity = self.capacity - sum(
                len(piece.ids) for piece in fullest_window
            )
            while top_up and remaining_capacity and windows:
                piece = windows[0].pop()
                if len(piece.ids) > remaining_capacity:
                    windows[0].append(piece.part(remaining_capacity))
                elif not windows[0]:
                    windows.popleft()
                fullest_window.append(piece.part(0, remaining_capacity))
                remaining_capacity -= len(fullest_window[-1].ids)
            yield fullest_window

    def _take(self, level: int) -> list[Piece]:
        self._recount(level, -1)
        return self._windows[level].pop()

    def _recount(self, level: int, delta: int) -> None:
        self._open += delta
        self.level_counts[level] = count = int(self.level_counts[level]) + delta
        self._leaving[level] = 1 - 2 * count if count else _UNAVAILABLE
        self._reaching[level] = 1 + 2 * count


def _build_sequence_batch(windows: list[list[Piece]]) -> pa.RecordBatch:
    doc_ids, starts, doc_tokens, ids = zip(
        *(piece for window in windows for piece in window)
    )
    lengths = np.array([len(tokens) for tokens in ids])
    piece_counts = np.array([len(window) for window in windows])
    piece_offsets = lengths_to_offsets(lengths)
    list_offsets = lengths_to_offsets(piece_counts)
    window_offsets = piece_offsets[list_offsets]
    offsets = piece_offsets[:-1] - np.repeat(window_offsets[:-1], piece_counts)
    fields = {
        "doc_id": doc_ids,
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens,
        "offset": offsets,
    }
    pieces = pa.StructArray.from_arrays(
        [pa.array(values, pa.int64()) for values in fields.values()], list(fields)
    )
    return pa.record_batch(
        {
            "n_tokens": np.diff(window_offsets),
            "ids": to_binary_array(np.concatenate(ids), window_offsets),
            "pieces": to_list_array(pieces, list_offsets),
        }
    )
