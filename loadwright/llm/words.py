"""Word splitting. Throughout this subpackage, a word is a run of characters delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, regexp_replace, split

from loadwright.llm.arrays import flatten_bytes, hash_slices


def words_of(text: Column) -> Column:
    """Split text into an array of words. Null yields an empty array."""
    return array_remove(split_at_white_space(text), "")


def split_at_white_space(text: Column) -> Column:
    """Split text on each whitespace character, keeping empty strings."""
    # Splitting on a single literal character is much cheaper than a regex match per word.
    return split(regexp_replace(coalesce(text, lit("")), r"[\x09-\x0D]", " "), " ")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges in the concatenated texts.

    Text ``n`` spans bytes ``text_offsets[n]:text_offsets[n + 1]`` and words ``offsets[n]:offsets[n + 1]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        data, text_offsets = flatten_bytes(texts)
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return cls(
            data, text_offsets, starts, lengths, np.searchsorted(starts, text_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.lengths)
