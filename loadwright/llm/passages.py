"""Split texts into passages and extract vocabulary-free numeric features for each passage."""

import string

import numpy as np
import pyarrow as pa

from loadwright.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from loadwright.llm.words import Words

# Classes for the byte histogram. An extra catch-all class covers the remaining bytes, mostly whitespace.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    b"|",
    b"#$%&*",
    b"+/<=>@[\\]^_`{}~",
]
_LONGEST_WORD = 16
_WORD_BUCKETS = 64
_REPEAT_MEASURES = 3

NUM_FEATURES = (
    len(_BYTE_CLASSES) + 1 + _LONGEST_WORD + _WORD_BUCKETS + _REPEAT_MEASURES + 1
)


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Each text is split evenly into passages of at most ``passage_words`` words; a text with no words gets one empty
    passage. Features are relative frequencies of byte classes, word lengths, word hashes and repeats, plus length.
    """
    words = Words.of(texts)
    word_counts = np.diff(words.offsets)
    passage_counts = np.maximum(-(-word_counts // passage_words), 1)
    offsets = lengths_to_offsets(passage_counts)
    text_ids = segment_ids(word_counts)
    passage_ids = (
        offsets[text_ids]
        + concat_ranges(0, word_counts)
        * passage_counts[text_ids]
        // word_counts[text_ids]
    )
    passage_sizes = np.bincount(passage_ids, minlength=offsets[-1])[:, None]

    def build_histogram(
        row_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            row_ids * num_bins + bin_ids, minlength=len(passage_sizes) * num_bins
        ).reshape(-1, num_bins)

    hashes = words.hashes()
    trigram_hashes = mix64(
        (hashes * GOLDEN_RATIO + np.roll(hashes, 1)) * GOLDEN_RATIO + np.roll(hashes, 2)
    )
    repeat_masks = [
        ~(run_start_mask(hashes) | run_start_mask(text_ids)),
        _flag_duplicates(hashes, passage_ids, np.ones(len(hashes), bool)),
        _flag_duplicates(trigram_hashes, text_ids, concat_ranges(0, word_counts) >= 2),
    ]
    word_histograms = [
        build_histogram(
            passage_ids, np.minimum(words.lengths, _LONGEST_WORD) - 1, _LONGEST_WORD
        ),
        build_histogram(
            passage_ids,
            (hashes & np.uint64(_WORD_BUCKETS - 1)).view(np.int64),
            _WORD_BUCKETS,
        ),
        *(build_histogram(passage_ids[mask], 0, 1) for mask in repeat_masks),
    ]

    # A passage's byte range runs from its first word to the next passage or the end of its text.
    first_word_idx = np.flatnonzero(run_start_mask(passage_ids))
    starts = words.starts[first_word_idx]
    lengths = (
        np.minimum(
            np.append(starts[1:], len(words.data)),
            words.text_offsets[text_ids[first_word_idx] + 1],
        )
        - starts
    )
    byte_classes = _build_byte_class_table().take(
        words.data[concat_ranges(starts, lengths)]
    )
    byte_counts = build_histogram(
        np.repeat(passage_ids[first_word_idx], lengths),
        byte_classes,
        len(_BYTE_CLASSES) + 1,
    )

    byte_frequencies = byte_counts / np.maximum(
        byte_counts.sum(axis=1, keepdims=True), 1
    )
    features = [
        byte_frequencies,
        np.hstack(word_histograms) / np.maximum(passage_sizes, 1),
        passage_sizes / passage_words,
    ]
    return np.sqrt(np.hstack(features), dtype=np.float32), offsets


def _flag_duplicates(
    hashes: np.ndarray, group_ids: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Flag hashes that occurred earlier in the same group, considering only the positions selected by ``mask``."""
    keys = (hashes + group_ids.view(np.uint64) * GOLDEN_RATIO)[mask]
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[mask] = ~run_start_mask(np.maximum.accumulate(codes))
    return is_duplicate


def _build_byte_class_table() -> np.ndarray:
    table = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES):
        table[list(byte_values)] = class_id
    return table
