"""Cached tokenization built on the ``tokenizers`` library.

Most words in a corpus are repeats. If a tokenizer never merges across word boundaries, texts are split into segments at
those boundaries and the library is only called for segments missing from the worker's cache. This produces the same ids
as tokenizing the whole text, at about a tenth of the cost.
"""

import json
import os
import string
from collections.abc import Iterable
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from loadwright.errors import ConfigurationError
from loadwright.llm.arrays import (
    GOLDEN_RATIO,
    LOW_BYTE_MASKS,
    flatten_bytes,
    dictionary_encode_slices,
    mix64,
    read_unaligned_numbers,
    lengths_to_offsets,
    concat_ranges,
    slices_by_weight,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_DEFINITION_BYTES = 64 * 2**20

# Each worker caches up to 2**SLOT_BITS segments, at about 50 bytes each.
SLOT_BITS = 20

# Normalizers that give the same result on a text and on its segments, and a word pattern that never spans a boundary.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The Latin-1 letters, and a pattern matching the UTF-8 bytes of a word made up only of those letters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = r"^ ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+$"
_CLOSING_PUNCTUATION = b'!"#$%&)*,.:;?'

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\x80\x81\x9a\xc2"

_KEY_WORDS = 3
_MAX_KEY_BYTES = 8 * _KEY_WORDS - 1
_IDS_PER_SLOT = 8
_CHUNK_BYTES = 2**17


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ConfigurationError(
            f"name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


class BroadcastTokenizer:
    """A tokenizer that is read on the driver and broadcast to the executors. Appends ``end_id`` to each text."""

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, slot_bits: int = SLOT_BITS
    ):
        if os.path.getsize(path) > MAX_DEFINITION_BYTES:
            raise ConfigurationError(
                f"{path} is too large to be sent to every executor"
            )
        self.end_id, self.slot_bits = end_id, slot_bits
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of the texts in it. Nulls are treated as empty."""
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        state = self._shared.value
        if "encoder" not in state:
            pa.default_memory_pool().release_unused()
            state["encoder"] = Encoder(state["definition"], self.slot_bits)
        ids, offsets = state["encoder"].encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class Encoder:
    """Encodes batches of texts, caching the token ids of short segments in a fixed-size hash table.

    Each slot holds a segment's bytes and length, and the location of its ids in a shared pool. A new segment goes into
    its hashed slot if that is free, and otherwise overwrites the adjacent one. The cache is cleared when the pool fills.
    """

    def __init__(self, definition: str, slot_bits: int = SLOT_BITS):
        self._slot_bits = slot_bits
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._may_cut = _supports_safe_splitting(json.loads(definition))
        self._spellings = self._learn_spellings() if self._may_cut else None
        self._ignores_case = (
            self._may_cut and self._spellings[ord("A")] == self._spellings[ord("a")]
        )
        self._added = [
            token.content.encode().lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of the texts in it. No special tokens are added."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _find_safe_boundaries(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.diff(boundaries)
        ids = [np.zeros(0, "<u4")]
        counts = np.zeros(len(lengths), np.int64)
        for chunk in slices_by_weight(lengths, _CHUNK_BYTES):
            pool_offsets, counts[chunk] = self._look_up(
                data[boundaries[chunk.start] : boundaries[chunk.stop]], lengths[chunk]
            )
            ids.append(self._pool[concat_ranges(pool_offsets, counts[chunk])])
        return (
            np.concatenate(ids),
            lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pool offsets and token counts of consecutive segments, tokenizing any cache misses."""
        if self._used >= _IDS_PER_SLOT * len(self._table):
            self._forget()
        if self._ignores_case:
            # Lowercase so that case variants share one cache entry. Only added tokens are case-sensitive.
            lowercased = _lowercase_ascii(data)
            data = (
                data
                if any(token in lowercased for token in self._added)
                else np.frombuffer(lowercased, np.uint8)
            )
        starts = lengths_to_offsets(lengths)[:-1]
        keys = _build_cache_keys(data, starts, lengths)
        hashes = mix64(
            (keys[:, 2] * GOLDEN_RATIO + keys[:, 1]) * GOLDEN_RATIO + keys[:, 0]
        )
        slots = (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)
        entries, misses = self._probe(slots, keys)
        entries[misses], second_probe_misses = self._probe(
            slots[misses] ^ 1, keys[misses]
        )
        misses = misses[second_probe_misses]

        segments, segment_indices = dictionary_encode_slices(
            data, starts[misses], lengths[misses]
        )
        entries[misses] = self._tokenize(segments)[segment_indices]
        cacheable = misses[lengths[misses] <= _MAX_KEY_BYTES]
        target_slots, first_indices = np.unique(
            slots[cacheable] ^ (self._table[slots[cacheable], -2] != 0),
            return_index=True,
        )
        self._table[target_slots] = np.column_stack(
            [
                keys[cacheable[first_indices]],
                entries[cacheable[first_indices]].view(np.uint64),
            ]
        )
        return entries >> 32, entries & (2**32 - 1)

    def _probe(
        self, slots: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries in ``slots`` and the indices where the stored key does not match."""
        stored = self._table.take(slots, axis=0)
        is_miss = (
            (stored[:, 0] != keys[:, 0])
            | (stored[:, 1] != keys[:, 1])
            | (stored[:, 2] != keys[:, 2])
        )
        return stored[:, _KEY_WORDS].astype(np.int64), np.flatnonzero(is_miss)

    def _tokenize(self, segments: pa.Array) -> np.ndarray:
        """Tokenize segments, append their ids to the pool and return entries packed as ``(offset << 32) | count``.

        A run of Latin-1 letters is always one word, so it goes directly to the tokenizer's model, five times as fast.
        """
        is_plain = (
            pc.match_substring_regex(segments, _PLAIN_WORD).to_numpy(
                zero_copy_only=False
            )
            & self._may_cut
        )
        entries = np.zeros(len(segments), np.int64)
        if is_plain.any():
            latin1_bytes = (
                b"\n".join(segments.filter(is_plain).to_numpy(False))
                .decode()
                .encode("latin-1")
            )
            pretokenized = (
                self._spellings.take(np.frombuffer(latin1_bytes, np.uint8))
                .tobytes()
                .translate(None, b"\0")
            )
            word_tokens = map(
                self._tokenizer.model.tokenize, pretokenized.decode().split("\n")
            )
            get_id = attrgetter("id")
            entries[is_plain] = self._add_to_pool(
                map(get_id, tokens) for tokens in word_tokens
            )
        texts = [
            segment.decode(errors="replace")
            for segment in segments.filter(~is_plain).to_numpy(False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        entries[~is_plain] = self._add_to_pool(encoding.ids for encoding in encodings)
        return entries

    def _learn_spellings(self) -> np.ndarray:
        """Build a lookup table of the normalized, pre-tokenized UTF-8 for each Latin-1 letter and a leading space."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pretokenize(word: str) -> str:
            return pre_tokenizer.pre_tokenize_str(
                word if normalizer is None else normalizer.normalize_str(word)
            )[0][0]

        char_map = {"\n": "\n", " ": pretokenize(" a").removesuffix("a")} | {
            letter: pretokenize(letter) for letter in _LETTERS
        }
        return np.array([char_map.get(chr(code), "").encode() for code in range(256)])

    def _add_to_pool(self, encoded_segments: Iterable[Iterable[int]]) -> np.ndarray:
        ids, offsets = [], [0]
        for segment_ids in encoded_segments:
            ids += segment_ids
            offsets.append(len(ids))
        pool_offsets = self._used + np.array(offsets)
        if pool_offsets[-1] > len(self._pool):
            self._pool = np.concatenate(
                [
                    self._pool,
                    np.zeros(pool_offsets[-1] - len(self._pool), self._id_type),
                ]
            )
        self._pool[self._used : pool_offsets[-1]], self._used = ids, pool_offsets[-1]
        return (pool_offsets[:-1] << 32) | np.diff(pool_offsets)

    def _forget(self) -> None:
        self._table = np.zeros((2**self._slot_bits, _KEY_WORDS + 1), np.uint64)
        self._pool, self._used = (
            np.zeros(_IDS_PER_SLOT * len(self._table), self._id_type),
            0,
        )


def _lowercase_ascii(data: np.ndarray) -> bytes:
    """Lowercase A-Z in UTF-8 text, unless it has combining marks, which do not compose with some uppercase letters."""
    text = data.tobytes()
    return text if b"\xcc" in text or b"\xcd" in text else text.lower()


def _build_cache_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build a key from each segment's prefix, with its length in the last byte. Oversized segments are never cached."""
    capped_lengths = np.minimum(lengths, _MAX_KEY_BYTES + 1)
    masks = LOW_BYTE_MASKS[
        np.clip(
            np.arange(_MAX_KEY_BYTES + 2)[:, None] - 8 * np.arange(_KEY_WORDS), 0, 8
        )
    ]
    keys = (
        read_unaligned_numbers(data, f"V{8 * _KEY_WORDS}")[starts]
        .view("<u8")
        .reshape(-1, _KEY_WORDS)
    )
    keys &= masks.take(capped_lengths, axis=0)
    keys.view(np.uint8)[:, -1] = capped_lengths
    return keys


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets in UTF-8 text that are guaranteed word boundaries.

    A boundary precedes the first whitespace after a word, punctuation after a letter, or a letter after a lone newline.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[2:-1] < 0x40) + 2
    prev2_byte, prev_byte, byte, next_byte = (
        data[candidates + offset] for offset in (-2, -1, 0, 1)
    )
    after_visible = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~_is_one_of(prev2_byte, _WIDE_SPACE_BYTES)
    )
    is_line_break = (byte == ord("\n")) & after_visible
    # 0xC3 is the lead byte of the Latin-1 letters; exclude the multiplication and division signs in that range.
    after_letter = _is_one_of(prev_byte, string.ascii_letters.encode()) | (
        (prev2_byte == 0xC3) & (prev_byte | 0x20 != 0xB7)
    )
    is_closing_punct = _is_one_of(byte, _CLOSING_PUNCTUATION) & after_letter
    is_boundary[candidates] = (
        ((byte == ord(" ")) & after_visible) | is_line_break | is_closing_punct
    )
    is_boundary[
        candidates[
            is_line_break
            & _is_one_of(next_byte, string.ascii_letters.encode() + b"\xc3")
        ]
        + 1
    ] = True
    return is_boundary


def _is_one_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(byte_values)] = True
    return table.take(data)


def _supports_safe_splitting(definition: dict) -> bool:
    """Return whether splitting a text at safe boundaries is known to leave this tokenizer's output unchanged."""

    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            (definition[component].get(steps_key) or [definition[component]])
            if definition.get(component)
            else []
        )

    first, *rest = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    is_byte_level = first.get("type") == "ByteLevel" and first.get("use_regex", True)
    is_word_split = first == {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        (is_byte_level or is_word_split)
        and all(step["type"] == "ByteLevel" for step in rest)
        and not any(step.get("add_prefix_space") for step in [first, *rest])
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(_is_split_safe_token, definition.get("added_tokens", [])))
    )


def _is_split_safe_token(added_token: dict) -> bool:
    depends_on_context = any(
        added_token[option]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )
    padded = np.frombuffer(f" {added_token['content']} ".encode(), np.uint8)
    return not depends_on_context and not _find_safe_boundaries(padded).any()
