"""Vectorized NumPy and Arrow helpers for processing text within a partition."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in slices of about this size, so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 2**20

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def slices_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Group all items into consecutive slices totalling about ``target_weight`` each, without splitting an item."""
    bounds = [
        *np.flatnonzero(
            run_start_mask(lengths_to_offsets(weights)[:-1] // target_weight)
        ).tolist(),
        len(weights),
    ]
    return map(slice, bounds, bounds[1:])


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``SLICE_BYTES`` in its ``text`` column."""
    for batch in batches:
        for row_slice in slices_by_weight(byte_lengths(batch["text"]), SLICE_BYTES):
            yield batch[row_slice]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte array of all values and their offsets into it. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the bytes of each segment of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def dictionary_encode_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode slices of ``data``, returning the distinct byte strings and each slice's index into them.

    Slices are copied in small batches, so a frequent string is not held in memory once per occurrence.
    """
    dictionaries = [pa.array([], pa.binary())]
    indices = [np.zeros(0, np.int32)]
    index_offset = 0
    for batch in slices_by_weight(lengths, SLICE_BYTES):
        encoded = to_binary_array(
            data[concat_ranges(starts[batch], lengths[batch])],
            lengths_to_offsets(lengths[batch]),
        ).dictionary_encode()
        dictionaries.append(encoded.dictionary)
        indices.append(encoded.indices.to_numpy() + index_offset)
        index_offset += len(encoded.dictionary)
    merged = pa.concat_arrays(dictionaries).dictionary_encode()
    return merged.dictionary, merged.indices.to_numpy()[np.concatenate(indices)]


def read_unaligned_numbers(
    data: np.ndarray, dtype: str, padding: int = 0
) -> np.ndarray:
    """Read a ``dtype`` value at every byte offset from 0 through ``len(data) + padding``, zero-padding the end."""
    padded = np.concatenate(
        [data, np.zeros(padding + np.dtype(dtype).itemsize, np.uint8)]
    )
    return np.ndarray(len(data) + padding + 1, dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit integers, so that every output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each slice of the byte array ``data``. Slices must be non-empty."""
    uint64_view = read_unaligned_numbers(data, "<u8")
    hashes = np.empty(len(starts), np.uint64)
    for batch in slices_by_weight(lengths, SLICE_BYTES // 8):
        sizes = lengths[batch]
        chunk_counts = (sizes + 7) >> 3
        last_indices = np.cumsum(chunk_counts) - 1
        positions = concat_ranges(0, chunk_counts)
        chunks = uint64_view[np.repeat(starts[batch], chunk_counts) + 8 * positions]
        chunks[last_indices] &= LOW_BYTE_MASKS[sizes - 8 * (chunk_counts - 1)]
        prefix_sums = np.cumsum(
            mix64(chunks + (positions + 1).view(np.uint64) * GOLDEN_RATIO)
        )[last_indices]
        hashes[batch] = mix64(
            np.diff(prefix_sums, prepend=np.uint64(0)) + sizes.astype(np.uint64)
        )
    return hashes
