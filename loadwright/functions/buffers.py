"""Convert between Arrow string or binary arrays and flat NumPy buffers for vectorised processing."""

import numpy as np
import pyarrow as pa


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of ``values`` and its zero-based offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array without UTF-8 validation. Inverse of ``to_byte_buffers`` for non-null values."""
    buffers = pa.py_buffer(pa.array(offsets, pa.int32()).to_numpy()), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
