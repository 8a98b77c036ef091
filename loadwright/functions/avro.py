"""Decode Avro binary records whose writer schema varies by row.

``from_avro`` takes a single constant schema and requires a package that is not bundled with Spark. This module
groups each Arrow batch by schema and vectorises decoding across rows, one field at a time, so the Python overhead
is per field rather than per message.
"""

import json
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat_ws,
    from_json,
    is_valid_utf8,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from loadwright.functions.buffers import to_byte_buffers, to_string_array

_RECORD_SCHEMA = "struct<fields: array<struct<name: string, type: variant>>>"
_FLOAT_LAYOUTS = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}
_QUOTED_TYPES = ("string", "bytes", "fixed", "enum")


def field_names(schema_json: Column) -> Column:
    """Return the field names of a record schema, in order."""
    return from_json(schema_json, _RECORD_SCHEMA)["fields"]["name"]


def field_types(schema_json: Column) -> Column:
    """Return the field types as a JSON array, which is enough for decoding and much smaller than the full schema."""
    return to_json(from_json(schema_json, _RECORD_SCHEMA)["fields"]["type"])


def decode_fields(record: Column, types: Column) -> Column:
    """Decode a record's fields into an array of strings, or null if the record is truncated or invalid.

    Booleans are rendered as ``True`` or ``False``, bytes as hex and nested values as JSON. Trailing bytes after a
    complete record are ignored.
    """
    fields = arrow_udf(_decode_batch, ArrayType(StringType()))(record, types)
    return when(is_valid_utf8(concat_ws(" ", fields)), fields)


def _decode_batch(records: pa.Array, types: pa.Array) -> pa.Array:
    reader = _AvroBatchReader(records)
    schemas = types.dictionary_encode()
    schema_indices = schemas.indices.fill_null(-1).to_numpy()
    groups, decoded = [], []
    for schema_index, types_json in enumerate(schemas.dictionary.to_pylist()):
        rows = np.flatnonzero((schema_indices == schema_index) & reader.valid)
        try:
            fields = [reader.read(schema, rows) for schema in json.loads(types_json)]
        except (LookupError, TypeError, AttributeError):
            # The registry entry is not a valid Avro schema, so all records that use it decode to null.
            continue
        row_major = (
            np.arange(len(fields) * len(rows)).reshape(len(fields), len(rows)).T.ravel()
        )
        values = pa.chunked_array(fields, pa.string()).combine_chunks().take(row_major)
        groups.append(rows)
        decoded.append(
            pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * len(fields), values
            )
        )
    merged = _scatter_groups(groups, decoded, len(records), pa.list_(pa.string()))
    return merged.take(pa.array(np.arange(len(records)), mask=~reader.valid))


def _scatter_groups(
    groups: list[np.ndarray], values: list[pa.Array], size: int, data_type: pa.DataType
) -> pa.Array:
    """Scatter each group's values back to their original positions, leaving all other positions null."""
    positions = np.concatenate([np.empty(0, np.int64), *groups])
    source_indices = np.full(size, -1)
    source_indices[positions] = np.arange(len(positions))
    return (
        pa.chunked_array(values, data_type)
        .combine_chunks()
        .take(pa.array(source_indices, mask=source_indices < 0))
    )


class _AvroBatchReader:
    """Vectorised Avro reader with one cursor per record. Each read advances the given rows by one value."""

    def __init__(self, records: pa.Array):
        data, offsets = to_byte_buffers(records)
        self.data = np.append(data, np.zeros(8, np.uint8))
        self.position = offsets[:-1].copy()
        self.end = offsets[1:]
        self.valid = records.is_valid().to_numpy(zero_copy_only=False)
        self.named_types: dict[str, Any] = {}

    def read(self, schema: Any, rows: np.ndarray, as_json: bool = False) -> pa.Array:
        """Read the next value of each row as a string."""
        if isinstance(schema, dict) and "name" in schema:
            self.named_types[schema["name"].rpartition(".")[2]] = schema
        if isinstance(schema, list):
            union_index = self._index(rows, len(schema))
            groups = [
                np.flatnonzero((union_index == i) & self.valid[rows])
                for i in range(len(schema))
            ]
            values = [
                self.read(branch_schema, rows[group], as_json)
                for branch_schema, group in zip(schema, groups)
            ]
            return _scatter_groups(groups, values, len(rows), pa.string())
        avro_type = str(schema.get("type") if isinstance(schema, dict) else schema)
        if avro_type in ("record", "array", "map"):
            return pa.array(self._nested(avro_type, schema, rows), pa.string())
        if len(rows) and avro_type.rpartition(".")[2] in self.named_types:
            return self.read(
                self.named_types[avro_type.rpartition(".")[2]], rows, as_json
            )
        text = self._scalar(avro_type, schema, rows)
        if as_json and avro_type in _QUOTED_TYPES:
            return pa.array(self._quoted(text, rows), pa.string())
        return pc.ascii_lower(text).fill_null("null") if as_json else text

    def _scalar(self, avro_type: str, schema: Any, rows: np.ndarray) -> pa.Array:
        match avro_type:
            case "string":
                return self._bytes(rows, self._long(rows))
            case "int" | "long":
                number = self._long(rows)
                self._require(
                    rows, (avro_type == "long") | (number == number.astype(np.int32))
                )
                return pa.array(number).cast(pa.string())
            case "boolean":
                flag = self.data[self._advance(rows, 1)]
                self._require(rows, flag <= 1)
                return pc.if_else(flag == 1, "True", "False")
            case "float" | "double":
                dtype = _FLOAT_LAYOUTS[avro_type]
                raw = self.data[
                    self._advance(rows, dtype.itemsize)[:, None]
                    + np.arange(dtype.itemsize)
                ]
                return pa.array(
                    raw.view(dtype).ravel().astype(str).tolist(), pa.string()
                )
            case "bytes" | "fixed":
                raw = self._bytes(
                    rows, self._long(rows) if avro_type == "bytes" else schema["size"]
                )
                return pa.array(
                    [value.hex() for value in raw.view(pa.binary()).to_pylist()],
                    pa.string(),
                )
            case "enum":
                return pa.array(schema["symbols"], pa.string()).take(
                    self._index(rows, len(schema["symbols"]))
                )
        self._require(rows, avro_type == "null")
        return pa.nulls(len(rows), pa.string())

    def _nested(self, avro_type: str, schema: dict, rows: np.ndarray) -> list[str]:
        members: list[list[str]] = [[] for _ in rows]
        if avro_type == "record":
            for field in schema["fields"]:
                for parts, value in zip(
                    members, self.read(field["type"], rows, True).to_pylist()
                ):
                    parts.append(f"{json.dumps(field['name'])}:{value}")
        else:
            for active_indices in self._items(rows):
                active_rows = rows[active_indices]
                keys = (
                    self.read("string", active_rows, True).to_pylist()
                    if avro_type == "map"
                    else None
                )
                values = self.read(
                    schema["values" if avro_type == "map" else "items"],
                    active_rows,
                    True,
                ).to_pylist()
                for i, (row, value) in enumerate(zip(active_indices, values)):
                    members[row].append(f"{keys[i]}:{value}" if keys else str(value))
        open_bracket, close_bracket = "[]" if avro_type == "array" else "{}"
        return [open_bracket + ",".join(parts) + close_bracket for parts in members]

    def _items(self, rows: np.ndarray):
        """Iterate over array or map blocks, yielding the indices into ``rows`` that have another item to read."""
        remaining = np.zeros(len(rows), np.int64)
        active_indices = np.arange(len(rows))
        while True:
            at_header = active_indices[remaining[active_indices] == 0]
            item_count = self._long(rows[at_header])
            self._long(rows[at_header[item_count < 0]])
            remaining[at_header] = np.abs(item_count)
            self._require(
                rows[at_header],
                remaining[at_header] <= (self.end - self.position)[rows[at_header]],
            )
            active_indices = active_indices[
                (remaining[active_indices] > 0) & self.valid[rows[active_indices]]
            ]
            yield active_indices
            if not len(active_indices):
                return
            remaining[active_indices] -= 1

    def _quoted(self, text: pa.Array, rows: np.ndarray) -> list[str]:
        raw = text.view(pa.binary()).to_pylist()
        decoded = [value.decode(errors="replace") for value in raw]
        self._require(
            rows,
            np.array(
                [value.encode() == original for value, original in zip(decoded, raw)],
                bool,
            ),
        )
        return [json.dumps(value, ensure_ascii=False) for value in decoded]

    def _long(self, rows: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(rows), np.uint64)
        active_indices = np.arange(len(rows))
        for shift in range(0, 70, 7):
            byte = self.data[self._advance(rows[active_indices], 1)]
            zigzag[active_indices] |= (byte & 0x7F).astype(np.uint64) << np.uint64(
                shift
            )
            if shift == 63:
                self._require(rows[active_indices], byte <= 1)
            active_indices = active_indices[byte >= 0x80]
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def _index(self, rows: np.ndarray, num_choices: int) -> np.ndarray:
        index = self._long(rows)
        self._require(rows, (index >= 0) & (index < num_choices))
        return np.where(self.valid[rows], index, 0)

    def _bytes(self, rows: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        start = self._advance(rows, lengths)
        consumed = self.position[rows] - start
        offsets = np.append(0, np.cumsum(consumed))
        return to_string_array(
            self.data[
                np.repeat(start - offsets[:-1], consumed) + np.arange(offsets[-1])
            ],
            offsets,
        )

    def _advance(self, rows: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Advance each cursor by ``lengths`` bytes and return the start offsets.

        Rows with a negative length or too few remaining bytes are marked invalid and do not advance.
        """
        start = self.position[rows]
        self._require(rows, (lengths >= 0) & (lengths <= self.end[rows] - start))
        self.position[rows] = start + np.where(self.valid[rows], lengths, 0)
        return start

    def _require(self, rows: np.ndarray, condition: np.ndarray | bool) -> None:
        self.valid[rows] &= condition
