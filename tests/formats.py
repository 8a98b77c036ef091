"""Minimal pure-Python Avro and PDF helpers for building test inputs and verifying results."""

import io
import json
import zlib
from collections.abc import Sequence
from typing import Any


def avro_long(number: int) -> bytes:
    zigzag = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def avro_string(text: str | bytes) -> bytes:
    raw = text.encode() if isinstance(text, str) else text
    return avro_long(len(raw)) + raw


def framed(schema_id: int, record: bytes) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big") + record


def record_schema(**fields: Any) -> str:
    field_specs = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": "Example", "fields": field_specs})


def read_flat_record(record: bytes | None, schema_json: str) -> dict[str, Any] | None:
    """Decode a flat Avro record of strings, integers, booleans and unions, or return None if it is malformed."""
    stream = io.BytesIO(record or b"")

    def read_bytes(count: int) -> bytes:
        require(0 <= count <= len(record or b"") - stream.tell())
        return stream.read(count)

    def read_value(avro_type: Any) -> Any:
        if isinstance(avro_type, list):
            branch_index = read_value("long")
            require(0 <= branch_index < len(avro_type))
            return read_value(avro_type[branch_index])
        if avro_type == "string":
            return read_bytes(read_value("long")).decode()
        if avro_type == "boolean":
            require((flag := read_bytes(1)[0]) < 2)
            return bool(flag)
        if avro_type == "null":
            return None
        zigzag = shift = 0
        while (byte := read_bytes(1)[0]) > 0x7F:
            zigzag = zigzag | (byte & 0x7F) << shift
            shift = shift + 7
        zigzag |= byte << shift
        require(shift < 70 and zigzag < 2 ** (32 if avro_type == "int" else 64))
        return (zigzag >> 1) ^ -(zigzag & 1)

    try:
        return {
            field["name"]: read_value(field["type"])
            for field in json.loads(schema_json)["fields"]
        }
    except ValueError:
        return None


def require(condition: bool) -> None:
    if not condition:
        raise ValueError("invalid record")


def build_pdf(contents: Sequence[bytes], deflate: bool = False) -> bytes:
    """Build a PDF with one page per content stream. Objects are written in reverse page order."""
    objects = {1: b"<</Type/Catalog/Pages 2 0 R>>"}
    page_ids = range(3, 3 + 2 * len(contents), 2)
    objects[2] = b"<</Type/Pages/Kids[%b]/Count %d>>" % (
        b" ".join(b"%d 0 R" % page_id for page_id in page_ids),
        len(page_ids),
    )
    for page_id, content in zip(page_ids, contents):
        data, stream_filter = (
            (zlib.compress(content), b"/Filter/FlateDecode")
            if deflate
            else (content, b"")
        )
        objects[page_id] = b"<</Type/Page/Parent 2 0 R/Contents %d 0 R>>" % (
            page_id + 1
        )
        objects[page_id + 1] = b"<</Length %d%b>>\nstream\n%b\nendstream" % (
            len(data),
            stream_filter,
            data,
        )
    body = b"".join(
        b"%d 0 obj\n%b\nendobj\n" % entry for entry in reversed(objects.items())
    )
    return b"%PDF-1.4\n" + body + b"trailer\n<</Root 1 0 R>>\n%%EOF\n"
