"""Text extraction from PDF documents.

The built-in reader supports typical report generator output: uncompressed or deflated content streams, with fonts in
a single-byte Latin encoding. It raises an error on unsupported input rather than guessing. For scans, encrypted files
or composite fonts, pass a reader that is backed by a full PDF library.
"""

import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from loadwright.errors import describe_error

PdfReader = Callable[[bytes], list[str]]

_OBJECT_START = re.compile(rb"(?<!\d)(\d+)\s+\d+\s+obj\b")
_ENTRIES_END = re.compile(rb"\bstream\r?\n|endobj")
_REFERENCE = re.compile(rb"(?<!\d)(\d+)\s+\d+\s+R\b")
_LITERAL = rb"\((?P<literal>(?:\\.|[^\\()]|\((?:\\.|[^\\()])*\))*)\)?"
_TOKEN = re.compile(
    _LITERAL + rb"|<(?P<hex>[0-9A-Fa-f\s]*)>|%[^\r\n]*"
    rb"|/[^\s/\[\]()<>]*|(?P<number>[-+]?\d*\.?\d+)|(?P<operator>[A-Za-z*'\"]+)",
    re.S,
)
_STRING_OR_XOBJECT = re.compile(
    _LITERAL + rb"|/(?P<drawn>[^\s/\[\]()<>]+)\s+Do\b", re.S
)
_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.S)
_ESCAPE_SEQUENCES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}

# Minimum gap within a text run that counts as a word break, in thousandths of the font size.
_WORD_GAP = 200


def read_text_layer(document: bytes) -> list[str]:
    """Return the text of each page, in reading order."""
    objects = dict(_iter_objects(document))
    roots = _find_references(document, b"Root")
    if not roots or roots[-1] not in objects:
        raise ValueError(
            "no document catalog: not a PDF, cut off, or stored in object streams"
        )
    if _find_references(document, b"Encrypt") or any(
        b"/Type0" in entries for entries, _ in objects.values()
    ):
        raise ValueError("encrypted files and composite fonts need a full PDF reader")

    pages = []
    stack = _find_references(objects[roots[-1]][0], b"Pages")
    while stack:
        entries, _ = objects.pop(stack.pop())
        if b"/Kids" in entries:
            stack.extend(reversed(_find_references(entries, b"Kids")))
        else:
            pages.append(_extract_content_text(_get_page_content(objects, entries)))
    return pages


def extract_pdf_pages(document: Column, reader: PdfReader = read_text_layer) -> Column:
    """Return a struct of ``pages`` (the text of each page) and ``error`` (set if extraction fails)."""

    def read_pages(documents: pa.Array) -> pa.Array:
        results = []
        for content in documents.to_pylist():
            try:
                results.append({"pages": reader(content or b"")})
            except Exception as error:
                results.append({"error": describe_error(error)})
        return pa.array(
            results, pa.struct({"pages": pa.list_(pa.string()), "error": pa.string()})
        )

    return arrow_udf(read_pages, "struct<pages: array<string>, error: string>")(
        document
    )


def _iter_objects(document: bytes) -> Iterator[tuple[int, tuple[bytes, bytes]]]:
    """Yield each object's number, entries and stream in a single pass, even if the document is corrupt."""
    position = 0
    while start := _OBJECT_START.search(document, position):
        end = _ENTRIES_END.search(document, start.end())
        if end is None:
            return
        position = (
            end.end() if end[0] == b"endobj" else document.find(b"endstream", end.end())
        )
        if position < 0:
            return
        yield int(start[1]), (
            document[start.end() : end.start()],
            document[end.end() : position],
        )


def _get_page_content(objects: dict[int, tuple[bytes, bytes]], page: bytes) -> bytes:
    """Concatenate a page's content streams, inlining each form XObject where it is drawn."""

    def read_stream(object_id: int) -> bytes:
        entries, data = objects[object_id]
        if entries.lstrip().startswith(b"["):
            return b"\n".join(
                read_stream(int(reference)) for reference in _REFERENCE.findall(entries)
            )
        return zlib.decompress(data) if b"/Filter" in entries else data

    def inline_forms(content: bytes, resources: bytes) -> bytes:
        for key in (b"Resources", b"XObject"):
            resources += b"".join(
                objects[object_id][0] for object_id in _find_references(resources, key)
            )

        def expand_xobject(token: re.Match) -> bytes:
            if token["drawn"] is None:
                return token[0]
            if not (
                object_ids := _find_references(
                    resources, re.escape(token["drawn"]) + rb"(?=\s)"
                )
            ):
                raise ValueError(
                    "a page draws an object that only a full PDF reader can find"
                )
            entries = objects[object_ids[0]][0]
            return (
                inline_forms(read_stream(object_ids[0]), entries + resources)
                if b"/Form" in entries
                else b""
            )

        return (
            _STRING_OR_XOBJECT.sub(expand_xobject, content)
            if b"Do" in content
            else content
        )

    return inline_forms(
        b"\n".join(map(read_stream, _find_references(page, b"Contents"))), page
    )


def _find_references(entries: bytes, name: bytes) -> list[int]:
    values = re.findall(rb"/" + name + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", entries)
    return [
        int(object_id) for value in values for object_id in _REFERENCE.findall(value)
    ]


def _extract_content_text(content: bytes) -> str:
    lines, operands = [b""], []
    for token in _TOKEN.finditer(content):
        if token.lastgroup != "operator":
            operands.append(token)
            continue
        operator = token["operator"]
        if operator in (b"Td", b"TD") and float(operands[-1]["number"]) == 0:
            lines[-1] += b" "
        elif operator in (b"BT", b"Td", b"TD", b"Tm", b"T*", b"'", b'"'):
            lines.append(b"")
        if operator in (b"Tj", b"TJ", b"'", b'"'):
            lines[-1] += b"".join(map(_decode_operand, operands))
        operands = []
    return "\n".join(
        line.decode("cp1252", "replace").strip(" ") for line in lines if line.strip()
    )


def _decode_operand(token: re.Match) -> bytes:
    match token.lastgroup:
        case "literal":
            return _ESCAPE.sub(_unescape, token["literal"])
        case "hex":
            digits = b"".join(token["hex"].split()).decode()
            return bytes.fromhex(digits + "0" * (len(digits) % 2))
        case "number" if float(token["number"]) <= -_WORD_GAP:
            return b" "
    return b""


def _unescape(escape: re.Match) -> bytes:
    code = escape[1]
    return (
        bytes([int(code, 8) & 0xFF])
        if code[:1] in b"01234567"
        else _ESCAPE_SEQUENCES.get(code, code)
    )
