"""Test the knowledge-base jobs against pure-Python reference implementations and output invariants."""

import base64
import hashlib
import json
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, length

from loadwright.plans import knowledge
from loadwright.sources.versioned import VersionedTable
from tests.formats import build_pdf
from tests.support import (
    as_text,
    assert_rows,
    data_files,
    make_object_row,
    parse_strict_json,
)

PDF_DATA_URI_PREFIX = "data:application/pdf;base64,"
DEFAULT_METADATA = {
    "category": "general",
    "subcategory": "general",
    "lob": "",
    "insured": None,
}

# Synthetic documents, PII and model replies, some intentionally malformed.
EDGE_CASE_DOCUMENTS = {
    "x/a.b.txt": "#x\n# \n# second\f|\f \t\r\n\f| a |\r\nimpatient 1900-00-0000\f\f0000-0000 00000000 PATIENT1 a@b.co",
    "x/a.b-metadata.json": '{"category": "", "lob": 7, "insured": "Firm", "filename": "other"}',
    "x/a.b.pdf": b"not a PDF",
    "x/long.txt": b"caf\xe9 " + "🚚".encode() * 4500 + b"\f" + b"a" * 60_000,
    "x/long-metadata.json": '{"category": "form"} trailing',
    "y/long.txt": None,
    "y/long-metadata.json": '["category"]',
}
EDGE_CASE_REPLIES = {
    "nested": 'Here:\n```json\n[{"content": "```json\\n[]\\n```", "type": 1}, "loose", null]\n```\nDone.',
    "unclosed": '```json [{"section": ""}]\n',
    "none": "```json[]```",
    "two": "```json\n[{}]\n```\n```json\n[{}]\n```",
    "object": '{"content": "x"}',
    "unfetched": None,
}


@pytest.fixture
def library(made, sample):
    made.add("stored_objects", sample.objects("docs") + sample.objects("replies"))
    made.add(
        "stored_objects",
        [
            make_object_row("docs", key, body)
            for key, body in EDGE_CASE_DOCUMENTS.items()
        ],
    )
    made.add(
        "stored_objects",
        [
            make_object_row("replies", key, body)
            for key, body in EDGE_CASE_REPLIES.items()
        ],
    )
    return made


def text_pages(tables):
    for file in tables.objects("docs"):
        if file["object_key"].endswith(".txt") and file["body"] is not None:
            for page_no, page in enumerate(as_text(file["body"]).split("\f"), 1):
                yield file["object_key"], page_no, page


def sidecar_metadata(tables):
    bodies = {file["object_key"]: file["body"] for file in tables.objects("docs")}
    for key in bodies:
        if key.endswith((".pdf", ".txt")):
            sidecar_key = key[:-4] + "-metadata.json"
            metadata = parse_strict_json(bodies.get(sidecar_key))
            status = (
                "used"
                if isinstance(metadata, dict)
                else "broken" if sidecar_key in bodies else "none"
            )
            fields = (
                {k: v for k, v in metadata.items() if isinstance(v, str)}
                if status == "used"
                else {}
            )
            yield key, key.rpartition("/")[2], status, *(
                fields.get(k, default) for k, default in DEFAULT_METADATA.items()
            )


def test_document_sidecar_metadata(spark, library):
    assert_rows(
        knowledge.document_sidecar_metadata(spark, library.path),
        sidecar_metadata(library),
    )


def test_page_security_tags(spark, library):
    tag_patterns = {
        "PII": r"(?<![\w.-])[\w.-]+@[\w.-]+\.[a-zA-Z]{2,}|(?<!\d)\d\d\d-\d\d-\d\d\d\d(?!\d)",
        "PCI": r"(?<!\d)\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?!\d)",
        "PHI": r"(?<![a-z])(patient|diagnosis)(?![a-z])",
    }
    expected = []
    for key, page_no, page in text_pages(library):
        lines = page.split("\n")
        heading = next((line[2:] for line in lines if line.startswith("# ")), None)
        content_type = (
            "table"
            if any(line.startswith("|") and line.endswith("|") for line in lines)
            else "text"
        )
        tags = [
            tag
            for tag, pattern in tag_patterns.items()
            if re.search(pattern, page, re.ASCII | re.IGNORECASE)
        ]
        expected.append((key, page_no, heading, content_type, tags))
    assert_rows(knowledge.page_security_tags(spark, library.path), expected)


def parse_reply_sections(tables):
    for file in tables.objects("replies"):
        payload = as_text(file["body"])
        if "```json" in payload:
            payload = payload.split("```json", 1)[1].rsplit("```", 1)[0]
        sections = parse_strict_json(payload.strip())
        if not isinstance(sections, list):
            yield file["object_key"], 0, False, None, None, None, None
            continue
        for section_no, section in enumerate(sections, 1):
            fields = section if isinstance(section, dict) else {}
            values = map(fields.get, ("content", "type", "section", "security"))
            yield file["object_key"], section_no, True, *(
                value if isinstance(value, str) else None for value in values
            )


def test_model_reply_sections(spark, library):
    assert_rows(
        knowledge.model_reply_sections(spark, library.path),
        parse_reply_sections(library),
    )


def test_section_vector_load(spark, library, out):
    # Synthetic replies for one document whose page numbers sort differently as strings and as integers.
    replies = {
        10: '[{"content": "c"}]',
        9: '[{"content": "a"}, {"content": " "}, {"content": "b", "security": "PII"}]',
    }
    library.add(
        "stored_objects",
        [
            make_object_row("replies", f"x-page-1-page-{n}.md", text)
            for n, text in replies.items()
        ],
    )
    sections_by_document = defaultdict(list)
    unusable_count = 0
    for (
        key,
        section_no,
        _,
        content,
        content_type,
        heading,
        security,
    ) in parse_reply_sections(library):
        document, separator, page = key.removesuffix(".md").rpartition("-page-")
        if separator and (content or "").strip():
            tags = (security or "").replace(",", " ").split()
            sections_by_document[document].append(
                (int(page), section_no, content, content_type, heading, tags)
            )
        else:
            unusable_count += 1
    expected = [
        (document, page, chunk_no, *rest)
        for document, sections in sections_by_document.items()
        for chunk_no, (page, _, *rest) in enumerate(sorted(sections), 1)
    ]
    for _ in range(2):
        chunks = knowledge.section_vector_load(spark, library.path, str(out))
        assert_rows(
            chunks.where("size(embedding) = 64").drop("chunk_id", "embedding"), expected
        )
    assert chunks.select("chunk_id").distinct().count() == len(expected)
    assert spark.read.parquet(f"{out}/sections/usable=false").count() == unusable_count


def test_document_vector_load(spark, library, out):
    categories = {row[0]: row[3] for row in sidecar_metadata(library)}
    pages = knowledge.document_vector_load(spark, library.path, str(out)).collect()
    expected = [
        (key, n, page, categories[key])
        for key, n, page in text_pages(library)
        if page.strip(" \t\r\n")
    ]
    assert_rows([page[:4] for page in pages], expected)
    for page in pages:
        assert sum(page.chunk_lengths) == len(page.page_text) and page.dimensions == 64
        assert (
            max(page.chunk_lengths) <= 2000
            and min(page.chunk_lengths[:-1], default=512) >= 512
        )
    ids = [chunk_id for page in pages for chunk_id in page.chunk_ids]
    assert len(set(ids)) == len(ids)
    catalog = {
        row.object_key: row[1:3]
        for row in VersionedTable(spark, f"{out}/catalog").read().collect()
    }
    assert catalog["x/a.b.txt"] == (6, 4) and sum(
        chunk_count for _, chunk_count in catalog.values()
    ) == len(ids)
    assert_rows(knowledge.document_vector_load(spark, library.path, str(out)), pages)


def test_reloading_shortened_document_removes_stale_chunks(spark, tmp_path, out):
    def load(dir_name, **files):
        (tmp_path / dir_name).mkdir()
        for stem, text in files.items():
            (tmp_path / dir_name / f"{stem}.txt").write_text(text)
        source = str(tmp_path / dir_name)
        pages = knowledge.document_vector_load(
            spark,
            "",
            str(out),
            source_folder=source,
            embedder=lambda text: array(length(text).cast("float")),
        )
        return pages.select("object_key", "page", "page_text", "dimensions")

    load("first", a="one\ftwo", b="other")
    assert_rows(
        load("second", a="new"), [("a.txt", 1, "new", 1), ("b.txt", 1, "other", 1)]
    )
    assert VersionedTable(spark, f"{out}/vectors").read(1).count() == 3
    assert_rows(
        VersionedTable(spark, f"{out}/catalog").read(),
        [("a.txt", 1, 1, None), ("b.txt", 1, 1, None)],
    )


def test_unreadable_pdf_is_cataloged_with_error(spark, made, out):
    # The second file is intentionally truncated.
    valid_pdf = build_pdf([b"BT (text) Tj ET"])
    made.add(
        "stored_objects",
        [
            make_object_row("docs", "sound.pdf", valid_pdf),
            make_object_row("docs", "cut.pdf", valid_pdf[:40]),
        ],
    )
    loaded = knowledge.pdf_vector_load(spark, made.path, str(out)).selectExpr(
        "object_key", "text", "error IS NULL"
    )
    assert_rows(loaded, [("sound.pdf", "text", True), ("cut.pdf", None, False)])
    catalog = (
        VersionedTable(spark, f"{out}/catalog")
        .read()
        .selectExpr("object_key", "chunks", "error IS NULL")
    )
    assert_rows(catalog, [("sound.pdf", 1, True), ("cut.pdf", 0, False)])


def test_library_page_sections_uses_latest_parseable_reply_per_page(spark, made):
    made.add("document_files", [{"file_id": 1, "file_name": "a.pdf"}])
    # Synthetic model replies, including a refusal and intentionally truncated JSON.
    new_reply = 'Here:\n```json\n[{"content": "new", "type": "text"}, 7]\n```'
    replies = [
        (1, 1, '[{"content": "old"}]'),
        (1, 1, new_reply),
        (1, 1, '[{"content": "cut'),
        (1, 2, "No."),
        (1, 2, None),
    ]
    replies += [(1, 3, "[]"), (2, 1, new_reply)]
    rows = [
        dict(zip(("file_id", "page", "reply"), reply), reply_id=reply_id)
        for reply_id, reply in enumerate(replies)
    ]
    made.add("page_replies", rows[::-1] + rows)
    sections = knowledge.library_page_sections(spark, made.path)
    assert_rows(
        sections.select(
            "file_name", "page", "reply_id", "section_no", "parsed", "content"
        ),
        [
            ("a.pdf", 1, 1, 1, True, "new"),
            ("a.pdf", 1, 1, 2, True, None),
            ("a.pdf", 2, 4, 0, False, None),
        ],
    )


def test_document_chunks(spark, sample, made, out):
    texts = [
        None,
        "",
        " ",
        "a" * 2000,
        "a" * 2001,
        "🚚" * 4100,
        "a" * 510 + " " + "b" * 3000,
        "a" * 511 + "\r" + "b" * 1600,
    ]
    made.add("documents", sample.rows("documents"))
    made.add(
        "documents",
        [{"doc_id": -n, "text": text} for n, text in enumerate(texts * 2, 1)],
    )
    documents = {row["doc_id"]: row for row in made.rows("documents")}
    rows = knowledge.document_chunks(spark, made.path, str(out)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for row in rows:
        text, offset = documents[row.doc_id]["text"] or "", 0
        assert ("".join(row.chunks), row.total_length, row.source) == (
            text,
            len(text),
            documents[row.doc_id]["source"],
        )
        assert all(0 < len(chunk) <= 2000 for chunk in row.chunks) and (
            len(text) > 2000 or len(row.chunks) <= 1
        )
        for chunk in row.chunks[:-1]:
            assert len(chunk) >= 512
            assert chunk[-1] in " \t\r\n" or not set(
                text[offset + 511 : offset + 2000]
            ) & set(" \t\r\n")
            offset += len(chunk)
    chunks = [
        pair for row in rows for pair in zip(row.chunk_ids, row.chunks, strict=True)
    ]
    assert len(dict(chunks)) == len(chunks)
    assert_rows(spark.read.parquet(f"{out}/chunks").select("chunk_id", "text"), chunks)


def same_language_neighbour_rate(documents, vectors):
    labeled_docs = [
        row
        for row in documents
        if row["lang"] is not None and vectors[row["doc_id"]] is not None
    ]
    matrix = np.array([vectors[row["doc_id"]] for row in labeled_docs])
    text_ids = np.unique(
        [hash(row["text"]) for row in labeled_docs], return_inverse=True
    )[1]
    nearest_indices = np.where(
        text_ids[:, None] == text_ids, -2, matrix @ matrix.T
    ).argmax(axis=1)
    return np.mean(
        [
            row["lang"] == labeled_docs[index]["lang"]
            for row, index in zip(labeled_docs, nearest_indices)
        ]
    )


def test_document_embeddings(spark, sample, made, out):
    made.add("documents", sample.rows("documents"))
    made.add(
        "documents",
        [
            {"doc_id": -n, "text": t}
            for n, t in enumerate([None, "", "_ -?", "7", "漢", "漢"], 1)
        ],
    )
    documents = made.rows("documents")
    rows = knowledge.document_embeddings(spark, made.path, str(out)).collect()
    vectors = {row.doc_id: row.embedding for row in rows}
    vectors_by_text = {}
    assert len(rows) == len(documents) and all(
        row.embedded == (row.embedding is not None) for row in rows
    )
    for document in documents:
        text, vector = document["text"] or "", vectors[document["doc_id"]]
        assert (vector is not None) == any(
            character.isalpha() or character.isdecimal() for character in text
        )
        assert vector is None or (
            len(vector) == 64 and abs(np.linalg.norm(vector) - 1) < 1e-3
        )
        assert vectors_by_text.setdefault(text, vector) == vector
    assert same_language_neighbour_rate(documents, vectors) >= 0.8
    recomputed = knowledge.document_embeddings(
        spark, made.path, saved_model=f"{out}/model"
    )
    assert {row.doc_id: row.embedding for row in recomputed.collect()} == vectors


def test_embeddings_generalize_to_held_out_documents(spark, sample, made, out):
    documents = sample.rows("documents")
    made.add("documents", documents[::2])
    knowledge.document_embeddings(spark, made.path, str(out))
    rows = knowledge.document_embeddings(
        spark, sample.path, saved_model=f"{out}/model"
    ).collect()
    assert (
        same_language_neighbour_rate(
            documents[1::2], {r.doc_id: r.embedding for r in rows}
        )
        >= 0.8
    )


def test_binder_blob_export(spark, sample, made, out):
    payloads = [
        PDF_DATA_URI_PREFIX,
        "QQ==",
        "QQ=",
        "QQ==\n",
        "Q===",
        "====",
        "QQ==QUJD",
        PDF_DATA_URI_PREFIX.upper() + "QUJD",
        PDF_DATA_URI_PREFIX + "QUI=",
    ]
    made.add("binder_info", sample.rows("binder_info"))
    made.add(
        "binder_info",
        [{"policy_id": -n, "doc": doc} for n, doc in enumerate(payloads, 1)],
    )
    expected, expected_files = [], {}
    for binder in made.rows("binder_info"):
        policy_id, doc = binder["policy_id"], binder.pop("doc") or ""
        payload = doc.removeprefix(PDF_DATA_URI_PREFIX)
        if (
            payload
            and len(payload) % 4 == 0
            and re.fullmatch("[A-Za-z0-9+/]*={0,2}", payload)
        ):
            name, body = (
                f"{policy_id}.{'blob' if payload == doc else 'pdf'}",
                base64.b64decode(payload),
            )
            digest = hashlib.sha256(body).hexdigest()
            expected.append(
                (
                    policy_id,
                    "written",
                    name,
                    len(body),
                    digest,
                    f"{policy_id}-metadata.json",
                    binder,
                )
            )
            expected_files |= {name: body, f"{policy_id}-metadata.json": binder}
        else:
            expected.append(
                (
                    policy_id,
                    "invalid" if payload else "missing",
                    None,
                    None,
                    None,
                    None,
                    None,
                )
            )

    knowledge.binder_blob_export(spark, made.path, str(out))
    rows = knowledge.binder_blob_export(spark, made.path, str(out)).collect()
    assert_rows(
        [(*row[:-1], row.sidecar and json.loads(row.sidecar)) for row in rows], expected
    )
    written = {file.name: file.read_bytes() for file in (out / "landing").iterdir()}
    assert {
        name: json.loads(body) if name.endswith(".json") else body
        for name, body in written.items()
    } == expected_files


def test_binder_documents_are_staged_with_column_comments_and_queued(spark, small, out):
    documents = knowledge.binder_text_documents(spark, small.path, str(out))
    staged = spark.read.parquet(f"{out}/stage/run_dt=20240701-0000")
    assert staged.schema["insured"].metadata == {"comment": "Insurance Company Name"}
    messages = [
        json.loads(row.msg_value)
        for row in spark.read.parquet(f"{out}/queue").collect()
    ]
    assert_rows([(msg["doc_id"],) for msg in messages], documents.select("doc_id"))
    assert {msg["file"].rpartition("/")[2] for msg in messages} == {
        file.name for file in data_files(out / "stage")
    }


def extract_pdf_page_texts(pdf):
    """Return each page's text, assuming one string per page and pages stored in order, as in the sample PDFs."""
    return [text.decode() for text in re.findall(rb"\((.*?)\) Tj", pdf)]


def test_pdf_pages_sections_and_vectors(spark, library):
    files = [
        file for file in library.objects("docs") if file["object_key"].endswith(".pdf")
    ]
    texts = {
        file["object_key"]: extract_pdf_page_texts(file["body"] or b"")
        for file in files
    }
    expected = [
        (key, page_no, text)
        for key, pages in texts.items()
        for page_no, text in enumerate(pages, 1)
    ]

    pages = knowledge.pdf_page_text(spark, library.path)
    assert_rows(pages.where("error IS NULL").drop("error"), expected)
    assert_rows(
        pages.where("error IS NOT NULL").select("object_key"),
        [(key,) for key in texts if not texts[key]],
    )
    sections = knowledge.page_image_sections(spark, library.path).where(
        "error IS NULL AND method = 'text_layer'"
    )
    assert_rows(sections.select("object_key", "page", "content"), expected)
    chunks = knowledge.pdf_vector_load(spark, library.path).where(
        "size(embedding) = 64"
    )
    assert_rows(chunks.select("object_key", "page", "text"), expected)


def test_binder_page_text(spark, made):
    pdf = build_pdf([b"BT (one) Tj ET", b"BT (two) Tj ET"])
    encoded = base64.b64encode(pdf).decode()
    truncated = base64.b64encode(pdf[:90]).decode()
    docs = [
        PDF_DATA_URI_PREFIX + encoded,
        encoded,
        PDF_DATA_URI_PREFIX + truncated,
        PDF_DATA_URI_PREFIX + "?",
        None,
    ]
    made.add(
        "binder_info",
        [{"policy_id": policy_id, "doc": doc} for policy_id, doc in enumerate(docs)],
    )
    pages = knowledge.binder_page_text(spark, made.path).withColumn(
        "error", col("error").isNotNull()
    )
    assert_rows(
        pages, [(0, 1, "one", False), (0, 2, "two", False), (2, None, None, True)]
    )


def test_page_image_sections_with_vision_model(spark, made):
    made.add("stored_objects", [make_object_row("docs", "a.pdf", b"%PDF")])
    # Stubbed vision model replies.
    replies = [
        '```json\n[{"content": "| a |", "type": "table", "section": "Limits", "security": "PII"}]\n```',
        "Sorry.",
    ]
    sections = knowledge.page_image_sections(
        spark, made.path, vision_model=lambda pdf: replies
    )
    assert_rows(
        sections,
        [
            ("a.pdf", 1, 1, "| a |", "table", "Limits", "PII", "vision_model", None),
            (
                "a.pdf",
                2,
                0,
                None,
                None,
                None,
                None,
                "vision_model",
                "the answer is no JSON array",
            ),
        ],
    )
