"""End-to-end tests for the corpus pipeline, and invariants shared by all corpus jobs."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loadwright.llm import jobs
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    words,
)
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.llm.test_secrets import plain_spans
from tests.llm.test_tokens import BYTE_LEVEL, reference_token_ids

JOBS = [
    jobs.token_shard_export,
    jobs.near_duplicate_documents,
    jobs.nearest_embeddings,
    jobs.document_quality_scores,
    jobs.source_mix,
    jobs.packed_documents,
    jobs.document_secrets,
    jobs.document_quality_rules,
    jobs.repeated_word_removal,
    jobs.repeated_byte_removal,
    corpus_pipeline.run,
]


def test_each_stage_consumes_previous_stage_output(spark, small, made, out):
    rng = random.Random(17)
    # The password is a dummy value for this test.
    secret_text = (
        f"{generate_text(rng, 150)} password=hunter22 {generate_text(rng, 150)}"
    )
    extra_rows = [
        (500, secret_text),
        (501, secret_text),
        (502, apply_random_edits(rng, secret_text, 2)),
        *edge_case_rows(),
    ]
    rows = [tuple(row.values()) for row in small.rows("documents")] + [
        (*row, None, None, None) for row in extra_rows
    ]
    docs = documents(spark, rows, "lang string, source string, n_chars bigint")
    docs.write.parquet(f"{made.path}/documents.parquet")
    made.copy("labels")

    pieces = corpus_pipeline.run(spark, made.path, str(out)).collect()
    tables = [pq.read_table(out / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(table.column_names == docs.columns for table in tables)
    filtered, deduplicated, redacted, mixed = (table.to_pylist() for table in tables)

    passed_ids = {row["doc_id"] for row in filtered}
    label_matches = [
        (row["doc_id"] in passed_ids) == row["quality"] for row in small.rows("labels")
    ]
    assert (
        sum(label_matches) >= 0.95 * len(label_matches)
        and {500, 501, 502} <= passed_ids
    )

    groups = brute_force_duplicate_groups(
        [(row["doc_id"], row["text"]) for row in filtered], 5, "0.8"
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        doc_id for doc_id, *_, is_kept in groups if is_kept
    )

    clean_texts = {row["text"] for row in deduplicated if not plain_spans(row["text"])}
    assert len(redacted) == len(deduplicated) > len(clean_texts) and not any(
        plain_spans(row["text"]) for row in redacted
    )
    assert clean_texts <= {row["text"] for row in redacted}

    copy_counts = Counter(row["doc_id"] for row in mixed)
    word_counts = [
        sum(len(words(row["text"])) for row in stage) for stage in (redacted, mixed)
    ]
    assert all(row in redacted for row in mixed) and 1 < max(copy_counts.values()) <= 3
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.15)

    token_counts = Counter()
    for row, token_ids in zip(
        mixed, reference_token_ids(BYTE_LEVEL, [row["text"] for row in mixed], [0])
    ):
        token_counts[row["doc_id"]] += len(token_ids)
    for piece in pieces:
        token_counts[piece.doc_id] -= piece.length
    assert not any(token_counts.values())


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, made, job):
    for table in ("documents", "labels", "embeddings"):
        made.add(table, [])
    assert job(spark, made.path).collect() == []
