"""Test tokenization, searchable token shards and sequence packing."""

import json
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadwright.llm import jobs
from loadwright.llm.packing import Piece, SumOfSquaresPacker, pack_documents
from loadwright.llm.token_shards import write_token_shards
from loadwright.llm.tokens import Encoder, BroadcastTokenizer, resolve_tokenizer_path
from loadwright.llm.wavelet_matrix import WaveletMatrix
from tests.llm.corpora import documents, edge_case_rows
from tests.support import assert_rows, data_files

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

FRAGMENTS = [
    *"abZs1 \n\t\r.,!'\"<é×÷ßµÿÀİΣ漢🚚\x00\x1c\x85\xa0\u0301\u0338\u1680\u2003\u2028\u205f\u3000",
    *[
        "'s",
        "'ll",
        "  ",
        "\n\n",
        " the",
        "Word",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|EndOfText|>",
        "J\u030c",
    ],
    *["x" * 23, "y" * 24],
]


def reference_token_ids(
    name: str, texts: list[str | None], end_ids: list[int]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + end_ids
        for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def encode_texts(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@pytest.mark.parametrize("slot_bits", [4, 20])
def test_cached_encoding_matches_full_text_tokenization(name, slot_bits):
    rng = random.Random(1)
    encoder = Encoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), slot_bits
    )
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts += [text for _, text in edge_case_rows()]
    assert (
        encode_texts(encoder, texts)
        == encode_texts(encoder, texts)
        == reference_token_ids(name, texts, [])
    )
    assert [
        encode_texts(encoder, [text])[0] for text in texts[:1500]
    ] == reference_token_ids(name, texts[:1500], [])
    assert encode_texts(encoder, []) == [] and encode_texts(encoder, [None]) == [[]]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(
        Path(resolve_tokenizer_path(BYTE_LEVEL)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two.\nThree"
    config_json = json.dumps(config)
    assert encode_texts(Encoder(config_json), [text]) == [
        Tokenizer.from_str(config_json).encode(text).ids
    ]


@settings(deadline=None, max_examples=40)
@given(
    st.sampled_from([0, 1, 511, 512, 513, 3000]),
    st.sampled_from([1, 2, 7, 50_000, 2**20]),
    st.integers(0, 99),
)
def test_wavelet_matrix_queries_match_numpy(length, vocab_size, seed):
    ids = np.random.default_rng(seed).integers(vocab_size, size=length).astype("<u4")
    matrix = WaveletMatrix.from_buffers(**WaveletMatrix.of(ids).to_buffers())
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in [*ids[:3].tolist(), 0, vocab_size, 2**30, -1]:
        assert matrix.rank(token, np.arange(length + 1)).tolist() == [
            0,
            *np.cumsum(ids.astype(int) == token),
        ]
        positions = matrix.select(token, np.arange(matrix.count(token)))
        assert positions.tolist() == np.flatnonzero(ids.astype(int) == token).tolist()


def test_bit_plane_size_is_close_to_token_entropy():
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, 200_000), 50_000).astype("<u4")
    counts = np.unique(ids, return_counts=True)[1]
    matrix = WaveletMatrix.of(ids)
    assert (
        8 * len(matrix.to_buffers()["planes"])
        < 1.03 * -(counts * np.log2(counts / len(ids))).sum()
    )
    assert np.array_equal(matrix.decode(), ids) and np.array_equal(
        matrix.access(np.arange(0, len(ids), 7)), ids[::7]
    )


def test_shards_round_trip_and_support_token_queries(spark, out):
    rows = sorted(
        edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()),
    )
    encoded_docs = reference_token_ids(WORD_LEVEL, [text for _, text in rows], [2])
    tokenizer = BroadcastTokenizer(spark, resolve_tokenizer_path(WORD_LEVEL), end_id=2)
    shards = write_token_shards(
        documents(spark, rows), str(out), tokenizer, shard_tokens=100
    )

    starts = accumulate(map(len, encoded_docs), initial=0)
    actual = [
        (*row[:3], unpack_token_ids(row.ids)) for row in shards.documents().collect()
    ]
    assert_rows(
        actual,
        [
            (doc_id, start, len(ids), ids)
            for (doc_id, _), start, ids in zip(rows, starts, encoded_docs)
        ],
    )
    assert len(data_files(out / "shards")) == shards.manifest().count() > 3

    token_rows = [
        (doc_id, offset, token)
        for (doc_id, _), ids in zip(rows, encoded_docs)
        for offset, token in enumerate(ids)
    ]
    corpus = [(position, *token_row) for position, token_row in enumerate(token_rows)]
    counts = Counter(token for *_, token in corpus)
    top_token = counts.most_common(1)[0][0]
    assert_rows(
        shards.counts([2, top_token, 49_000]),
        [(token, counts[token]) for token in (2, top_token, 49_000)],
    )
    assert_rows(
        shards.occurrences(top_token), [row for row in corpus if row[-1] == top_token]
    )
    assert_rows(shards.tokens_between(90, 700), corpus[90:700])


def test_export_job_lists_every_document(spark, sample):
    rows = sorted(sample.rows("documents"), key=lambda row: row["doc_id"])
    encoded_docs = reference_token_ids(WORD_LEVEL, [row["text"] for row in rows], [2])
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row["doc_id"], start, len(ids), checksum(ids))
        for row, start, ids in zip(rows, starts, encoded_docs)
    ]
    assert_rows(jobs.token_shard_export(spark, sample.path), expected)


def test_each_placement_minimizes_the_sum_of_squares():
    rng = random.Random(2)
    packer = SumOfSquaresPacker(12)
    for _ in range(500):
        size, counts_before, candidate_costs = (
            rng.randint(1, 12),
            packer.level_counts.copy(),
            [],
        )
        for level in (
            level for level in range(13 - size) if level == 0 or counts_before[level]
        ):
            counts_after = counts_before.copy()
            counts_after[level] -= 1
            counts_after[level + size] += 1
            candidate_costs.append((counts_after[1:12] ** 2).sum())
        packer.place(Piece(0, 0, size, np.zeros(size)))
        assert (packer.level_counts**2).sum() == min(candidate_costs)


def test_packing_without_top_up_has_high_utilization():
    sizes = np.random.default_rng(3).integers(1, 100, 20_000)
    pieces = (Piece(index, 0, size, np.zeros(size)) for index, size in enumerate(sizes))
    windows = list(SumOfSquaresPacker(128).pack(pieces, top_up=False, max_open=4096))
    assert sum(map(len, windows)) == len(sizes) and sizes.sum() > 0.99 * 128 * len(
        windows
    )


@pytest.mark.parametrize("top_up", [False, True])
def test_edge_case_tokens_are_packed_exactly_once(spark, top_up):
    rows = edge_case_rows()
    tokenizer = BroadcastTokenizer(spark, resolve_tokenizer_path(BYTE_LEVEL), end_id=0)
    sequences = pack_documents(
        documents(spark, rows), tokenizer, 64, top_up=top_up, max_open_windows=3
    ).collect()
    packed = Counter()
    for sequence in sequences:
        ids, lengths = unpack_token_ids(sequence.ids), [
            piece.length for piece in sequence.pieces
        ]
        assert [*(piece.offset for piece in sequence.pieces), len(ids)] == list(
            accumulate(lengths, initial=0)
        )
        assert 0 < min(lengths) and len(ids) == sequence.n_tokens <= 64
        for piece in sequence.pieces:
            indexed_tokens = enumerate(
                ids[piece.offset : piece.offset + piece.length], piece.start
            )
            packed.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in indexed_tokens
            )
    encoded_rows = zip(
        rows, reference_token_ids(BYTE_LEVEL, [text for _, text in rows], [0])
    )
    assert packed == Counter(
        (doc_id, len(ids), *token)
        for (doc_id, _), ids in encoded_rows
        for token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_packing_job_preserves_tokens_with_minimal_padding(spark, sample):
    rows = sample.rows("documents")
    ids_by_doc = dict(
        zip(
            (row["doc_id"] for row in rows),
            reference_token_ids(BYTE_LEVEL, [row["text"] for row in rows], [0]),
        )
    )
    doc_offsets = defaultdict(int)
    sequence_lengths = Counter()
    for piece in sorted(jobs.packed_documents(spark, sample.path).collect()):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        assert piece.ids_crc32 == checksum(
            ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.995 * 1024 * len(sequence_lengths)
