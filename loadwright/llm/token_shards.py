"""Sharded storage for a tokenized corpus that supports reads, counts and searches without a separate index.

``shards/`` holds a single-row Parquet file per shard: the compressed wavelet matrix of its token ids, plus the ids and
lengths of its documents. ``manifest/`` records each shard's start position in the corpus and is written last. Files are
committed by Spark's own writer, so any file system works and task retries leave no partial output.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from loadwright.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    slices_by_weight,
    split_text_batches,
)
from loadwright.llm.tokens import BroadcastTokenizer
from loadwright.llm.wavelet_matrix import WaveletMatrix
from loadwright.operators.joins import broadcast_if_small
from loadwright.operators.ordering import with_exclusive_running_total
from loadwright.sources import filesystem

SHARD_TOKENS = 2**21

_BUFFER_COLUMNS = ("alphabet", "planes", "ranks")
_CONTENT_SCHEMA = "n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, alphabet binary, planes binary, ranks binary"
_SHARD_SCHEMA = f"shard bigint, {_CONTENT_SCHEMA}"
_MANIFEST_SCHEMA = "shard bigint, n_tokens bigint, start bigint"
_TOKEN_LOCATION_SCHEMA = "position bigint, doc_id bigint, offset bigint, token bigint"
_TOKEN_BATCH_SIZE = 2**16


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer: BroadcastTokenizer,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize all documents and write them in ascending ``doc_id`` order, moving aside existing data at ``path``.

    A shard ends with the document that brings it to ``shard_tokens``, so documents are never split across shards. A
    null text is treated as empty and yields only the end token. Every row is written: null ids sort first, and
    duplicate ids are ordered by text. Other columns are ignored, and an empty input produces a corpus with no shards.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_shard_row(*zip(*chunks))
            for chunks in _split_into_shards(batches, tokenizer, shard_tokens)
        )

    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    shards = (
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(build_shards, _CONTENT_SCHEMA)
    )
    shards = shards.select(monotonically_increasing_id().alias("shard"), "*")
    filesystem.set_aside(spark, path)
    # The bit planes are already compressed, and Parquet statistics and dictionaries would only duplicate them.
    options = {
        "parquet.enable.dictionary": False,
        "parquet.column.statistics.enabled#planes": False,
    }
    shards.write.options(maxRecordsPerFile=1, **options).parquet(
        f"{path}/shards", compression="none"
    )

    shard_sizes = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "n_tokens")
    )
    with_exclusive_running_total(
        shard_sizes, ["shard"], "n_tokens", "start"
    ).write.parquet(f"{path}/manifest")
    return TokenShards(spark, path)


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix

    def located(self, positions: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
        doc_indices = np.searchsorted(self.doc_offsets, positions, "right") - 1
        doc_columns = {
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.doc_offsets[doc_indices],
        }
        return pa.record_batch(
            {"position": self.start + positions, **doc_columns, "token": tokens}
        )


@dataclass(frozen=True)
class TokenShards:
    """Reader for a corpus written to ``path`` by ``write_token_shards``. Positions are 0-based and corpus-wide."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return each ``shard`` with its ``n_tokens`` and ``start`` position."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""

        def decode_documents(shard: _Shard) -> Iterator[pa.RecordBatch]:
            tokens = shard.matrix.decode()
            for doc_slice in slices_by_weight(
                np.diff(shard.doc_offsets), _TOKEN_BATCH_SIZE
            ):
                offsets = shard.doc_offsets[doc_slice.start : doc_slice.stop + 1]
                ids = to_binary_array(
                    tokens[offsets[0] : offsets[-1]].astype("<u4"), offsets - offsets[0]
                )
                columns = [
                    shard.doc_ids[doc_slice],
                    shard.start + offsets[:-1],
                    np.diff(offsets),
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

        return self._from_shards(
            decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, end)``, with its ``doc_id`` and ``offset``."""

        def read_range(shard: _Shard) -> Iterator[pa.RecordBatch]:
            for positions in _iter_position_batches(
                max(start - shard.start, 0), min(end - shard.start, shard.matrix.length)
            ):
                yield shard.located(positions, shard.matrix.access(positions))

        overlaps = (col("start") < end) & (col("start") + col("n_tokens") > start)
        min_shard, max_shard = (
            self.manifest().where(overlaps).agg(F.min("shard"), F.max("shard")).first()
        )
        return self._from_shards(
            read_range,
            _TOKEN_LOCATION_SCHEMA,
            col("shard").between(lit(min_shard), lit(max_shard)),
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each given ``token`` id. The result is empty if the corpus has no shards."""
        unique_tokens = sorted(set(tokens))

        def count_tokens(shard: _Shard) -> Iterator[pa.RecordBatch]:
            columns = [
                unique_tokens,
                [shard.matrix.count(token) for token in unique_tokens],
            ]
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in columns], ["token", "count"]
            )

        shard_counts = self._from_shards(count_tokens, "token bigint, count bigint")
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of ``token``, with its ``doc_id`` and its ``offset`` in that document."""

        def find_occurrences(shard: _Shard) -> Iterator[pa.RecordBatch]:
            for ranks in _iter_position_batches(0, shard.matrix.count(token)):
                yield shard.located(
                    shard.matrix.select(token, ranks), np.full(len(ranks), token)
                )

        return self._from_shards(find_occurrences, _TOKEN_LOCATION_SCHEMA)

    def _from_shards(
        self,
        read_shard: Callable[[_Shard], Iterator[pa.RecordBatch]],
        schema: str,
        predicate: Column | str = "true",
    ) -> DataFrame:
        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    matrix = WaveletMatrix.from_buffers(
                        *(row[name].as_buffer() for name in _BUFFER_COLUMNS)
                    )
                    offsets = lengths_to_offsets(row["doc_tokens"].values.to_numpy())
                    yield from read_shard(
                        _Shard(
                            row["start"].as_py(), row["doc_ids"].values, offsets, matrix
                        )
                    )

        shards = (
            self.spark.read.schema(_SHARD_SCHEMA)
            .parquet(f"{self.path}/shards")
            .where(predicate)
        )
        shard_starts = broadcast_if_small(
            self.manifest().where(predicate).select("shard", "start")
        )
        return shards.join(shard_starts, "shard").mapInArrow(read_partition, schema)


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], tokenizer: BroadcastTokenizer, shard_tokens: int
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Tokenize the batches and yield each shard as a list of (document ids, token counts, tokens) chunks."""
    chunks, remaining = [], shard_tokens
    for batch in split_text_batches(batches):
        tokens, offsets = tokenizer.encode(batch["text"])
        start = 0
        while start < len(batch):
            end = min(
                max(
                    int(np.searchsorted(offsets, offsets[start] + remaining)), start + 1
                ),
                len(batch),
            )
            doc_ids = batch["doc_id"].take(np.arange(start, end))
            chunks.append(
                (
                    doc_ids,
                    np.diff(offsets[start : end + 1]),
                    tokens[offsets[start] : offsets[end]],
                )
            )
            start, remaining = end, remaining - (offsets[end] - offsets[start])
            if remaining <= 0:
                yield chunks
                chunks, remaining = [], shard_tokens
    if chunks:
        yield chunks


def _build_shard_row(
    doc_ids: Sequence[pa.Array],
    doc_lengths: Sequence[np.ndarray],
    tokens: Sequence[np.ndarray],
) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate(tokens))
    list_offsets = np.array([0, sum(map(len, doc_ids))])
    return pa.record_batch(
        {
            "n_tokens": [matrix.length],
            "doc_ids": to_list_array(pa.concat_arrays(doc_ids), list_offsets),
            "doc_tokens": to_list_array(np.concatenate(doc_lengths), list_offsets),
            **{name: [buffer] for name, buffer in matrix.to_buffers().items()},
        }
    )


def _iter_position_batches(start: int, end: int) -> Iterator[np.ndarray]:
    return (
        np.arange(offset, min(offset + _TOKEN_BATCH_SIZE, end))
        for offset in range(start, end, _TOKEN_BATCH_SIZE)
    )
