"""A text embedding model that is fitted in Spark and needs no remote service.

The model uses latent semantic analysis over hashed TF-IDF vectors. The leading singular vectors are computed by
randomized subspace iteration (Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011): in each
iteration, tasks multiply their documents by the current basis and Spark sums the partial products, whose size is
independent of the corpus size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrow_udf,
    coalesce,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    transform,
)
from pyspark.sql.types import ArrayType, FloatType

from loadwright.sources.datasets import store

Embedder = Callable[[Column], Column]

EMBEDDING_DIMENSIONS = 64
NUM_TERM_BUCKETS = 4096

_WORD_PATTERN = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"
_DOCUMENTS_PER_BLOCK = 256
_OVERSAMPLING = 8

# Weight of the random component added to every term vector, so terms unseen during fitting still get a usable vector.
_UNSEEN_TERM_WEIGHT = 1e-3


@dataclass(frozen=True)
class EmbeddingModel:
    """A model with one vector per term bucket. A text's embedding is their frequency-weighted, L2-normalized sum."""

    term_vectors: np.ndarray

    @classmethod
    def random(
        cls, dimensions: int = EMBEDDING_DIMENSIONS, seed: int = 0
    ) -> "EmbeddingModel":
        """Create a random projection model. It needs no fitting, so embeddings are independent of the corpus."""
        signs = (
            np.random.default_rng(seed).integers(0, 2, (NUM_TERM_BUCKETS, dimensions))
            * 2
            - 1
        )
        return cls((signs / np.sqrt(NUM_TERM_BUCKETS)).astype(np.float32))

    @classmethod
    def fit(
        cls, df: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS, passes: int = 2
    ) -> "EmbeddingModel":
        """Fit the model to the ``terms`` column from ``hash_terms``. Every pass scans it, so materialize it first."""
        terms = df.select("terms")
        idf = _inverse_document_frequencies(terms)[:, None]
        basis = cls.random(dimensions + _OVERSAMPLING, seed=1).term_vectors
        for _ in range(passes):
            basis = np.linalg.svd(
                idf * _gram_product(terms, idf * basis), full_matrices=False
            )[0]
        term_vectors = (
            idf * basis[:, :dimensions]
            + _UNSEEN_TERM_WEIGHT * cls.random(dimensions).term_vectors
        )
        return cls(term_vectors.astype(np.float32))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EmbeddingModel":
        """Load a model written by ``save``."""
        table = spark.read.parquet(path).toArrow().sort_by("bucket")
        return cls(
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(table.num_rows, -1)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a small Parquet table, overwriting any existing model at ``path``."""
        table = pa.table(
            {
                "bucket": np.arange(NUM_TERM_BUCKETS),
                "vector": _to_list_array(self.term_vectors),
            }
        )
        store(spark.createDataFrame(table), path)

    def __call__(self, text: Column) -> Column:
        """Embed each text. All texts that contain no words get the same vector."""
        return self.of_terms(hash_terms(text))

    def of_terms(self, terms: Column) -> Column:
        """Embed each array of term buckets produced by ``hash_terms``."""
        raw_vectors = self.term_vectors

        def embed(documents: pa.Array) -> pa.Array:
            # Quantization makes all products and sums exact, so identical texts get identical vectors in any batch.
            term_vectors = _quantize(raw_vectors, 24)
            sums = np.concatenate(
                [
                    _quantize(block, 8) @ term_vectors
                    for block in _iter_term_frequency_blocks(documents)
                ]
            )
            sums[~sums.any(axis=1), -1] = 1
            return _to_list_array(
                (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)
            )

        return arrow_udf(embed, ArrayType(FloatType()))(terms)


def hash_terms(text: Column) -> Column:
    """Tokenize the text and hash each word to a bucket. Text with no letters or digits yields an empty array."""
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)
    return transform(
        words, lambda word: pmod(F.hash(word), NUM_TERM_BUCKETS).cast("smallint")
    )


def _iter_term_frequency_blocks(terms: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield dense ``log(1 + count)`` term frequency matrices, one per block of documents."""
    for start in range(0, len(terms), _DOCUMENTS_PER_BLOCK):
        block = terms.slice(start, _DOCUMENTS_PER_BLOCK)
        rows = np.repeat(np.arange(len(block)), block.value_lengths().to_numpy())
        flat_indices, counts = np.unique(
            rows * NUM_TERM_BUCKETS + block.flatten().to_numpy(), return_counts=True
        )
        frequencies = np.zeros(len(block) * NUM_TERM_BUCKETS, np.float32)
        frequencies[flat_indices] = np.log1p(counts)
        yield frequencies.reshape(len(block), NUM_TERM_BUCKETS)


def _inverse_document_frequencies(terms: DataFrame) -> np.ndarray:
    # Append a sentinel bucket to every document to compute the corpus size in the same pass.
    buckets = terms.select(
        explode(
            array_append(
                array_distinct("terms"), lit(NUM_TERM_BUCKETS).cast("smallint")
            )
        )
    )
    bucket_counts = buckets.groupBy("col").count().toArrow()
    document_frequencies = np.zeros(NUM_TERM_BUCKETS + 1)
    document_frequencies[bucket_counts["col"].to_numpy()] = bucket_counts[
        "count"
    ].to_numpy()
    return 1 + np.log((1 + document_frequencies[-1]) / (1 + document_frequencies[:-1]))


def _gram_product(terms: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ X @ basis`` for the document-term matrix X by summing per-partition products by term bucket."""
    basis = basis.astype(np.float32)
    axes = [f"axis_{index}" for index in range(basis.shape[1])]

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            for block in _iter_term_frequency_blocks(batch["terms"]):
                total += block.T @ (block @ basis)
        yield pa.record_batch(
            {"bucket": np.arange(NUM_TERM_BUCKETS), **dict(zip(axes, total.T))}
        )

    schema = ", ".join(["bucket bigint", *(f"{axis} double" for axis in axes)])
    buckets, *sums = (
        terms.mapInArrow(compute_partial_product, schema)
        .groupBy("bucket")
        .sum(*axes)
        .toArrow()
        .columns
    )
    product = np.zeros(basis.shape)
    product[buckets.to_numpy()] = np.column_stack(
        [values.to_numpy() for values in sums]
    )
    return product


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    return np.rint(values * 2.0**bits).astype(np.float64) / 2.0**bits


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
