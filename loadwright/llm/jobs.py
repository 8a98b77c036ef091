"""Jobs that apply each LLM data operator to the platform's tables and return metrics and checksums for validation.

Like all jobs, these take a Spark session and ``tables``, the input table directory. Each job has a ``.sql`` file of the
same name that computes the expected result independently in DuckDB.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    sha2,
    size,
    substring,
    transform,
)

from loadwright.llm.mixing import MixResult, assign_cyclic_weights, mix_sources
from loadwright.llm.near_duplicates import (
    SimilaritySettings,
    find_near_duplicate_groups,
)
from loadwright.llm.neighbours import GraphIndex
from loadwright.llm.packing import pack_documents
from loadwright.llm.quality_classifier import QualityClassifier
from loadwright.llm.quality_rules import apply_quality_rules
from loadwright.llm.secret_scan import (
    RANDOM_KIND,
    SECRET_PATTERNS,
    RandomnessModel,
    build_labelled_samples,
    find_secret_spans,
)
from loadwright.llm.suffix_arrays import remove_repeated_bytes
from loadwright.llm.suffix_trees import remove_repeated_words
from loadwright.llm.token_shards import write_token_shards
from loadwright.llm.tokens import BroadcastTokenizer, resolve_tokenizer_path
from loadwright.llm.words import words_of
from loadwright.operators.frames import evaluate_once
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder

MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def token_shard_export(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to searchable shards, then read them back and return a summary per document."""
    tokenizer = BroadcastTokenizer(
        spark,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_folder),
        end_id=2,
        slot_bits=21,
    )
    shards = write_token_shards(
        _read_documents(spark, tables),
        resolve_output_folder(spark, output, "token_shards"),
        tokenizer,
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_documents(
    spark: SparkSession, tables: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by word shingle similarity and mark the lowest id in each group as kept."""
    return find_near_duplicate_groups(
        _read_documents(spark, tables), SimilaritySettings(shingle_words, threshold)
    )


def nearest_embeddings(
    spark: SparkSession, tables: str, count: int = 20, query_step: int = 20
) -> DataFrame:
    """Index all embeddings and find the nearest neighbours by inner product for ids divisible by ``query_step``."""
    embeddings = read_table(spark, tables, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.where(col("vec_id") % query_step == 0), count
    )


def document_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a quality classifier trained without the 20% holdout set."""
    docs = _read_documents(spark, tables)
    score = fit_quality_classifier(spark, tables, docs).score("text")
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words sampled from each document for a source-weighted mix the size of the corpus."""
    return mix_by_word_count(_read_documents(spark, tables)).documents.select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def packed_documents(
    spark: SparkSession, tables: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the location of each document segment."""
    return get_packed_segments(_read_documents(spark, tables), tokenizer_folder).drop(
        "ids"
    )


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's detected secret spans, counts by kind and a digest of the pattern-matched spans."""
    docs = _read_documents(spark, tables)
    model = RandomnessModel.train(build_labelled_samples(docs))
    scanned = evaluate_once(
        docs.select("doc_id", "text"), found=find_secret_spans(col("text"), model)
    )

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("found", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = sha2(
        serialize_spans(F.filter("found", lambda span: span["kind"] != RANDOM_KIND)),
        256,
    ).alias("base_sha256")
    counts = [count_spans(pattern.kind) for pattern in SECRET_PATTERNS]
    return scanned.select(
        "doc_id",
        *counts,
        digest,
        serialize_spans(col("found")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Check every document against quality rules for length, repetition and divergence from its language's norm."""
    return apply_quality_rules(_read_documents(spark, tables))


def repeated_word_removal(
    spark: SparkSession, tables: str, window: int = 35
) -> DataFrame:
    """Remove long word sequences that are duplicated in the corpus and hash each document's remaining text."""
    cleaned = remove_repeated_words(_read_documents(spark, tables), window)
    digest = sha2(array_join(words_of(col("text")), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def repeated_byte_removal(
    spark: SparkSession, tables: str, min_length: int = 50
) -> DataFrame:
    """Remove long byte sequences that occur in an earlier document and hash each document's remaining bytes."""
    cleaned = remove_repeated_bytes(_read_documents(spark, tables), min_length)
    span_count = size("spans").cast("bigint").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", span_count, digest)


def fit_quality_classifier(
    spark: SparkSession, tables: str, docs: DataFrame
) -> QualityClassifier:
    """Fit a quality classifier on the labelled ``docs``, excluding the holdout set."""
    return QualityClassifier.fit(
        docs, read_table(spark, tables, "labels").where(~_is_held_out())
    )


def mix_by_word_count(docs: DataFrame) -> MixResult:
    """Mix ``docs`` using the platform's source weights, with document size measured in words."""
    return mix_sources(
        docs, size(words_of(col("text"))), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def get_packed_segments(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack ``docs`` and return one row per segment, with its token ``ids`` sliced from the packed sequence."""
    tokenizer = BroadcastTokenizer(
        docs.sparkSession,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_folder),
        end_id=0,
    )
    segments = pack_documents(docs, tokenizer).select(
        "sequence_id", "ids", inline("pieces")
    )
    token_ids = substring(
        "ids", (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    checksum = crc32("ids").alias("ids_crc32")
    columns = [
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    ]
    return segments.withColumn("ids", token_ids).select(*columns)


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
