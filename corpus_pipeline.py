"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns. All stages accept nulls, duplicate rows, extra columns and empty input; see the
underlying operators for how each case is handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from loadwright.llm import jobs
from loadwright.llm.near_duplicates import SimilaritySettings, drop_near_duplicates
from loadwright.llm.secret_scan import (
    RandomnessModel,
    build_labelled_samples,
    redact_secrets,
)
from loadwright.session import build_session
from loadwright.sources.datasets import store
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality classifier's threshold."""
    return docs.where(
        jobs.fit_quality_classifier(spark, sf_dir, docs).score("text")
        >= jobs.MIN_QUALITY_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster."""
    return drop_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, threshold=0.8)
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and update ``n_chars`` for the modified documents."""
    return redact_secrets(
        docs,
        RandomnessModel.train(build_labelled_samples(docs)),
        length_column="n_chars",
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the source mix weights, rounding each source's last block to whole documents."""
    return jobs.mix_by_word_count(docs).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each segment with its token ids and position."""
    return jobs.get_packed_segments(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", hide_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to a subdirectory of ``output``."""
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with the tables documents and labels"
    )
    parser.add_argument("output", help="the folder for the results of the stages")
    args = parser.parse_args()
    run(build_session("corpus"), args.tables, args.output)


if __name__ == "__main__":
    main()
