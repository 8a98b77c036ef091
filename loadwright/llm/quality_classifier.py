"""Document quality classifier that learns passage weights from document labels (multiple instance learning).

Each document is a bag of passages. Attention pooling lets a few low-quality passages determine the score of a long
text, where mean pooling would dilute them.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, lit, xxhash64

from loadwright.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    byte_lengths,
    flatten_bytes,
    to_list_array,
    slices_by_weight,
)
from loadwright.llm.gated_attention import GatedAttention, TrainingSettings
from loadwright.llm.passages import NUM_FEATURES, extract_passage_features
from loadwright.workspace import checkpoint

PASSAGE_WORDS = 48
MAX_TRAINING_DOCUMENTS = 6000
MAX_TRAINING_PASSAGES = 80_000

_PASSAGE_BYTES = NUM_FEATURES * np.dtype(np.float32).itemsize


@dataclass(frozen=True)
class QualityClassifier:
    """Scores each text using only the features of its passages.

    A null text or one with no words is treated as a single empty passage, and long texts are not truncated. Identical
    texts get identical scores. The scoring methods return Column expressions, so other columns are unaffected.
    """

    network: GatedAttention
    passage_words: int = PASSAGE_WORDS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        *,
        passage_words: int = PASSAGE_WORDS,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        max_passages: int = MAX_TRAINING_PASSAGES,
        training: TrainingSettings = TrainingSettings(),
    ) -> "QualityClassifier":
        """Train on the binary column ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

        The network is fitted on a seeded sample of whole documents, capped at ``max_documents`` documents and
        ``max_passages`` total passages to bound the data collected to the driver. Features are extracted on the
        executors. Labels other than 0 and 1 are ignored, as are those with a null id or no matching document.
        Conflicting labels resolve to 0. With no usable labels (e.g. empty input), every text scores 0.5.
        """
        sample_order = [xxhash64("doc_id", lit(training.seed)), col("doc_id")]
        valid_labels = (
            labels.where(col(label_col).isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min(label_col).cast("int").alias("label"))
        )
        sampled_labels = (
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(*sample_order)
            .limit(max_documents)
        )
        sample_df = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )

        def featurize(texts: pa.Array) -> pa.Array:
            features, offsets = extract_passage_features(texts, passage_words)
            return to_binary_array(features.ravel(), offsets * NUM_FEATURES)

        features_df = checkpoint(
            sample_df.select(
                "doc_id",
                "label",
                _map_text_batches(featurize, "binary", "text").alias("bag"),
            )
        )
        passage_counts = features_df.groupBy("doc_id").agg(
            (F.sum(length("bag")) / _PASSAGE_BYTES).alias("passages")
        )
        passage_counts = passage_counts.where(col("passages") <= max_passages)
        running_totals = passage_counts.withColumn(
            "total", F.sum("passages").over(Window.orderBy(*sample_order))
        )
        train_df = features_df.join(
            broadcast(running_totals.where(col("total") <= max_passages)),
            "doc_id",
            "left_semi",
        )

        bags = train_df.toArrow().sort_by(
            [("doc_id", "ascending"), ("bag", "ascending")]
        )
        data, offsets = flatten_bytes(bags["bag"])
        instances = data.view(np.float32).reshape(-1, NUM_FEATURES)
        network = GatedAttention.fit(
            instances, offsets // _PASSAGE_BYTES, bags["label"].to_numpy(), training
        )
        return cls(network, passage_words)

    def score(self, text: Column | str) -> Column:
        """Return the predicted probability that each text has label 1."""
        network = self.network
        passage_words = self.passage_words

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            # Round because floating-point error in matrix multiplication depends on the batch size.
            return pa.array(
                network.forward(
                    *extract_passage_features(texts, passage_words)
                ).probability.round(9)
            )

        return _map_text_batches(predict_probabilities, "double", text)

    def attention(self, text: Column | str) -> Column:
        """Return the attention weight of each passage in a text. The weights sum to 1."""
        network = self.network
        passage_words = self.passage_words

        def compute_weights(texts: pa.Array) -> pa.Array:
            features, offsets = extract_passage_features(texts, passage_words)
            return to_list_array(network.forward(features, offsets).attention, offsets)

        return _map_text_batches(compute_weights, "array<double>", text)


def _map_text_batches(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``function`` to a text column as an Arrow UDF, splitting each batch into size-bounded slices."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(texts[row_slice])
                for row_slice in slices_by_weight(byte_lengths(texts), SLICE_BYTES)
            ]
        )

    return arrow_udf(apply_in_slices, result_type)(text)
