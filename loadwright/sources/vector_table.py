"""A table of texts and their embeddings, keyed by ID, that feeds a search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from loadwright.functions.columns import is_true
from loadwright.sources.datasets import store
from loadwright.sources.versioned import VersionedTable


class VectorTable:
    """A versioned table with ``text`` and ``embedding`` columns, a unique ``key`` and optional metadata."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.table = VersionedTable(spark, path)
        self.key = key

    def upsert(
        self, entries_df: DataFrame, reloaded: DataFrame | None = None
    ) -> DataFrame:
        """Upsert entries by key and return the new version.

        ``reloaded`` identifies the sources that ``entries_df`` fully replaces, using a subset of the table's columns.
        Other entries from those sources are deleted, so a shortened document leaves no stale chunks.
        """
        return self.table.upsert(entries_df, [self.key], deleting=reloaded)

    def load_supplied(
        self, documents_df: DataFrame, vectors_df: DataFrame, staging_path: str
    ) -> DataFrame:
        """Join documents to their precomputed ``embedding`` in ``vectors_df`` by key and upsert them.

        Rows are staged under ``staging_path``, partitioned by ``status``: ``loaded``, ``no_text`` or ``no_vector``.
        The last two partitions record the skipped documents.
        """
        status = (
            when(col("text").isNull(), "no_text")
            .when(is_true(size("embedding") > 0), "loaded")
            .otherwise("no_vector")
        )
        joined_df = documents_df.join(vectors_df, self.key, "left").withColumn(
            "status", status
        )
        is_loaded = col("status") == "loaded"
        staged_df = store(
            joined_df.withColumn("text", when(is_loaded, col("text"))),
            staging_path,
            split_by="status",
        )
        return self.upsert(staged_df.where(is_loaded).drop("status"))
