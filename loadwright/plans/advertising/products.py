"""Build advertising assets and feeds from the product table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadwright.functions.paths import sanitise_folder_name
from loadwright.operators.ads import build_feed_items, build_price_assets
from loadwright.sources.datasets import store, materialize_partitioned
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder

ASSET_SOURCES = {"asset_set": "p_brand", "name": "p_name", "text": "p_type"}
FEED_ATTRIBUTES = ("p_name", "p_brand", "p_color", "p_type", "p_size")


def ad_price_assets(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    sources: Mapping[str, str] = ASSET_SOURCES,
) -> DataFrame:
    """Build product assets with prices in micros and write them partitioned by asset set."""
    output = resolve_output_folder(spark, output, "ad_price_assets")
    assets = build_price_assets(
        read_table(spark, tables, "part"), "p_partkey", "p_retailprice", sources
    )
    output_df = assets.withColumn("set", sanitise_folder_name(col("asset_set")))
    return materialize_partitioned(output_df, f"{output}/assets", ["set"]).drop("set")


def ad_feed_items(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    attributes: Sequence[str] = FEED_ATTRIBUTES,
) -> DataFrame:
    """Build and write a product feed of numbered attribute values."""
    output = resolve_output_folder(spark, output, "ad_feed_items")
    return store(
        build_feed_items(read_table(spark, tables, "part"), "p_partkey", attributes),
        f"{output}/feed",
    )
