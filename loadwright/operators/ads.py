"""Convert product rows to the asset and feed item schemas expected by an advertising platform."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode

from loadwright.functions.columns import column
from loadwright.functions.numbers import price_to_micros
from loadwright.operators.joins import lookup_side

# Default value for each asset field when its source column is missing or null.
ASSET_DEFAULTS = {
    "asset_set": "Unknown",
    "name": "",
    "text": "",
    "asset_type": "TEXT",
    "mime_type": "IMAGE_JPEG",
    "currency_code": "USD",
}


def build_price_assets(
    products: DataFrame,
    key_col: str,
    price_col: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build one asset per product, with its price in micros and the size of its asset set.

    ``column_mapping`` maps asset fields to source columns where their names differ.
    """
    fields = []
    for field, default in ASSET_DEFAULTS.items():
        source_col = (column_mapping or {}).get(field, field)
        value = (
            column(source_col).cast("string")
            if source_col in products.columns
            else lit(None)
        )
        fields.append(coalesce(value, lit(default)).alias(field))
    assets = products.select(
        column(key_col).alias("asset_id"),
        *fields,
        price_to_micros(column(price_col)).alias("amount_micros")
    )
    set_sizes = lookup_side(
        assets.groupBy("asset_set").agg(count("*").alias("set_size"))
    )
    return assets.join(set_sizes, "asset_set").select(*assets.columns, "set_size")


def build_feed_items(
    products: DataFrame, key_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Unpivot products to one row per non-null attribute. ``attribute_id`` is the 1-based index in ``attributes``."""
    values = [
        (column(name) if name in products.columns else lit(None)).cast("string")
        for name in attributes
    ]
    exploded_values = posexplode(array(*values)).alias("_position", "string_value")
    unpivoted = products.select(column(key_col).alias("item_id"), exploded_values)
    return unpivoted.where(col("string_value").isNotNull()).select(
        "item_id",
        (col("_position") + 1).alias("attribute_id"),
        lit(list(attributes))[col("_position")].alias("attribute_name"),
        "string_value",
    )
