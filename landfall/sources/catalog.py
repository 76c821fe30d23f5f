"""Reading the product catalog with free text intact and list prices as exact money."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.prices import parse_price


def catalog_scan(product_catalog: DataFrame) -> DataFrame:
    """sku_id, title, category, price_usd as decimal(18,2) (null when unparsable), description."""
    return product_catalog.select(
        "sku_id",
        "title",
        "category",
        parse_price(F.col("price_usd")).alias("price_usd"),
        "description",
    )
