"""Cheap estimates over the sales log from fixed-size, mergeable sketches.

Each estimate replaces an exact distinct count or full sort whose cost
grows with the data by a sketch whose size does not: per day or item one
HyperLogLog sketch, one quantile summary, one frequent-items sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import approx, keyed
from tillsight.sources.tables import basket_lines


def approx_distinct_items_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct non-null items per day (0 for a day of null items)."""
    return approx.approx_distinct(basket_lines(spark, tables), "date", "item")


def approx_baskets_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct baskets per day."""
    return approx.approx_distinct(basket_lines(spark, tables), "date", "id")


def approx_item_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct baskets per non-null item."""
    named = basket_lines(spark, tables).where(F.col("item").isNotNull())
    return approx.approx_distinct(named, "item", "id")


def approx_daily_count_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median, 90th and 99th percentile of lines per selling day."""
    per_day = keyed.count_by(basket_lines(spark, tables).select("date"), "date")
    return approx.approx_quantiles(per_day, "n", [0.5, 0.9, 0.99])


def approx_top10_items(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most sold items from a frequent-items sketch, with estimated counts."""
    return approx.approx_top(basket_lines(spark, tables).select("item"), "item", 10)
