"""Exports of sales-log results: plain names, tuple text, CSV and JSON lines.

Each query writes a fresh folder below the session's checkpoint folder and
returns the folder read back, so what is returned is what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.plans import sales
from tillsight.session import work_folder
from tillsight.sinks import files
from tillsight.sources.tables import basket_lines


def write_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct non-null item names written one per line, unquoted."""
    names = basket_lines(spark, tables).select("item").where(F.col("item").isNotNull()).distinct()
    out = work_folder(spark, "item-names")
    files.write_lines(names, "item", out)
    return files.read_lines(spark, out)


def write_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Item counts written as ``('item', n)`` lines."""
    out = work_folder(spark, "item-counts-text")
    files.write_key_counts(sales.item_counts(spark, tables), "item", "n", out)
    return files.read_lines(spark, out)


def write_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Daily distinct items written as ``('date', ['a', 'b'])`` lines."""
    out = work_folder(spark, "daily-items-text")
    files.write_key_lists(sales.daily_distinct_items(spark, tables), "date", "items", out)
    return files.read_lines(spark, out)


def export_item_counts_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Item counts as CSV with a header, read back with the same conventions."""
    out = work_folder(spark, "item-counts-csv")
    files.write_csv(sales.item_counts(spark, tables), out)
    return files.read_csv(spark, out, "item string, n bigint")


def export_daily_items_json(spark: SparkSession, tables: str) -> DataFrame:
    """Daily distinct item lists as JSON lines, read back."""
    out = work_folder(spark, "daily-items-json")
    files.write_json_lines(sales.daily_distinct_items(spark, tables), out)
    return files.read_json_lines(spark, out, "date string, items array<string>")
