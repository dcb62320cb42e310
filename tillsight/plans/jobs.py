"""Whole jobs: a folder of till export files in, report files out.

``sales_report`` and ``sales_export`` are the main report and export jobs;
``first_field_daily_counts`` is the simplest day count, by first field, and
``table_sales_report`` runs the main report on the stored sales table.

Every job reads its input once.  The lines are reduced to a (date, item)
grid of line counts in one aggregation; the grid has one row per day and
item, so it is small, and it is written once to the shared folder.  Day
counts, day item lists and item rankings are all derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import keyed, ranking
from tillsight.session import materialize
from tillsight.sinks import files
from tillsight.sources import lines as L

RANKING_SCHEMA = "report string, pos bigint, item string, n bigint"


def sales_grid(sales: DataFrame) -> DataFrame:
    """Lines per (date, item), written once: the one shuffle of a job over its input."""
    return materialize(keyed.count_by(sales.select("date", "item"), "date", "item"), "sales-grid")


def day_counts(grid: DataFrame) -> DataFrame:
    return grid.groupBy("date").agg(F.sum("n").alias("n"))


def day_items(grid: DataFrame) -> DataFrame:
    """Distinct non-null items per day, sorted; ``[]`` for a day of null items."""
    return keyed.distinct_values(grid, "date", "item", "items")


def item_totals(grid: DataFrame) -> DataFrame:
    """Lines per non-null item."""
    return grid.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("n").alias("n"))


def rankings(items: DataFrame) -> DataFrame:
    """Most, least, top ten and bottom ten items as (report, pos, item, n)."""
    def tagged(df: DataFrame, report: str) -> DataFrame:
        return df.select(F.lit(report).alias("report"), "pos", "item", "n")

    most = ranking.top_k(items, "item", 1)
    least = ranking.bottom_k(items, "item", 1)
    return tagged(most, "most").unionByName(tagged(least, "least")) \
        .unionByName(tagged(ranking.top_k(items, "item", 10), "top10")) \
        .unionByName(tagged(ranking.bottom_k(items, "item", 10), "bottom10"))


def _export_lines(spark: SparkSession, input_folder: str, drop_headers: bool) -> DataFrame:
    lines = L.read_lines(spark, input_folder)
    return lines.where(~L.is_header()) if drop_headers else lines


def sales_report(spark: SparkSession, input_folder: str, output_prefix: str,
                 drop_headers: bool = False) -> DataFrame:
    """The main job: day counts and day item lists as tuple text, item rankings returned.

    Every line must split into exactly four fields or the job fails.  Header
    lines are data (day ``Date``, item ``Item``) unless ``drop_headers``.
    Writes ``<prefix>/day-list-count`` with one ``(date, n)`` line per day
    and ``<prefix>/daily-items-list`` with one ``(date, [items])`` line per
    day.
    """
    grid = sales_grid(L.parse_strict(_export_lines(spark, input_folder, drop_headers)))
    files.write_key_counts(day_counts(grid), "date", "n", f"{output_prefix}/day-list-count")
    files.write_key_lists(day_items(grid), "date", "items", f"{output_prefix}/daily-items-list")
    return rankings(item_totals(grid))


EXPORT_OUTPUTS = ("day_counts", "day_items", "max_item", "min_item")


def sales_export(spark: SparkSession, input_folder: str, output_prefix: str,
                 drop_headers: bool = False) -> DataFrame:
    """The export job: four text outputs, returned as (output, line) rows read back.

    ``day_counts`` and ``day_items`` hold tuple text per day; ``max_item``
    and ``min_item`` hold the bare name of the most and least sold item.
    Lines are checked and headers treated as in :func:`sales_report`.
    """
    grid = sales_grid(L.parse_strict(_export_lines(spark, input_folder, drop_headers)))
    items = item_totals(grid)
    files.write_key_counts(day_counts(grid), "date", "n", f"{output_prefix}/day_counts")
    files.write_key_lists(day_items(grid), "date", "items", f"{output_prefix}/day_items")
    files.write_lines(ranking.arg_max(items, "item"), "item", f"{output_prefix}/max_item")
    files.write_lines(ranking.arg_min(items, "item"), "item", f"{output_prefix}/min_item")
    outputs = [files.read_lines(spark, f"{output_prefix}/{name}")
               .select(F.lit(name).alias("output"), "line") for name in EXPORT_OUTPUTS]
    result = outputs[0]
    for more in outputs[1:]:
        result = result.unionByName(more)
    return result


def first_field_daily_counts(spark: SparkSession, input_folder: str,
                             output_prefix: str) -> DataFrame:
    """Lines per first field (the text before the first comma), accepting any line.

    Writes ``<prefix>/day-list-count`` as ``(date, n)`` tuple text and
    returns the counts read back from the written lines' source.
    """
    dates = L.read_lines(spark, input_folder).select(L.first_field().alias("date"))
    counts = materialize(keyed.count_by(dates, "date"), "first-field-counts")
    files.write_key_counts(counts, "date", "n", f"{output_prefix}/day-list-count")
    return counts


def table_sales_report(sales: DataFrame, output_prefix: str) -> DataFrame:
    """The main report on a stored sales table.

    Writes ``<prefix>/day_counts`` (date, n) and ``<prefix>/day_items``
    (date, items) as Parquet tables and returns the item rankings; null
    items are counted per day but left out of lists and rankings.
    """
    grid = sales_grid(sales)
    day_counts(grid).write.mode("errorifexists").parquet(f"{output_prefix}/day_counts")
    day_items(grid).write.mode("errorifexists").parquet(f"{output_prefix}/day_items")
    return rankings(item_totals(grid))
