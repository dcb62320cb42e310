"""One sales table from the stored log, the till exports and the till feed.

The sources hold different sales, so nothing is removed between them.  Lines with
a real date go to a table kept by sale month; all others, and damaged export
lines, are set aside with their source, so that every line can be accounted for.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import calendar_date
from tillsight.plans.loads import classified_rows
from tillsight.plans.products import item_products
from tillsight.session import work_folder
from tillsight.sources.tables import basket_lines, till_feed, till_lines

SALES_COLUMNS = ("source", "sold_on", "time", "id", "item", "product")
STORED_SCHEMA = ("source string, sold_on date, date string, time string, id string, item string, "
                 "product string, value string, kind string, month string")

# item_key(text) stands for the library's item key, registered as a function.
CONSOLIDATE_SALES_SQL = """
WITH lines AS (
  SELECT 'log' AS source, date, time, id, item FROM basket_lines
  UNION ALL
  SELECT 'export', split_part(value, ',', 1), split_part(value, ',', 2),
         split_part(value, ',', 3), split_part(value, ',', 4)
  FROM till_lines
  WHERE value <> 'Date,Time,Transaction,Item' AND len(string_split(value, ',')) = 4
  UNION ALL
  SELECT 'feed', date, time, id, item
  FROM (SELECT DISTINCT msg_id, date, time, id, item FROM till_feed)),
dated AS (
  SELECT *, coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%Y/%m/%d'))::DATE AS sold_on
  FROM lines
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}'))
SELECT source, sold_on, time, id, item, item_key(item) AS product
FROM dated WHERE sold_on IS NOT NULL"""


def write_consolidated(log: DataFrame, lines: DataFrame, feed: DataFrame, target: str) -> None:
    """Write all sales below ``target``, by kind and sale month.

    ``kind=sales`` holds the dated lines in a folder per month, and
    ``kind=quarantine`` the others with their fields, damaged export lines with
    their text.  Copies of a feed message count once.  Months of any size are
    cut into files of a fair one.
    """
    fields = ["date", "time", "id", "item"]
    exports = classified_rows(lines)
    sources = {"log": log, "export": exports.select(*fields, "value"),
               "feed": feed.select("msg_id", *fields).distinct().drop("msg_id")}
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True),
                  (table.withColumn("source", F.lit(name)) for name, table in sources.items()))
    dated = rows.withColumn("sold_on", calendar_date("date")).withColumn(
        "kind", F.when(F.col("sold_on").isNotNull(), "sales").otherwise("quarantine")).withColumn(
            "month", F.date_format("sold_on", "yyyy-MM"))
    dated.join(item_products(log, exports, feed), "item", "left").hint("rebalance", "kind", "month") \
        .write.mode("errorifexists").partitionBy("kind", "month").parquet(target)


def consolidated(spark: SparkSession, target: str) -> DataFrame:
    """The consolidated sales; a filter on ``month`` reads that month's files only."""
    return spark.read.schema(STORED_SCHEMA).parquet(target).where("kind = 'sales'").select(
        *SALES_COLUMNS, "month")


def set_aside(spark: SparkSession, target: str) -> DataFrame:
    """Lines without a real date and damaged export lines, with their source."""
    return spark.read.schema(STORED_SCHEMA).parquet(target).where("kind = 'quarantine'").select(
        "source", "date", "time", "id", "item", "value")


def consolidate_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Log, exports and feed as one dated sales table, freshly written."""
    target = work_folder(spark, "consolidated")
    write_consolidated(basket_lines(spark, tables), till_lines(spark, tables),
                       till_feed(spark, tables), target)
    return consolidated(spark, target).select(*SALES_COLUMNS)
