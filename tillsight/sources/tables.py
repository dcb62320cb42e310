"""Stored tables: the sales log, export lines, the till feed, the menu, tills and receipts.

Tables are Parquet folders named ``<name>.parquet`` below one folder.
Reading them through ``spark.read.parquet`` keeps column pruning and
predicate pushdown: a query that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layouts of the tables this library works on.
BASKET_LINES = "basket_lines"   # date, time, id, item: one row per unit sold
TILL_LINES = "till_lines"       # file_name, line_no, value: one row per export line
TILL_FEED = "till_feed"         # msg_id, sent_at, date, time, id, item: one row per message

MENU_ITEMS = "menu_items"       # menu_id, item, category: one row per menu entry
TILLS = "tills"                 # till_id, shop, sends: one row per till
RECEIPTS = "receipts"           # id, till_id: one row per basket of the exports and the feed

SALES_SCHEMA = "date string, time string, id string, item string"
LINES_SCHEMA = "file_name string, line_no bigint, value string"
FEED_SCHEMA = ("msg_id bigint, sent_at timestamp, date string, time string, "
               "id string, item string")


def table_path(tables: str, name: str) -> str:
    """Location of table ``name`` below the folder ``tables``."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def basket_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The sales log: four text fields per unit sold, never typed."""
    return read_table(spark, tables, BASKET_LINES)


def till_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines of the till export files, known by file name and line number."""
    return read_table(spark, tables, TILL_LINES)


def till_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Sale messages in the order the collector received them."""
    return read_table(spark, tables, TILL_FEED)


def menu_items(spark: SparkSession, tables: str) -> DataFrame:
    """The printed menu, with a category per entry."""
    return read_table(spark, tables, MENU_ITEMS)


def tills(spark: SparkSession, tables: str) -> DataFrame:
    """The tills, the shops they stand in, and how they deliver their sales."""
    return read_table(spark, tables, TILLS)


def receipts(spark: SparkSession, tables: str) -> DataFrame:
    """The till at which each basket was sold."""
    return read_table(spark, tables, RECEIPTS)
