"""Batch checks of the till feed: resends, late messages, and the log side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import iso_date, utc_day
from tillsight.operators import keyed
from tillsight.sources.tables import basket_lines, till_feed

FEED_RESENT_MESSAGES_SQL = """
SELECT msg_id, count(*) AS copies,
       count(DISTINCT (sent_at, date, time, id, item)) = 1 AS identical
FROM till_feed GROUP BY msg_id HAVING count(*) > 1"""


def resent_messages(feed: DataFrame) -> DataFrame:
    """Messages sent more than once, and whether all copies are equal in every column.

    Equal rows are counted together first (grouping treats nulls as equal),
    so identical copies collapse inside each task before the shuffle on
    ``msg_id``; a message is identical when it has one distinct row.
    """
    variants = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    return variants.groupBy("msg_id").agg(
        F.sum("_n").alias("copies"),
        (F.count(F.lit(1)) == 1).alias("identical")).where(F.col("copies") > 1)


def feed_resent_messages(spark: SparkSession, tables: str) -> DataFrame:
    return resent_messages(till_feed(spark, tables))


FEED_LATE_MESSAGES_SQL = """
WITH m AS (
  SELECT DISTINCT msg_id, date,
         CAST((sent_at AT TIME ZONE 'UTC')::DATE - strptime(date, '%Y-%m-%d')::DATE AS INTEGER)
           AS delay
  FROM till_feed)
SELECT date, count(*) AS n, count(*) FILTER (WHERE delay > 0) AS late,
       max(delay) AS max_delay_days
FROM m GROUP BY date"""


def late_messages(feed: DataFrame) -> DataFrame:
    """Per sale day: messages, messages sent on a later UTC day, and the largest delay.

    A sale date that is not a real ``yyyy-MM-dd`` date has no delay: its
    messages are counted in ``n`` only.

    Copies of a message share every column, so one row per (msg_id, date,
    delay) is one message.
    """
    delays = feed.select(
        "msg_id", "date",
        F.datediff(utc_day("sent_at"), iso_date("date")).alias("delay")
    ).distinct()
    return delays.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("delay") > 0, 1)).cast("long").alias("late"),
        F.max("delay").cast("int").alias("max_delay_days"))


def feed_late_messages(spark: SparkSession, tables: str) -> DataFrame:
    return late_messages(till_feed(spark, tables))


COGROUP_DAILY_COUNTS_SQL = """
WITH l AS (SELECT date, count(*) AS log_n FROM basket_lines GROUP BY date),
     f AS (SELECT date, count(DISTINCT msg_id) AS feed_n FROM till_feed GROUP BY date)
SELECT coalesce(l.date, f.date) AS date, coalesce(log_n, 0) AS log_n,
       coalesce(feed_n, 0) AS feed_n
FROM l FULL OUTER JOIN f ON l.date = f.date"""


def cogroup_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per day in the stored log next to distinct messages per day in the feed."""
    log = keyed.count_by(basket_lines(spark, tables).select("date"), "date", name="log_n")
    feed = till_feed(spark, tables).select("date", "msg_id").distinct() \
        .groupBy("date").agg(F.count(F.lit(1)).alias("feed_n"))
    both = log.join(feed, "date", "full_outer")
    return both.select("date", F.coalesce("log_n", F.lit(0)).alias("log_n"),
                       F.coalesce("feed_n", F.lit(0)).alias("feed_n"))
