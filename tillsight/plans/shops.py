"""Shops and tills: who sold what, and which tills deliver late.

Baskets of the till exports and the feed are traced to their till through the
receipts, and from there to the shop.  Lines are counted per basket before
they meet the receipts, so a basket number shared by very many lines costs a
few rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import iso_date, sale_month, utc_day
from tillsight.plans.loads import loaded_rows_of
from tillsight.sources.tables import receipts, till_feed, till_lines, tills

SHOP_REPORT_SQL = """
WITH lines AS (
  SELECT split_part(value, ',', 1) AS date, split_part(value, ',', 3) AS id,
         split_part(value, ',', 4) AS item
  FROM till_lines
  WHERE value <> 'Date,Time,Transaction,Item' AND len(string_split(value, ',')) = 4
  UNION ALL
  SELECT date, id, item FROM (SELECT DISTINCT msg_id, date, id, item FROM till_feed)),
placed AS (
  SELECT strftime(coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%Y/%m/%d')),
                  '%Y-%m') AS month, shop, lines.id, item
  FROM lines LEFT JOIN receipts USING (id) LEFT JOIN tills USING (till_id)
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')),
totals AS (
  SELECT month, shop, count(*) AS lines, count(DISTINCT id) AS baskets
  FROM placed WHERE month IS NOT NULL GROUP BY ALL),
best AS (
  SELECT month, shop, item AS top_item FROM placed WHERE item IS NOT NULL
  GROUP BY month, shop, item
  QUALIFY row_number() OVER (PARTITION BY month, shop ORDER BY count(*) DESC, item) = 1)
SELECT t.month, t.shop, t.lines, t.baskets, top_item, t.lines - p.lines AS change
FROM totals t
LEFT JOIN best b ON b.month = t.month AND b.shop IS NOT DISTINCT FROM t.shop
LEFT JOIN totals p ON p.shop IS NOT DISTINCT FROM t.shop
  AND (p.month || '-01')::DATE + INTERVAL 1 MONTH = (t.month || '-01')::DATE"""


def monthly_shop_report(sales: DataFrame, baskets: DataFrame, shops: DataFrame) -> DataFrame:
    """Per month and shop: lines, baskets, best seller, and change from the month before.

    ``sales`` has ``date, id, item`` per line, ``baskets`` the till of each
    basket and ``shops`` the shop of each till.  Lines whose basket, till or
    shop is unknown are reported under a null shop; lines without a real date
    are left out.  ``change`` is null if the shop sold nothing the month
    before.
    """
    held = sales.select(sale_month().alias("month"), "id", "item").where(
        F.col("month").isNotNull()).groupBy("id", "month", "item").agg(
            F.count(F.lit(1)).alias("n"))
    placed = (held.join(baskets.select("id", "till_id"), "id", "left")
              .join(shops.select("till_id", "shop"), "till_id", "left"))
    # One of a basket's rows stands for the basket, so items and baskets count in one pass.
    row = F.row_number().over(Window.partitionBy("id", "month", "shop").orderBy("item"))
    items = (placed.withColumn("basket", ((row == 1) & F.col("id").isNotNull()).cast("bigint"))
             .groupBy("month", "shop", "item")
             .agg(F.sum("n").alias("n"), F.sum("basket").alias("baskets")))
    best = F.min(F.when(F.col("item").isNotNull(), F.struct(-F.col("n"), "item")))
    report = items.groupBy("month", "shop").agg(
        F.sum("n").alias("lines"), F.sum("baskets").alias("baskets"),
        best["item"].alias("top_item"))
    by_month = Window.partitionBy("shop").orderBy("month")
    before = F.date_format(F.add_months(F.to_date("month", "yyyy-MM"), -1), "yyyy-MM")
    change = F.when(F.lag("month").over(by_month) == before,
                    F.col("lines") - F.lag("lines").over(by_month))
    return report.select("month", "shop", "lines", "baskets", "top_item", change.alias("change"))


def delivered_sales(spark: SparkSession, tables: str) -> DataFrame:
    """``date, id, item`` of all good export lines and of every feed message once."""
    messages = till_feed(spark, tables).select("msg_id", "date", "id", "item").distinct()
    return loaded_rows_of(till_lines(spark, tables)).select("date", "id", "item").unionByName(
        messages.drop("msg_id"))


def shop_report(spark: SparkSession, tables: str) -> DataFrame:
    """The shops compared month by month, over till exports and the till feed."""
    return monthly_shop_report(delivered_sales(spark, tables), receipts(spark, tables),
                               tills(spark, tables))


TILL_DELAYS_SQL = """
WITH m AS (
  SELECT DISTINCT msg_id, id, timezone('UTC', sent_at) AS sent_at,
         timezone('UTC', sent_at)::DATE - try_strptime(date, '%Y-%m-%d')::DATE AS delay
  FROM till_feed),
t AS (
  SELECT till_id, count(*) AS n, count(*) FILTER (WHERE delay > 0) AS late,
         max(delay)::INT AS max_delay_days, max(sent_at) AS last_sent_at
  FROM m LEFT JOIN receipts USING (id) GROUP BY till_id)
SELECT coalesce(t.till_id, s.till_id) AS till_id, shop, coalesce(n, 0) AS n,
       coalesce(late, 0) AS late, max_delay_days, last_sent_at
FROM t FULL JOIN tills s ON t.till_id = s.till_id
WHERE t.n IS NOT NULL OR s.sends = 'messages'"""


def delays_per_till(feed: DataFrame, baskets: DataFrame, shops: DataFrame) -> DataFrame:
    """Per till: its messages, those sent on a later day than the sale, and when it last sent.

    Tills that should send messages but never did have a row with 0
    messages; messages without a known till form one row with a null till.
    """
    messages = feed.select("msg_id", "id", "sent_at", F.datediff(
        utc_day("sent_at"), iso_date("date")).alias("delay")).distinct()
    figures = {"n": F.sum, "late": F.sum, "max_delay_days": F.max, "last_sent_at": F.max}
    per_basket = messages.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("delay") > 0, 1)).alias("late"),
        F.max("delay").alias("max_delay_days"), F.max("sent_at").alias("last_sent_at"))
    per_till = per_basket.join(baskets.select("id", "till_id"), "id", "left").groupBy(
        "till_id").agg(*(merge(name).alias(name) for name, merge in figures.items()))
    both = per_till.join(shops.select("till_id", "shop", "sends"), "till_id", "full_outer")
    return both.where(F.col("n").isNotNull() | (F.col("sends") == "messages")).select(
        "till_id", "shop", F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("late", F.lit(0)).alias("late"), "max_delay_days", "last_sent_at")


def till_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Late messages and last sign of life of every till that sends messages."""
    return delays_per_till(till_feed(spark, tables), receipts(spark, tables),
                           tills(spark, tables))
