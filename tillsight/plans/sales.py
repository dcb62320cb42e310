"""Volume and popularity queries over the stored sales log ``basket_lines``.

Dates and items are compared as exact text: ``2021/04/11`` is a day apart
from ``2021-04-11``, and ``'Rye roll '`` is not ``'Rye roll'``.  Nothing is
trimmed or case-folded.  Ties in rankings go to the first key in code-point
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import calendar_date, iso_date, valid_hour
from tillsight.operators import keyed, ranking
from tillsight.plans import jobs
from tillsight.session import work_folder
from tillsight.sources.tables import basket_lines


def _sales(spark: SparkSession, tables: str) -> DataFrame:
    return basket_lines(spark, tables)


def _named_items(spark: SparkSession, tables: str) -> DataFrame:
    return _sales(spark, tables).where(F.col("item").isNotNull())


# ---------------------------------------------------------------- per day

DAILY_COUNTS_SQL = "SELECT date, count(*) AS n FROM basket_lines GROUP BY date"


def daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines sold per day (rows per distinct date text)."""
    return keyed.count_by(_sales(spark, tables).select("date"), "date")


DAILY_DISTINCT_ITEMS_SQL = """
SELECT date, coalesce(list(DISTINCT item ORDER BY item) FILTER (WHERE item IS NOT NULL),
                      []::VARCHAR[]) AS items
FROM basket_lines GROUP BY date"""


def daily_distinct_items(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct items sold each day, sorted; ``[]`` for a day of null items."""
    return keyed.distinct_values(_sales(spark, tables), "date", "item", "items")


DAILY_ITEMS_SQL = """
SELECT date, coalesce(list(item ORDER BY item) FILTER (WHERE item IS NOT NULL),
                      []::VARCHAR[]) AS items
FROM basket_lines GROUP BY date"""


def daily_items(spark: SparkSession, tables: str) -> DataFrame:
    """Every item sold each day, repeats kept, sorted."""
    return keyed.values_with_repeats(_sales(spark, tables), "date", "item", "items")


DAILY_BASKET_COUNTS_SQL = """
SELECT date, count(DISTINCT id) AS baskets, count(*) AS lines
FROM basket_lines GROUP BY date"""


def daily_basket_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct baskets and lines per day: the true transaction count next to lines."""
    return keyed.count_and_distinct(_sales(spark, tables), "date", "id",
                                    lines="lines", distinct="baskets") \
        .select("date", "baskets", "lines")


DAILY_BASKET_VALUE_SQL = """
SELECT date, count(*) AS baskets, sum(size) AS lines, avg(size) AS mean_size,
       max(size) AS largest
FROM (SELECT date, id, count(*) AS size FROM basket_lines WHERE id IS NOT NULL
      GROUP BY date, id)
GROUP BY date"""


def daily_basket_value(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: baskets, their lines, mean lines per basket and the largest basket.

    A basket is a distinct id within the day's rows; rows with a null id are
    left out.  Two aggregations, both partial before their shuffle.
    """
    sized = keyed.count_by(_sales(spark, tables).where(F.col("id").isNotNull())
                           .select("date", "id"), "date", "id", name="size")
    return sized.groupBy("date").agg(
        F.count(F.lit(1)).alias("baskets"), F.sum("size").alias("lines"),
        F.avg("size").alias("mean_size"), F.max("size").alias("largest"))


DAILY_ITEM_COUNTS_SQL = """
SELECT date, item, count(*) AS n FROM basket_lines GROUP BY date, item"""


def daily_item_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per (day, item); null items form their own group per day."""
    return keyed.count_by(_sales(spark, tables).select("date", "item"), "date", "item")


ITEM_DAILY_SHARE_SQL = """
SELECT date, item, n, n / sum(n) OVER (PARTITION BY date) AS share
FROM (SELECT date, item, count(*) AS n FROM basket_lines WHERE item IS NOT NULL
      GROUP BY date, item)"""


def item_daily_share(spark: SparkSession, tables: str) -> DataFrame:
    """Each item's share of the day's named lines, to spot items gaining or losing ground.

    The window by day runs over the (day, item) counts, so a day's task holds
    one row per item sold that day, however busy the day.
    """
    grid = keyed.count_by(_named_items(spark, tables).select("date", "item"), "date", "item")
    day = Window.partitionBy("date")
    return grid.withColumn("share", F.col("n") / F.sum("n").over(day))


DAILY_TOP_ITEM_SQL = """
SELECT date, item, n FROM (
  SELECT date, item, n, row_number() OVER (PARTITION BY date ORDER BY n DESC, item) AS r
  FROM (SELECT date, item, count(*) AS n FROM basket_lines
        WHERE item IS NOT NULL GROUP BY date, item))
WHERE r = 1"""


def daily_top_item(spark: SparkSession, tables: str) -> DataFrame:
    """The best-selling item of each day."""
    grid = keyed.count_by(_named_items(spark, tables).select("date", "item"), "date", "item")
    return ranking.top_k_per_group(grid, "date", "item", 1).select("date", "item", "n")


DAILY_TOP3_ITEMS_SQL = """
SELECT date, r AS pos, item, n FROM (
  SELECT date, item, n,
         CAST(row_number() OVER (PARTITION BY date ORDER BY n DESC, item) AS BIGINT) AS r
  FROM (SELECT date, item, count(*) AS n FROM basket_lines
        WHERE item IS NOT NULL GROUP BY date, item))
WHERE r <= 3"""


def daily_top3_items(spark: SparkSession, tables: str) -> DataFrame:
    """The three best-selling items of each day, ranked."""
    grid = keyed.count_by(_named_items(spark, tables).select("date", "item"), "date", "item")
    return ranking.top_k_per_group(grid, "date", "item", 3)


MONTHLY_COUNTS_SQL = """
WITH d AS (
  SELECT coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%Y/%m/%d'))::DATE AS day
  FROM basket_lines
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}'))
SELECT strftime(day, '%Y-%m') AS month, count(*) AS n, count(DISTINCT day) AS days
FROM d WHERE day IS NOT NULL GROUP BY 1"""


def monthly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines and selling days per calendar month; both date spellings count."""
    days = _sales(spark, tables).select(calendar_date("date").alias("day")) \
        .where(F.col("day").isNotNull())
    return days.groupBy(F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("day").alias("days"))


HOURLY_COUNTS_SQL = """
SELECT CAST(substr(time, 1, 2) AS INTEGER) AS hour, count(*) AS lines,
       count(DISTINCT id) AS baskets
FROM basket_lines
WHERE regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY 1"""


def hourly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines and distinct baskets per hour of the day, valid times only."""
    hours = _sales(spark, tables).select(valid_hour("time").alias("hour"), "id") \
        .where(F.col("hour").isNotNull())
    return hours.groupBy("hour").agg(F.count(F.lit(1)).alias("lines"),
                                     F.count_distinct("id").alias("baskets"))


WEEKDAY_COUNTS_SQL = """
WITH d AS (
  SELECT coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%Y/%m/%d'))::DATE AS day, id
  FROM basket_lines
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}'))
SELECT CAST(isodow(day) AS INTEGER) AS weekday, strftime(day, '%A') AS name,
       count(*) AS lines, count(DISTINCT id) AS baskets, count(DISTINCT day) AS days
FROM d WHERE day IS NOT NULL GROUP BY 1, 2"""


def weekday_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, baskets and selling days per weekday (1 = Monday), both date spellings read."""
    days = _sales(spark, tables).select(calendar_date("date").alias("day"), "id") \
        .where(F.col("day").isNotNull())
    weekday = ((F.dayofweek("day") + 5) % 7 + 1).alias("weekday")
    return days.groupBy(weekday, F.date_format("day", "EEEE").alias("name")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("baskets"),
        F.count_distinct("day").alias("days"))


BUSIEST_DAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, date) AS BIGINT) AS pos, date, n
FROM (SELECT date, count(*) AS n FROM basket_lines GROUP BY date)
ORDER BY pos LIMIT 10"""


def busiest_days(spark: SparkSession, tables: str) -> DataFrame:
    """The ten days with the most lines, ranked."""
    return ranking.top_k(daily_counts(spark, tables), "date", 10).select("pos", "date", "n")


# ---------------------------------------------------------------- per item

ITEM_COUNTS_SQL = "SELECT item, count(*) AS n FROM basket_lines GROUP BY item"


def item_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per item text; the null item is one row."""
    return keyed.count_by(_sales(spark, tables).select("item"), "item")


def _named_item_counts(spark: SparkSession, tables: str) -> DataFrame:
    return keyed.count_by(_named_items(spark, tables).select("item"), "item")


MOST_POPULAR_ITEM_SQL = """
SELECT item, count(*) AS n FROM basket_lines WHERE item IS NOT NULL
GROUP BY item ORDER BY n DESC, item LIMIT 1"""


def most_popular_item(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.arg_max(_named_item_counts(spark, tables), "item")


LEAST_POPULAR_ITEM_SQL = """
SELECT item, count(*) AS n FROM basket_lines WHERE item IS NOT NULL
GROUP BY item ORDER BY n, item LIMIT 1"""


def least_popular_item(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.arg_min(_named_item_counts(spark, tables), "item")


TOP10_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, item) AS BIGINT) AS pos, item, n
FROM (SELECT item, count(*) AS n FROM basket_lines WHERE item IS NOT NULL GROUP BY item)
ORDER BY pos LIMIT 10"""


def top10_items(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.top_k(_named_item_counts(spark, tables), "item", 10)


BOTTOM10_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n, item) AS BIGINT) AS pos, item, n
FROM (SELECT item, count(*) AS n FROM basket_lines WHERE item IS NOT NULL GROUP BY item)
ORDER BY pos LIMIT 10"""


def bottom10_items(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.bottom_k(_named_item_counts(spark, tables), "item", 10)


TIED_TOP_ITEMS_SQL = """
SELECT item, rank, n FROM (
  SELECT item, n, CAST(rank() OVER (ORDER BY n DESC) AS BIGINT) AS rank
  FROM (SELECT item, count(*) AS n FROM basket_lines WHERE item IS NOT NULL GROUP BY item))
WHERE rank <= 10"""


def tied_top_items(spark: SparkSession, tables: str) -> DataFrame:
    """Items ranked in the top ten when equal counts share a rank."""
    return ranking.ranked_with_ties(_named_item_counts(spark, tables), "item", 10)


TIED_BOTTOM_ITEMS_SQL = """
SELECT item, rank, n FROM (
  SELECT item, n, CAST(rank() OVER (ORDER BY n) AS BIGINT) AS rank
  FROM (SELECT item, count(*) AS n FROM basket_lines WHERE item IS NOT NULL GROUP BY item))
WHERE rank <= 10"""


def tied_bottom_items(spark: SparkSession, tables: str) -> DataFrame:
    """Items ranked in the bottom ten when equal counts share a rank."""
    return ranking.ranked_with_ties(_named_item_counts(spark, tables), "item", 10,
                                    descending=False)


def item_count_list(spark: SparkSession, tables: str) -> DataFrame:
    """All item counts, null item included, as one sorted list in one row."""
    return keyed.gather_list(item_counts(spark, tables), "item")


def item_count_map(spark: SparkSession, tables: str) -> DataFrame:
    """All non-null item counts as one map in one row."""
    return keyed.gather_map(_named_item_counts(spark, tables), "item")


GROUP_VALUES_SQL = """
SELECT item, list(date ORDER BY date) AS dates FROM basket_lines
WHERE item IS NOT NULL GROUP BY item"""


def group_values(spark: SparkSession, tables: str) -> DataFrame:
    """Every date each item sold on, one entry per line, sorted."""
    return keyed.values_with_repeats(_named_items(spark, tables).select("item", "date"),
                                     "item", "date", "dates")


ITEM_BASKET_COUNTS_SQL = """
SELECT item, count(DISTINCT id) AS baskets, count(*) AS lines
FROM basket_lines WHERE item IS NOT NULL GROUP BY item"""


def item_basket_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct baskets and lines per item."""
    return keyed.count_and_distinct(_named_items(spark, tables), "item", "id",
                                    lines="lines", distinct="baskets") \
        .select("item", "baskets", "lines")


ITEM_FIRST_LAST_DAY_SQL = """
SELECT item, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days
FROM basket_lines
WHERE item IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
GROUP BY item"""


def _dated_items(spark: SparkSession, tables: str) -> DataFrame:
    return _named_items(spark, tables).where(iso_date("date").isNotNull()) \
        .select("item", "date")


def item_first_last_day(spark: SparkSession, tables: str) -> DataFrame:
    """First and last selling day per item and the number of days it sold."""
    return _dated_items(spark, tables).groupBy("item").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"))


NEW_ITEMS_PER_DAY_SQL = """
WITH f AS (
  SELECT item, min(date) AS date FROM basket_lines
  WHERE item IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  GROUP BY item)
SELECT date, list(item ORDER BY item) AS items, count(*) AS n FROM f GROUP BY date"""


def new_items_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Items sold for the first time in the whole log, per day."""
    first = _dated_items(spark, tables).groupBy("item").agg(F.min("date").alias("date"))
    return first.groupBy("date").agg(F.array_sort(F.collect_list("item")).alias("items"),
                                     F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- one read, three reports

FAN_OUT_REPORT_SQL = """
SELECT 'day' AS report, date AS key, count(*) AS n FROM basket_lines GROUP BY date
UNION ALL
SELECT 'day_items', date, count(DISTINCT item) FROM basket_lines GROUP BY date
UNION ALL
SELECT 'item', item, count(*) FROM basket_lines GROUP BY item"""


def fan_out(sales: DataFrame) -> DataFrame:
    """Day counts, distinct items per day and item counts from a single read.

    One scan feeds one pipeline with no branches: lines are counted per
    (date, item), each grid row is sent to its day and to its item, and one
    more aggregation per (report, key) yields the day's lines and distinct
    items and the item's lines.  Two shuffles, the second of aggregated rows;
    no branch, so nothing is read or aggregated twice.
    """
    grid = keyed.count_by(sales.select("date", "item"), "date", "item")
    routed = grid.select(F.explode(F.array(
        F.struct(F.lit("day").alias("report"), F.col("date").alias("key"), "n",
                 F.col("item").isNotNull().cast("long").alias("items")),
        F.struct(F.lit("item").alias("report"), F.col("item").alias("key"), "n",
                 F.lit(0).cast("long").alias("items")))).alias("_r")).select("_r.*")
    totals = routed.groupBy("report", "key").agg(F.sum("n").alias("n"),
                                                 F.sum("items").alias("items"))
    own = F.struct("report", "key", "n")
    items = F.struct(F.lit("day_items").alias("report"), "key", F.col("items").alias("n"))
    split = F.when(F.col("report") == "day", F.array(own, items)).otherwise(F.array(own))
    return totals.select(F.explode(split).alias("_r")).select("_r.*")


def fan_out_report(spark: SparkSession, tables: str) -> DataFrame:
    return fan_out(_sales(spark, tables))


def table_sales_report(spark: SparkSession, tables: str) -> DataFrame:
    """The main report on the stored sales table; day tables written, rankings returned."""
    return jobs.table_sales_report(_sales(spark, tables), work_folder(spark, "table-sales-report"))


def sum_grouped(spark: SparkSession, tables: str) -> DataFrame:
    """Each item's day counts as one list in order of date, with the list's total."""
    days = daily_item_counts(spark, tables)
    lists = days.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("date", "n")))
                                     .alias("days")).select("item", F.col("days.n").alias("counts"))
    totals = keyed.sum_grouped(lists.withColumn("key", F.struct("item", "counts")), "key", "counts")
    return totals.select("key.item", "key.counts", "n")


SUM_GROUPED_SQL = """
SELECT item, list(n ORDER BY date) AS counts, sum(n)::BIGINT AS n
FROM (SELECT date, item, count(*) AS n FROM basket_lines GROUP BY date, item) GROUP BY item"""
