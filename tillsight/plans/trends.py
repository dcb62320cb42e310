"""Trends, forecasts and unusual days over lines sold per day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import calendar_date, day_index
from tillsight.operators.forecast import forecast_volume, item_demand
from tillsight.operators.trend import line_fit
from tillsight.session import materialize
from tillsight.sources.tables import basket_lines


def calendar_day_counts(sales: DataFrame) -> DataFrame:
    """Lines per real calendar day; ``yyyy-MM-dd`` and ``yyyy/MM/dd`` spellings merged."""
    days = sales.select(calendar_date("date").alias("day")).where(F.col("day").isNotNull())
    return days.groupBy("day").agg(F.count(F.lit(1)).alias("n"))


DAILY_COUNT_TREND_SQL = """
WITH d AS (
  SELECT coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%Y/%m/%d'))::DATE AS day
  FROM basket_lines
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')),
c AS (SELECT day - DATE '2021-01-04' AS t, count(*) AS n FROM d WHERE day IS NOT NULL GROUP BY day)
SELECT CASE WHEN count(*) >= 2 THEN regr_intercept(n, t) END AS intercept,
       CASE WHEN count(*) >= 2 THEN regr_slope(n, t) END AS slope,
       count(*) AS days
FROM c"""


def daily_count_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Straight-line trend of lines per day against days since 2021-01-04."""
    per_day = calendar_day_counts(basket_lines(spark, tables).select("date"))
    return line_fit(per_day.withColumn("t", day_index("day")), "t", "n")


FORECAST_DAYS = 28


def daily_volume_forecast(spark: SparkSession, tables: str,
                          days: int = FORECAST_DAYS) -> DataFrame:
    """Lines per day forecast for the ``days`` days after the log ends.

    Fitted on the selling days; closed days are not treated as zero demand.
    """
    per_day = materialize(calendar_day_counts(basket_lines(spark, tables).select("date")),
                          "day-counts")
    last = per_day.agg(F.max("day")).first()[0]
    return forecast_volume(per_day, last + timedelta(days=1) if last else date.today(), days)


def item_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Next-day lines of every item ever sold, for the day after the log ends.

    The log is reduced once to lines per item and day; see
    :func:`tillsight.operators.forecast.item_demand`.
    """
    sales = basket_lines(spark, tables).where(F.col("item").isNotNull())
    grid = materialize(sales.select("item", calendar_date("date").alias("day"))
                       .where(F.col("day").isNotNull())
                       .groupBy("item", "day").agg(F.count(F.lit(1)).alias("n")), "item-days")
    last = grid.agg(F.max("day")).first()[0]
    if last is None:
        return spark.createDataFrame([], "item string, date string, forecast double")
    target = last + timedelta(days=1)
    per_day = grid.groupBy("day").agg(F.sum("n").alias("n"))
    return item_demand(grid, target, forecast_volume(per_day, target, 1).first()["forecast"])


UNUSUAL_DAYS_SQL = """
WITH d AS (
  SELECT coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%Y/%m/%d'))::DATE AS day
  FROM basket_lines
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')),
sold AS (SELECT day, count(*) AS n FROM d WHERE day IS NOT NULL GROUP BY day),
span AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM sold),
days AS (SELECT day, coalesce(n, 0) AS n FROM span LEFT JOIN sold USING (day)),
around AS (
  SELECT a.day, a.n, median(b.n) AS usual FROM days a
  JOIN days b ON abs(a.day - b.day) IN (7, 14, 21, 28) GROUP BY a.day, a.n)
SELECT strftime(day, '%Y-%m-%d') AS date, n, usual FROM around
WHERE n <> usual AND (n >= 2 * usual OR 2 * n <= usual)"""

# Weeks before and after a day that tell what is usual for it.
WEEKS_AROUND = 4


def unusual_volumes(per_day: DataFrame) -> DataFrame:
    """``date, n, usual`` of days with at least twice or at most half the usual lines.

    ``per_day`` has ``day, n``; days between the first and the last without a row
    had no sales.  ``usual`` is the median of the same weekday in the four weeks
    before and after.  Every day is sent to its neighbours, so no task needs the
    whole calendar in order.
    """
    span = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")) \
        .where(F.col("first").isNotNull())
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    days = calendar.join(per_day, "day", "left").select("day", F.coalesce("n", F.lit(0)).alias("n"))
    offsets = F.array(*(F.lit(7 * week) for week in range(-WEEKS_AROUND, WEEKS_AROUND + 1)))
    near = days.select(F.explode(offsets).alias("offset"), "day", "n").select(
        F.date_add("day", F.col("offset")).alias("day"),
        F.when(F.col("offset") == 0, F.col("n")).alias("own"),
        F.when(F.col("offset") != 0, F.col("n")).alias("other"))
    around = near.groupBy("day").agg(F.max("own").alias("n"), F.median("other").alias("usual"))
    # Days outside the span have no lines of their own, lonely ones no usual number.
    return around.where((F.col("n") != F.col("usual")) & (
        (F.col("n") >= 2 * F.col("usual")) | (2 * F.col("n") <= F.col("usual")))).select(
            F.date_format("day", "yyyy-MM-dd").alias("date"), "n", "usual")


def unusual_days(spark: SparkSession, tables: str) -> DataFrame:
    """Days that sold far more or far less than is usual for their weekday."""
    return unusual_volumes(calendar_day_counts(basket_lines(spark, tables).select("date")))
