"""Products that stopped selling long before the shop closed, and probably ran out.

A quiet afternoon is no proof: slow sellers are often quiet for hours.  So the
lines that a product would usually have sold in the hours after its last sale
are estimated from what the shop sold in those hours that day.  If several were
to be expected and none came, the product had most likely run out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import calendar_date, valid_hour
from tillsight.plans.products import item_products
from tillsight.session import materialize
from tillsight.sources.tables import basket_lines

HOURS = 24
# Lines that must have been missed.  If sales come at random, none at all come by
# chance once in 150 times when five were to be expected.
MIN_MISSED = 5.0


def _per_hour(lines_in: Callable[[int], Column]) -> Column:
    """Sums of ``lines_in(hour)`` for every hour of the day, as an array of 24."""
    return F.array(*(F.coalesce(F.sum(lines_in(hour)), F.lit(0)) for hour in range(HOURS)))


def _sold_in(hour: int) -> Column:
    return F.when(F.col("hour") == hour, F.col("n"))


def _clock(second: str) -> Column:
    """``HH:mm:ss`` of a second of the day."""
    at = F.col(second)
    return F.format_string("%02d:%02d:%02d", F.floor(at / 3600), F.floor(at / 60) % 60, at % 60)


def early_stops(sales: DataFrame, min_missed: float = MIN_MISSED) -> DataFrame:
    """``date, product, lines, last_sale, closing, missed`` of every likely sell-out.

    ``lines`` is what the product sold that day, up to ``last_sale``; ``closing``
    is the shop's last sale of the day, and ``missed`` the lines it would usually
    have sold in the full hours in between.  A product's usual share of an
    hour's lines is taken over all days on which it sold, in all its spellings.
    Lines without a real date and time or without a product are left out.
    """
    # Numbers rather than texts: Spark hashes only values of fixed size when it aggregates.
    second = valid_hour("time") * 3600 + F.substring("time", 4, 2).try_cast("int") * 60 \
        + F.substring("time", 7, 2).try_cast("int")
    timed = sales.select(calendar_date("date").alias("day"), valid_hour("time").alias("hour"),
                         second.alias("second"), "item").where(
                             "day IS NOT NULL AND hour IS NOT NULL")
    grid = materialize(
        timed.join(item_products(sales), "item").where(F.col("product").isNotNull())
        .groupBy("product", "day", "hour").agg(F.count(F.lit(1)).alias("n"),
                                               F.max("second").alias("last")), "product-hours")
    shop = materialize(grid.groupBy("day").agg(_per_hour(_sold_in).alias("shop"),
                                               F.max("last").alias("closing")), "shop-hours")
    days = grid.groupBy("product", "day").agg(F.sum("n").alias("lines"),
                                              F.max("last").alias("last_sale")).join(shop, "day")
    around = days.groupBy("product").agg(_per_hour(lambda hour: F.get("shop", F.lit(hour))).alias(
        "open"))
    usual = grid.groupBy("product").agg(_per_hour(_sold_in).alias("sold")).join(
        around, "product").select(
            "product", F.zip_with("sold", "open", lambda sold, all_lines: F.when(
                all_lines > 0, sold / all_lines).otherwise(0.0)).alias("share"))
    last_hour = F.floor(F.col("last_sale") / 3600)
    expected = F.aggregate(
        F.filter(F.zip_with("shop", "share", lambda lines, share: lines * share),
                 lambda _, hour: hour > last_hour), F.lit(0.0), lambda total, lines: total + lines)
    return days.join(usual, "product").withColumn("missed", expected).where(
        F.col("missed") >= min_missed).select(
            F.date_format("day", "yyyy-MM-dd").alias("date"), "product", "lines",
            _clock("last_sale").alias("last_sale"), _clock("closing").alias("closing"), "missed")


def early_sellouts(spark: SparkSession, tables: str) -> DataFrame:
    """Products that most likely ran out long before closing time, by day."""
    return early_stops(basket_lines(spark, tables))
