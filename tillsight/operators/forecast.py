"""Daily volume models: calendar features and a seasonal linear model.

The model is ordinary least squares on a trend, day-of-week indicators and
three yearly harmonics, fitted with Spark ML's ``LinearRegression`` (normal
equations aggregated across tasks).  There is one row per selling day, so
the fit is small whatever the size of the log.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import day_index

HARMONICS = 3
DAYS_PER_YEAR = 365.25


def calendar_features(day: str = "day") -> list[Column]:
    """Trend, six weekday indicators (Sunday is the base) and yearly sine/cosine pairs."""
    d = F.col(day)
    cols = [day_index(d).cast("double").alias("t")]
    cols += [(F.dayofweek(d) == k).cast("double").alias(f"dow{k}") for k in range(2, 8)]
    angle = F.dayofyear(d).cast("double") * F.lit(2 * math.pi / DAYS_PER_YEAR)
    for k in range(1, HARMONICS + 1):
        cols += [F.sin(angle * k).alias(f"sin{k}"), F.cos(angle * k).alias(f"cos{k}")]
    return cols


WEEKLY_FEATURES = ["t"] + [f"dow{k}" for k in range(2, 8)]
FEATURES = WEEKLY_FEATURES + [f"{f}{k}" for k in range(1, HARMONICS + 1) for f in ("sin", "cos")]


def fit_daily_model(per_day: DataFrame, day: str = "day", value: str = "n",
                    features: list[str] = FEATURES):
    """Fit the linear model of some of the calendar features to (day, value) rows."""
    train = per_day.select(*calendar_features(day), F.col(value).cast("double").alias("label"))
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(train)
    return LinearRegression(featuresCol="features", labelCol="label", solver="normal") \
        .fit(assembled)


def forecast_days(spark: SparkSession, model, first_day: str, days: int,
                  features: list[str] = FEATURES) -> DataFrame:
    """Predictions for ``days`` consecutive days starting at ``first_day`` (yyyy-MM-dd)."""
    future = spark.range(days).select(
        F.date_add(F.to_date(F.lit(first_day)), F.col("id").cast("int")).alias("day"))
    feats = future.select("day", *calendar_features("day"))
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(feats)
    return model.transform(assembled).select(
        F.date_format("day", "yyyy-MM-dd").alias("date"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast"))


def forecast_volume(per_day: DataFrame, first_day: date, days: int) -> DataFrame:
    """``date, forecast``: lines expected on the ``days`` days from ``first_day`` on.

    The pattern follows from the selling days there are: trend, weekday and season
    from two years on, trend and weekday from four weeks on, and their mean before
    that.  No row without any selling day.
    """
    spark = per_day.sparkSession
    past = per_day.agg(F.count(F.lit(1)).alias("count"), F.avg("n").alias("mean"),
                       F.datediff(F.max("day"), F.min("day")).alias("span")).first()
    if not past["count"]:
        return spark.createDataFrame([], "date string, forecast double")
    if past["count"] < 28:
        return spark.range(days).select(
            F.date_format(F.date_add(F.lit(first_day), F.col("id").cast("int")),
                          "yyyy-MM-dd").alias("date"), F.lit(past["mean"]).alias("forecast"))
    features = FEATURES if past["span"] >= 2 * DAYS_PER_YEAR - 28 else WEEKLY_FEATURES
    return forecast_days(spark, fit_daily_model(per_day, features=features),
                         first_day.isoformat(), days, features)


# Days after which a sale counts half in an item's share of sales.
HALF_LIFE_DAYS = 90
# Average selling days without a sale that every item is taken to have had before its first.
UNSOLD_DAYS = 7


def item_demand(item_days: DataFrame, target: date, volume: float,
                half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """``item, date, forecast``: lines of every item expected on ``target``.

    ``item_days`` has ``item, day, n``; days from ``target`` on are ignored.  An
    item's share of all lines since it first sold, recent days weighing more, is
    applied to ``volume``, the lines the shop expects that day.  Every item that
    ever sold has a row; one that stopped selling fades out.  A week without
    sales is added before the first one, so that a single sale of a new item
    does not count as its daily rate.
    """
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(target), F.col("day")) / F.lit(half_life))
    aged = item_days.where(F.col("day") < F.lit(target)).withColumn("n", F.col("n") * weight)
    # One row per selling day, so the running total over them is small.
    days = aged.groupBy("day").agg(F.sum("n").alias("n"))
    later = Window.orderBy(F.desc("day"))
    unsold = F.lit(UNSOLD_DAYS) * F.avg("n").over(Window.partitionBy())
    since = days.select(F.col("day").alias("first"), (F.sum("n").over(later) + unsold).alias("all"))
    items = aged.groupBy("item").agg(F.sum("n").alias("n"), F.min("day").alias("first"))
    return items.join(since, "first").select(
        "item", F.lit(target.isoformat()).alias("date"),
        (F.col("n") / F.col("all") * F.lit(volume)).alias("forecast"))
