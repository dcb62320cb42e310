"""Least-squares line fits as one distributed aggregation.

Spark's ``regr_slope`` and ``regr_intercept`` keep running means and
co-moments per task and merge them, so a fit over any number of points
costs one pass and a few numbers per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_fit(points: DataFrame, t: str, y: str) -> DataFrame:
    """One row: ``intercept``, ``slope`` and ``days`` (points) of ``y ≈ intercept + slope·t``.

    Slope and intercept are null with fewer than two points.
    """
    yy, tt = F.col(y).cast("double"), F.col(t).cast("double")
    fit = points.agg(F.regr_intercept(yy, tt).alias("intercept"),
                     F.regr_slope(yy, tt).alias("slope"),
                     F.count(F.lit(1)).alias("days"))
    enough = F.col("days") >= 2
    return fit.select(F.when(enough, F.col("intercept")).alias("intercept"),
                      F.when(enough, F.col("slope")).alias("slope"),
                      F.col("days").cast("long").alias("days"))
