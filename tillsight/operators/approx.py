"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

Each is a mergeable sketch aggregated on the map side, so memory per group
is fixed whatever the data size:

* distinct counts use HyperLogLog sketches (Apache DataSketches, through
  Spark's ``hll_sketch_agg``); while a sketch holds few values it keeps them
  as a list, so small counts come out exact;
* quantiles use Spark's ``percentile_approx`` (Greenwald-Khanna summaries),
  which returns values that occur in the data;
* heavy hitters use Spark's ``approx_top_k`` (DataSketches frequent items).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ranking import top_k

# log2 of the HLL register count: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: relative rank error about 1/10000.
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch; count error is at most
# about 3.5 / 16384 of the rows (well inside 0.1%).
TRACKED_ITEMS = 16_384


def approx_distinct(df: DataFrame, key: str, value: str, name: str = "est",
                    lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``key``; 0 when all are null."""
    return df.groupBy(key).agg(distinct_estimate(value, lg_k).alias(name))


def distinct_estimate(value: str, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate estimating the distinct non-null texts of a column.

    The sketch ignores empty text, so every text is counted behind a prefix.
    """
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(F.concat(F.lit("="), F.col(value).cast("string")), lg_k)).cast("long")


def approx_quantiles(df: DataFrame, value: str, probabilities: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per probability ``q`` with ``value``, a value of the column at that rank."""
    qs = F.array(*[F.lit(float(p)) for p in probabilities])
    got = df.agg(F.percentile_approx(value, qs, accuracy).alias("_v"))
    return got.select(F.posexplode("_v").alias("_i", "value")) \
        .select(F.get(qs, F.col("_i")).alias("q"), F.col("value").cast("long").alias("value"))


def approx_top(df: DataFrame, key: str, k: int, tracked: int = TRACKED_ITEMS,
               fan_in: int | None = None) -> DataFrame:
    """The ``k`` most frequent non-null keys with estimated counts, ranked in ``pos``.

    Sketches merge as a two-level tree: every task builds one sketch, tasks
    are grouped ``fan_in`` ways (by task number) and merged per group, and
    the group sketches are merged once more.  No single task merges one
    sketch per input task.  ``fan_in`` defaults to the shuffle partitions.
    """
    spark = df.sparkSession
    fan_in = fan_in or int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = df.where(F.col(key).isNotNull())
    groups = named.groupBy((F.spark_partition_id() % F.lit(fan_in)).alias("_g")).agg(
        F.call_function("approx_top_k_accumulate", F.col(key), F.lit(tracked)).alias("_sk"))
    merged = groups.agg(F.call_function(
        "approx_top_k_estimate", F.call_function("approx_top_k_combine", F.col("_sk")),
        F.lit(k)).alias("_top"))
    rows = merged.select(F.explode("_top").alias("_e")).select(
        F.col("_e.item").alias(key), F.col("_e.count").cast("long").alias("est"))
    return top_k(rows, key, k, value="est")
