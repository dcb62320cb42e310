"""Data-quality reports: spellings, repeated rows, late entries, saved counts."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import sale_timestamp
from tillsight.functions.items import item_key
from tillsight.operators import keyed
from tillsight.session import materialize
from tillsight.sources.tables import basket_lines


def spelling_counts(sales: DataFrame) -> DataFrame:
    """Rows per raw item text with its item key.

    The key function is Python, so it runs on the distinct item texts after
    an aggregation, never on every sale line.
    """
    raw = keyed.count_by(sales.select("item"), "item")
    return raw.withColumn("item_key", item_key("item"))


def normalized_item_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Item popularity with case, surrounding spaces and accent encoding merged."""
    spelled = spelling_counts(basket_lines(spark, tables))
    return spelled.groupBy("item_key").agg(
        F.sum("n").alias("n"), F.count("item").alias("spellings"))


def item_spelling_report(spark: SparkSession, tables: str) -> DataFrame:
    """Raw spellings of every product sold under more than one spelling."""
    spelled = spelling_counts(
        basket_lines(spark, tables).where(F.col("item").isNotNull())) \
        .where(F.col("item_key").isNotNull())
    shared = Window.partitionBy("item_key")
    return spelled.withColumn("_spellings", F.count(F.lit(1)).over(shared)) \
        .where(F.col("_spellings") > 1).select("item_key", "item", "n")


REPEATED_ROWS_REPORT_SQL = """
SELECT date, time, id, item, count(*) AS copies FROM basket_lines
GROUP BY ALL HAVING count(*) > 1"""


def repeated_rows_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows that occur more than once, with their number of copies."""
    counted = keyed.count_by(basket_lines(spark, tables), "date", "time", "id", "item",
                             name="copies")
    return counted.where(F.col("copies") > 1)


def late_entries(sales: DataFrame, blocks: int | None = None) -> DataFrame:
    """Baskets whose number is higher than that of a basket sold later.

    Basket numbers are handed out as baskets are entered, so a basket with a
    sale time earlier than some lower-numbered basket was entered after later
    sales.  The running maximum of sale time in basket-number order is
    computed in blocks of consecutive numbers: a window inside each block,
    plus the maximum of all earlier blocks from a small running maximum over
    block maxima.  No step puts all baskets in one task.  ``blocks``
    defaults to four per shuffle partition.
    """
    if blocks is None:
        blocks = 4 * int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One row per basket, written once: the steps below read it three times.
    baskets = sales.select("id", sale_timestamp("date", "time").alias("sold_at")) \
        .where(F.col("id").isNotNull() & F.col("sold_at").isNotNull()) \
        .groupBy("id").agg(F.min("sold_at").alias("sold_at")) \
        .withColumn("num", F.col("id").try_cast("decimal(38,0)")) \
        .where(F.col("num").isNotNull())
    baskets = materialize(baskets, "basket-times")
    # Block boundaries at quantiles of the basket number, so blocks hold
    # similar numbers of baskets however the numbers cluster.  Converting to
    # double keeps the order (equal doubles share a block), which is all the
    # blocks need; the exact order inside a block comes from the window.
    num = F.col("num").cast("double")
    probs = [i / blocks for i in range(1, blocks)]
    cuts = []
    if probs:
        cuts = baskets.agg(F.percentile_approx(num, probs, 10 * blocks).alias("c")) \
            .first()["c"] or []
    if cuts:
        splits = [float("-inf")] + sorted(set(cuts)) + [float("inf")]
        blocked = Bucketizer(splits=splits, inputCol="_x", outputCol="block") \
            .transform(baskets.withColumn("_x", num)).drop("_x")
    else:
        blocked = baskets.withColumn("block", F.lit(0.0))
    # One row per block (at most `blocks`) in the running maximum over blocks.
    block_max = blocked.groupBy("block").agg(F.max("sold_at").alias("_bmax"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("block", F.max("_bmax").over(earlier).alias("_carried"))
    inside = Window.partitionBy("block").orderBy("num").rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.max("sold_at").over(inside))
    # One row per block on the broadcast side: at most `blocks` rows.
    joined = local.join(F.broadcast(carried), "block")
    prior = F.greatest(F.col("_local"), F.col("_carried"))
    late = joined.withColumn("entered_after", prior).where(F.col("sold_at") < F.col("entered_after"))
    return late.select("id", "sold_at", "entered_after",
                       F.datediff("entered_after", "sold_at").alias("days_behind"))


def late_entered_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Baskets entered into the log after later sales (see :func:`late_entries`)."""
    return late_entries(basket_lines(spark, tables))


def saved_count_differences(saved: DataFrame, loaded: DataFrame) -> DataFrame:
    """``date, saved_n, loaded_n`` of every day on which a saved report is off.

    ``saved`` has ``date, n`` as read from the report and ``loaded`` one row per
    loaded sale line.  A day that one side lacks has 0 there.  Dates are compared
    as text, so a report that counted header or damaged lines shows them.
    """
    sides = saved.select("date", F.col("n").alias("saved_n"), F.lit(0).alias("loaded_n")) \
        .unionByName(keyed.count_by(loaded.select("date"), "date", name="loaded_n")
                     .withColumn("saved_n", F.lit(0)))
    both = sides.groupBy("date").agg(F.sum("saved_n").alias("saved_n"),
                                     F.sum("loaded_n").alias("loaded_n"))
    return both.where(F.col("saved_n") != F.col("loaded_n"))
