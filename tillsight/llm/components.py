"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node but the smallest of each component.

    ``links`` has two columns of node ids; ``component`` is the smallest id
    that can be reached.  Nodes without links, and the smallest node of a
    component, have no row.  Each round hangs all larger neighbours of a node
    on its smallest neighbour and then does the same for smaller neighbours,
    which turns every component into a star in a few rounds; links never
    leave the executors, and a node with very many links is one row per task
    in the aggregation and a splittable side of the join.
    """
    one, two = links.columns
    edges = materialize(
        links.select(F.greatest(one, two).alias("u"), F.least(one, two).alias("v"))
        .where("u <> v").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select(
            "u", F.least("u", "low").alias("low"))
        large = (both.join(lowest, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        large = materialize(large, "links")
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(lowest, "u").where("v <> low").select("v", "low")
                 .union(lowest).toDF("u", "v").distinct())
        small = materialize(small, "links")
        discard(edges, large)
        edges = small
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("node", "component")
        before = state
