"""Ranking: top-k and bottom-k rows, arg-max and arg-min, ranks with ties.

Ties are broken by the key in ascending code-point order in both
directions, so results do not depend on arrival order.  Top-k plans as
Spark's ``TakeOrderedAndProject``: each task keeps its own k best rows and
only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(key: str, value: str, descending: bool):
    v = F.col(value).desc() if descending else F.col(value).asc()
    return [v, F.col(key).asc()]


def top_k(df: DataFrame, key: str, k: int, value: str = "n",
          descending: bool = True, pos: str = "pos") -> DataFrame:
    """The first ``k`` rows by ``value`` (ties by ``key``), numbered from 1 in ``pos``."""
    order = _order(key, value, descending)
    best = df.orderBy(*order).limit(k)
    # The window sees at most k rows.
    numbered = best.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.select(pos, key, value)


def bottom_k(df: DataFrame, key: str, k: int, value: str = "n", pos: str = "pos") -> DataFrame:
    return top_k(df, key, k, value=value, descending=False, pos=pos)


def arg_max(df: DataFrame, key: str, value: str = "n") -> DataFrame:
    """The one row with the largest value, ties to the first key; no row when empty."""
    return df.orderBy(*_order(key, value, True)).limit(1).select(key, value)


def arg_min(df: DataFrame, key: str, value: str = "n") -> DataFrame:
    return df.orderBy(*_order(key, value, False)).limit(1).select(key, value)


def top_k_per_group(df: DataFrame, group: str, key: str, k: int, value: str = "n",
                    pos: str = "pos") -> DataFrame:
    """The first ``k`` rows of every group, numbered from 1.

    ``row_number() <= k`` plans as a ``WindowGroupLimit`` that trims each
    group inside every task before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(*_order(key, value, True))
    ranked = df.withColumn(pos, F.row_number().over(w).cast("long"))
    return ranked.where(F.col(pos) <= k).select(group, pos, key, value)


def ranked_with_ties(df: DataFrame, key: str, k: int, value: str = "n",
                     descending: bool = True, rank: str = "rank") -> DataFrame:
    """Rows whose rank is at most ``k``, where rank is 1 plus the rows strictly ahead.

    Ranks are computed over the distinct values, not over the rows: a value
    level holds the number of rows sharing it, a running sum over the levels
    gives each level its rank, and the at most ``k`` surviving levels are
    broadcast back to the rows.  Thousands of items tied at the cut-off cost
    no more than one.
    """
    levels = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    # The running sum sees one row per distinct value: d distinct counts need
    # at least 1 + 2 + ... + d rows, so there are fewer than sqrt(2 * rows).
    ahead = Window.orderBy(F.col(value).desc() if descending else F.col(value).asc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn(
        rank, (F.coalesce(F.sum("_rows").over(ahead), F.lit(0)) + 1).cast("long"))
    kept = levels.where(F.col(rank) <= k).select(value, rank)
    # At most k levels survive, so the broadcast side has at most k rows.
    return df.join(F.broadcast(kept), value).select(key, rank, value)
