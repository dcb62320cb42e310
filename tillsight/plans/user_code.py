"""The sales reports computed through user-written Python code.

These run the same results as :mod:`tillsight.plans.sales` through the
paths a user's own code takes: a combining aggregate and a table function.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from tillsight.operators import keyed, user_code
from tillsight.sources.tables import basket_lines


def _add(values: pd.Series) -> int:
    """A user's combiner: the sum of the values or partial sums."""
    return int(values.sum())


def udaf_item_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per item, summed by a user-supplied combining aggregate over ones."""
    ones = basket_lines(spark, tables).select("item", F.lit(1).cast("long").alias("one"))
    return user_code.combine_per_key(ones, "item", "one", _add, "string", "bigint", output="n")


@udtf(returnType="pos bigint, item string, n bigint")
class TopTen:
    """A user table function: up to ten (pos, item, n) rows from a list of counts."""

    def eval(self, entries):
        if not entries:
            return
        ranked = sorted(entries, key=lambda e: (-e["n"], e["item"]))
        for pos, entry in enumerate(ranked[:10], start=1):
            yield pos, entry["item"], entry["n"]


def udtf_top10_from_list(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten items from the one gathered list of item counts, by a user table function."""
    named = basket_lines(spark, tables).where(F.col("item").isNotNull()).select("item")
    gathered = keyed.gather_list(keyed.count_by(named, "item"), "item")
    return user_code.table_function(gathered, TopTen, "entries")
