"""Basket queries: sizes, co-occurring items, frequent itemsets and rules.

A basket is a distinct ``id`` text; its items are the distinct non-null item
texts sold under it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import baskets
from tillsight.session import materialize
from tillsight.sources.tables import basket_lines

BASKET_SIZES_SQL = """
SELECT size, count(*) AS baskets FROM (
  SELECT id, count(*) AS size FROM basket_lines WHERE id IS NOT NULL GROUP BY id)
GROUP BY size"""


def basket_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """How many baskets have one line, two lines, and so on."""
    return baskets.basket_sizes(basket_lines(spark, tables).select("id"))


ITEM_PAIR_COUNTS_SQL = """
WITH bi AS (SELECT DISTINCT id, item FROM basket_lines
            WHERE id IS NOT NULL AND item IS NOT NULL)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS baskets
FROM bi a JOIN bi b ON a.id = b.id AND a.item < b.item
GROUP BY 1, 2"""


def item_pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Baskets holding both items, for every pair bought together at least once."""
    sales = basket_lines(spark, tables)
    numbers = baskets.item_numbers(sales)
    pairs = baskets.named(
        baskets.pair_counts(baskets.basket_items(baskets.numbered(sales, numbers))),
        numbers, "item_a", "item_b")
    # Pairs are in the order of the numbers; the first name comes first in the result.
    return pairs.select(F.least("item_a", "item_b").alias("item_a"),
                        F.greatest("item_a", "item_b").alias("item_b"), "baskets")


def frequent_itemsets(spark: SparkSession, tables: str) -> DataFrame:
    """Item sets bought together in at least 0.5% of baskets (and at least 2)."""
    # Several steps read the distinct pairs, so they are written once.
    pairs = materialize(baskets.basket_items(basket_lines(spark, tables)), "basket-items")
    basket_count = pairs.select("id").distinct().count()
    return baskets.frequent_itemsets(pairs, baskets.min_baskets_for(basket_count))


def _gathered(sales: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Baskets and baskets per item, both written once, with the number and largest size of baskets.

    Baskets feed several steps (item support, pair counts, suggestions), none of
    which has to shuffle the log again.
    """
    held = materialize(baskets.gathered_baskets(sales), "baskets")
    items = materialize(baskets.item_baskets(held), "item-baskets")
    count, largest = held.agg(F.count(F.lit(1)), F.max("width")).first()
    return held, items, count, largest or 0


def _rules(held: DataFrame, items: DataFrame, basket_count: int) -> DataFrame:
    min_baskets = baskets.min_baskets_for(basket_count)
    # Only items frequent on their own can be in a frequent pair.
    frequent = items.where(F.col("baskets") >= min_baskets)
    return baskets.association_rules(baskets.pair_counts_among(held, frequent), frequent,
                                     basket_count, min_baskets)


def association_rules(spark: SparkSession, tables: str) -> DataFrame:
    """'Who buys A also buys B' for frequent pairs, with confidence and lift."""
    sales = basket_lines(spark, tables)
    numbers = baskets.item_numbers(sales)
    held, items, basket_count, _ = _gathered(baskets.numbered(sales, numbers))
    return baskets.named(_rules(held, items, basket_count), numbers, "antecedent", "consequent") \
        .select("antecedent", "consequent", "baskets", "confidence", "lift")


SUGGESTIONS_PER_BASKET = 3


def basket_completion_suggestions(spark: SparkSession, tables: str,
                                  k: int = SUGGESTIONS_PER_BASKET) -> DataFrame:
    """For every basket in the log, up to ``k`` items it lacks that its items suggest.

    Rules are learned from all baskets (frequent pairs, as in
    :func:`association_rules`); there are few of them.  The most popular items
    that a basket lacks back the rules up, so every basket gets ``k`` suggestions
    unless it lacks fewer items of the menu.
    """
    held, items, basket_count, largest = _gathered(basket_lines(spark, tables))
    popular = baskets.most_held(items, basket_count, largest + k)
    return baskets.suggestions(held, _rules(held, items, basket_count), k, popular)
