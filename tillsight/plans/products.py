"""Products behind the item texts of sales tables and the menu.

Tills write one product in many spellings.  A product is the item key of its
spellings (see :mod:`tillsight.functions.items`), computed once per distinct
text and joined back to the sale lines, so the lines themselves never pass
through Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import sale_month
from tillsight.functions.items import item_key
from tillsight.plans.quality import spelling_counts
from tillsight.session import materialize, work_folder
from tillsight.sources.tables import basket_lines, menu_items


def item_products(*tables: DataFrame) -> DataFrame:
    """``item, product`` for every distinct non-null item text of the tables.

    The result is written once, so Spark knows its size when it is joined to
    the sale lines: it sends a small list to every task and sorts both sides
    for a large one.
    """
    items = reduce(DataFrame.union, (table.select("item") for table in tables))
    distinct = items.where(F.col("item").isNotNull()).distinct()
    return materialize(distinct.select("item", item_key("item").alias("product")), "item-products")


def sale_months(sales: DataFrame) -> DataFrame:
    """``date, month`` for every distinct date text that is a real date.

    Reading a date costs more than everything else done to a line, and a day has
    many lines, so the months are found once and joined back like the products.
    """
    dates = sales.select("date").distinct().select("date", sale_month().alias("month"))
    # Texts without a month are left out after writing: Spark would move the
    # condition ahead of distinct() and read the date of every line again.
    return materialize(dates, "sale-months").where(F.col("month").isNotNull())


def menu_products(menu: DataFrame) -> DataFrame:
    """Distinct ``product, category`` of the menu; entries without a name are left out."""
    return menu.select(item_key("item").alias("product"), "category") \
        .where(F.col("product").isNotNull()).distinct()


# ---------------------------------------------------------------- one spelling per product

# item_key(text) stands for the library's item key, registered as a function.
CLEAN_ITEM_NAMES_SQL = """
WITH spelled AS (
  SELECT item, item_key(item) AS product, count(*) AS n FROM basket_lines
  WHERE item IS NOT NULL GROUP BY item),
chosen AS (
  SELECT product, item AS name FROM spelled WHERE product IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY n DESC, item) = 1)
SELECT date, time, id, name AS item FROM basket_lines
LEFT JOIN spelled USING (item) LEFT JOIN chosen USING (product)"""


def preferred_spellings(sales: DataFrame) -> DataFrame:
    """``item, name``: every item text and the most used spelling of its product.

    Ties go to the first spelling in code-point order.  Texts without a
    product (blank ones) have a null name.
    """
    spelled = spelling_counts(sales.where(F.col("item").isNotNull()))
    spelled = materialize(spelled.withColumnRenamed("item_key", "product"), "item-spellings")
    names = spelled.where(F.col("product").isNotNull()).groupBy("product").agg(
        F.min_by("item", F.struct(-F.col("n"), "item")).alias("name"))
    return materialize(spelled.join(names, "product", "left").select("item", "name"),
                       "item-names")


def write_clean_sales(sales: DataFrame, target: str) -> DataFrame:
    """Rewrite the sales with one spelling per product and return them read back.

    Writes ``<target>/sales``, one row per input row, and ``<target>/changed``
    with each item text that changed and what it became (``item, name``), so
    that the cleaning can be looked through and undone.
    """
    names = preferred_spellings(sales)
    clean = sales.join(names, "item", "left").select("date", "time", "id",
                                                     F.col("name").alias("item"))
    clean.write.mode("errorifexists").parquet(f"{target}/sales")
    names.where(~F.col("item").eqNullSafe(F.col("name"))) \
        .write.mode("errorifexists").parquet(f"{target}/changed")
    return sales.sparkSession.read.parquet(f"{target}/sales")


def clean_item_names(spark: SparkSession, tables: str) -> DataFrame:
    """The sales log with one spelling per product, the one most used."""
    return write_clean_sales(basket_lines(spark, tables), work_folder(spark, "clean-sales"))


# ---------------------------------------------------------------- sales by menu category

BASKET_VALUE_MIX_SQL = """
WITH kinds AS (
  SELECT item_key(item) AS product, bool_or(category = 'drink') AS drink,
         bool_or(category = 'bake') AS bake
  FROM menu_items GROUP BY 1),
baskets AS (
  SELECT id, coalesce(bool_or(drink), false) AS drink, coalesce(bool_or(bake), false) AS bake
  FROM basket_lines LEFT JOIN kinds ON item_key(item) = product
  WHERE id IS NOT NULL GROUP BY id)
SELECT count(*) AS baskets, avg(drink::INT) AS drink_share, avg(bake::INT) AS bake_share,
       avg((drink AND bake)::INT) AS both_share
FROM baskets"""


def basket_mix(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """One row: all baskets, and the shares with a drink, with a bake and with both.

    An item listed under both categories is both.  Baskets are distinct ids;
    without any the shares are null.
    """
    def listed(category: str):
        return F.coalesce(F.bool_or(F.col("category") == category), F.lit(False))

    kinds = menu_products(menu).groupBy("product").agg(listed("drink").alias("drink"),
                                                       listed("bake").alias("bake"))
    items = materialize(item_products(sales).join(kinds, "product").select("item", "drink", "bake"),
                        "item-kinds")
    baskets = (sales.where(F.col("id").isNotNull()).select("id", "item")
               .join(items, "item", "left").groupBy("id").agg(*(
                   F.coalesce(F.bool_or(kind), F.lit(False)).cast("int").alias(kind)
                   for kind in ("drink", "bake"))))
    return baskets.agg(F.count(F.lit(1)).alias("baskets"), F.avg("drink").alias("drink_share"),
                       F.avg("bake").alias("bake_share"),
                       F.avg(F.col("drink") * F.col("bake")).alias("both_share"))


def basket_value_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Shares of baskets that hold a drink, a bake and both, for menu planning."""
    return basket_mix(basket_lines(spark, tables), menu_items(spark, tables))


CATEGORY_SALES_SQL = """
WITH d AS (
  SELECT id, item_key(item) AS product, strftime(coalesce(
           try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%Y/%m/%d')), '%Y-%m') AS month
  FROM basket_lines
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')),
listed AS (SELECT DISTINCT item_key(item) AS product, category FROM menu_items
           WHERE category IS NOT NULL)
SELECT month, category, count(*) AS lines, count(DISTINCT id) AS baskets
FROM d LEFT JOIN listed USING (product) WHERE month IS NOT NULL GROUP BY month, category"""


def sales_by_category(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Lines and baskets per month and menu category; null for what the menu cannot place.

    A product listed under two categories counts in both.  Lines are first
    counted per basket, so neither a busy month nor a large category comes
    together in one task.
    """
    categories = menu_products(menu).where(F.col("category").isNotNull())
    items = materialize(item_products(sales).join(categories, "product").select("item", "category"),
                        "item-categories")
    dated = sales.join(sale_months(sales), "date").select("month", "id", "item")
    baskets = dated.join(items, "item", "left").groupBy("month", "category", "id").agg(
        F.count(F.lit(1)).alias("n"))
    return baskets.groupBy("month", "category").agg(F.sum("n").alias("lines"),
                                                    F.count("id").alias("baskets"))


def category_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Lines and baskets sold per month and menu category."""
    return sales_by_category(basket_lines(spark, tables), menu_items(spark, tables))


MENU_GAPS_SQL = """
WITH sold AS (SELECT item_key(item) AS product, count(*) AS lines FROM basket_lines GROUP BY 1),
listed AS (SELECT DISTINCT item_key(item) AS product FROM menu_items)
SELECT coalesce(s.product, m.product) AS product, s.product IS NULL AS on_menu,
       coalesce(lines, 0) AS lines
FROM (FROM sold WHERE product IS NOT NULL) s
FULL JOIN (FROM listed WHERE product IS NOT NULL) m ON s.product = m.product
WHERE s.product IS NULL OR m.product IS NULL"""


def unlisted_and_unsold(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Products that sell but are not on the menu, and listed ones that never sold."""
    sold = spelling_counts(sales).withColumnRenamed("item_key", "product").where(
        F.col("product").isNotNull()).groupBy("product").agg(F.sum("n").alias("lines"))
    listed = menu_products(menu).select("product").distinct().withColumn("listed", F.lit(True))
    both = sold.join(listed, "product", "full_outer")
    return both.where(F.col("lines").isNull() | F.col("listed").isNull()).select(
        "product", F.col("lines").isNull().alias("on_menu"),
        F.coalesce("lines", F.lit(0)).alias("lines"))


def menu_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Products found either only in the sales log or only on the menu."""
    return unlisted_and_unsold(basket_lines(spark, tables), menu_items(spark, tables))
