"""Reports by product, menu, shop and till against SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from tests.conftest import duck_rows, rows_of, tables
from tillsight.plans import consolidate, lines, products, sellouts, shops, trends
from tillsight.session import work_folder
from tillsight.sources.tables import SALES_SCHEMA, basket_lines, till_feed, till_lines

WITH_SQL = [
    (products, "clean_item_names"), (products, "basket_value_mix"), (products, "category_sales"),
    (products, "menu_gaps"), (shops, "shop_report"), (shops, "till_delays"),
    (trends, "unusual_days"), (consolidate, "consolidate_sales"),
]
MENU_SCHEMA = "menu_id bigint, item string, category string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module, name", WITH_SQL)
def test_query_matches_sql(spark, module, name, scale):
    got = rows_of(getattr(module, name)(spark, tables(scale)))
    assert got == duck_rows(getattr(module, name.upper() + "_SQL"), tables(scale))


def test_cleaning_again_changes_nothing(spark):
    target = work_folder(spark, "clean-twice")
    once = products.write_clean_sales(basket_lines(spark, tables("odd")), f"{target}/once")
    twice = products.write_clean_sales(once, f"{target}/twice")
    assert rows_of(once) == rows_of(twice)
    assert spark.read.parquet(f"{target}/once/changed").count() > 0
    assert spark.read.parquet(f"{target}/twice/changed").count() == 0


def test_every_line_is_consolidated_or_set_aside(spark):
    folder, target = tables("odd"), work_folder(spark, "consolidated-test")
    sources = basket_lines(spark, folder), till_lines(spark, folder), till_feed(spark, folder)
    consolidate.write_consolidated(*sources, target)
    stored, aside = consolidate.consolidated(spark, target), consolidate.set_aside(spark, target)
    headers = sources[1].where("value = 'Date,Time,Transaction,Item'").count()
    assert stored.count() + aside.count() == (
        sources[0].count() + sources[1].count() - headers + sources[2].select(
            "msg_id").distinct().count())
    damaged = sources[1].count() - headers - lines.load_till_exports(spark, folder).count()
    assert aside.where("value IS NOT NULL").count() == damaged > 0
    assert stored.where("month <> date_format(sold_on, 'yyyy-MM')").count() == 0


def test_empty_tables(spark):
    sales = spark.createDataFrame([], SALES_SCHEMA)
    menu = spark.createDataFrame([(1, "Tea", "drink")], MENU_SCHEMA)
    assert rows_of(products.basket_mix(sales, menu)) == [(0, None, None, None)]
    assert rows_of(products.unlisted_and_unsold(sales, menu)) == [("tea", True, 0)]
    assert rows_of(products.sales_by_category(sales, menu)) == []
    assert rows_of(trends.unusual_volumes(trends.calendar_day_counts(sales))) == []
    assert rows_of(sellouts.early_stops(sales)) == []


def test_months_are_read_once_per_date_text(spark):
    # Made-up lines: both spellings of a date, days that don't exist, repeated and null fields.
    lines = [("2023-05-01", "1", "Tea"), ("2023-05-01", "1", "Tea"), ("2023/05/02", "1", " TEA"),
             ("2023-05-01", None, "Tea"), ("2023-05-01", "2", None), ("2023-02-30", "3", "Tea"),
             ("2023-06-01", "1", "Soap"), ("", "1", "Tea"), ("2023-06-01 ", "1", "Tea")]
    sales = spark.createDataFrame([(day, "08:00:00", *rest) for day, *rest in lines], SALES_SCHEMA)
    menu = spark.createDataFrame([(1, "Tea", "drink"), (2, "tea", "drink"), (3, "Tea", "gift"),
                                  (4, "Soap", None)], MENU_SCHEMA)
    got = products.sales_by_category(sales, menu)
    assert rows_of(got) == [("2023-05", "drink", 4, 1), ("2023-05", "gift", 4, 1),
                            ("2023-05", None, 1, 1), ("2023-06", None, 1, 1)]
    # No line's date is parsed or formatted after the months were found.
    assert "yyyy" not in got._jdf.queryExecution().executedPlan().toString()


def test_sellouts_are_told_from_slow_sellers(spark):
    # Made-up sales of 20 days: tea sells every hour, buns too but for one day, rolls rarely.
    rows = []
    for day in range(20):
        text = (date(2023, 5, 1) + timedelta(days=day)).isoformat()
        for hour in range(8, 18):
            rows += [(text, f"{hour:02}:10:00", "1", "Tea")] * 6
            if day != 7 or hour < 12:
                rows += [(text, f"{hour:02}:30:00", "2", " BUN" if hour % 2 else "Bun")] * 2
        rows += [(text, "08:20:00", "3", "Roll"), (text, "bad time", "3", "Bun")]
    got = sellouts.early_stops(spark.createDataFrame(rows, SALES_SCHEMA)).collect()
    assert [(r.date, r.product, r.lines, r.last_sale, r.closing) for r in got] == [
        ("2023-05-08", "bun", 8, "11:30:00", "17:10:00")]
    assert 8 < got[0].missed < 12.5


def test_sellouts_on_the_stored_log_are_no_accident(spark):
    found = sellouts.early_sellouts(spark, tables("sf0.1")).collect()
    assert all(row.last_sale < row.closing for row in found)
    by_chance = sum(math.exp(-row.missed) for row in found)
    assert by_chance < 0.05 * len(found)
