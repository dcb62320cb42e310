"""Volume and popularity queries against SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import duck_rows, rows_of, tables
from tillsight.plans import sales

WITH_SQL = [
    "daily_counts", "daily_distinct_items", "daily_items", "daily_basket_counts",
    "daily_item_counts", "daily_top_item", "daily_top3_items", "monthly_counts",
    "hourly_counts", "busiest_days", "item_counts", "most_popular_item",
    "least_popular_item", "top10_items", "bottom10_items", "tied_top_items",
    "tied_bottom_items", "group_values", "item_basket_counts", "item_first_last_day",
    "new_items_per_day", "fan_out_report", "weekday_counts", "item_daily_share",
    "daily_basket_value", "sum_grouped",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql(spark, name, scale):
    folder = tables(scale)
    got = rows_of(getattr(sales, name)(spark, folder))
    want = duck_rows(getattr(sales, name.upper() + "_SQL"), folder)
    assert got == want


def test_grouped_totals_equal_keyed_counts(spark):
    from tillsight.operators import keyed
    folder = tables("odd")
    ones = sales._sales(spark, folder).select("item", sales.F.lit(1).alias("one"))
    grouped = ones.groupBy("item").agg(sales.F.collect_list("one").alias("ones"))
    assert rows_of(keyed.sum_grouped(grouped, "item", "ones")) == \
        rows_of(sales.item_counts(spark, folder))


def test_empty_log(spark):
    from tillsight.session import work_folder
    folder = work_folder(spark, "empty-tables")
    spark.createDataFrame([], "date string, time string, id string, item string") \
        .write.parquet(f"{folder}/basket_lines.parquet")
    assert rows_of(sales.item_count_list(spark, folder)) == [((),)]
    assert rows_of(sales.item_count_map(spark, folder)) == [((),)]
    for name in ("daily_counts", "most_popular_item", "least_popular_item", "top10_items",
                 "tied_top_items", "daily_top_item", "fan_out_report", "group_values"):
        assert getattr(sales, name)(spark, folder).collect() == [], name
