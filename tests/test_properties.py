"""Properties on random small logs, checked against plain Python, and plan shapes."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import rows_of, tables
from tillsight.operators import keyed, ranking
from tillsight.plans import sales

# Made-up item names: case and space variants, an apostrophe, empty and NONE.
NAMES = st.sampled_from(["Latte", "latte", "Latte ", "Bagel", "Miller's mix", "", "NONE",
                         "Café", "Café", "🎂", None])
DATES = st.sampled_from(["2021-03-01", "2021-03-02", "2021/03/02", "2021-02-30"])
ROWS = st.lists(st.tuples(DATES, NAMES), min_size=0, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, rows):
    return spark.createDataFrame(rows, "date string, item string").repartition(3)


@SETTINGS
@given(rows=ROWS)
def test_day_and_item_reports(spark, rows):
    df = _df(spark, rows)
    assert rows_of(keyed.count_by(df, "date")) == \
        sorted(Counter(d for d, _ in rows).items(), key=repr)
    by_day: dict = {}
    for d, i in rows:
        by_day.setdefault(d, [])
        if i is not None:
            by_day[d].append(i)
    assert rows_of(keyed.values_with_repeats(df, "date", "item", "items")) == \
        sorted(((d, tuple(sorted(v))) for d, v in by_day.items()), key=repr)
    assert rows_of(keyed.distinct_values(df, "date", "item", "items")) == \
        sorted(((d, tuple(sorted(set(v)))) for d, v in by_day.items()), key=repr)
    report = rows_of(sales.fan_out(df))
    want = [("day", d, n) for d, n in Counter(d for d, _ in rows).items()]
    want += [("day_items", d, len(set(v))) for d, v in by_day.items()]
    want += [("item", i, n) for i, n in Counter(i for _, i in rows).items()]
    assert report == sorted(want, key=repr)


@SETTINGS
@given(rows=ROWS, k=st.integers(min_value=1, max_value=4))
def test_rankings(spark, rows, k):
    counts = Counter(i for _, i in rows if i is not None)
    df = keyed.count_by(_df(spark, rows).where("item IS NOT NULL"), "item")
    desc = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    asc = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    assert rows_of(ranking.top_k(df, "item", k)) == \
        sorted(((p + 1, *kv) for p, kv in enumerate(desc[:k])), key=repr)
    assert rows_of(ranking.bottom_k(df, "item", k)) == \
        sorted(((p + 1, *kv) for p, kv in enumerate(asc[:k])), key=repr)
    assert rows_of(ranking.arg_max(df, "item")) == [tuple(kv) for kv in desc[:1]]
    assert rows_of(ranking.arg_min(df, "item")) == [tuple(kv) for kv in asc[:1]]
    for descending in (True, False):
        got = rows_of(ranking.ranked_with_ties(df, "item", k, descending=descending))
        want = []
        for item, n in counts.items():
            ahead = sum(1 for m in counts.values() if (m > n if descending else m < n))
            if ahead + 1 <= k:
                want.append((item, ahead + 1, n))
        assert got == sorted(want, key=repr)


def test_totals_are_conserved(spark):
    folder = tables("odd")
    total = spark.read.parquet(f"{folder}/basket_lines.parquet").count()
    for query in (sales.daily_counts, sales.item_counts):
        assert sum(n for _, n in query(spark, folder).collect()) == total
    lists = dict(rows_of(sales.daily_items(spark, folder)))
    distinct = dict(rows_of(sales.daily_distinct_items(spark, folder)))
    assert {d: tuple(sorted(set(v))) for d, v in lists.items()} == distinct


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_plan_as_take_ordered_without_python(spark):
    folder = tables("sf0.001")
    for query in (sales.most_popular_item, sales.least_popular_item, sales.top10_items,
                  sales.bottom10_items, sales.busiest_days):
        plan = _plan(query(spark, folder))
        assert "TakeOrderedAndProject" in plan
    for query in (sales.daily_counts, sales.daily_distinct_items, sales.daily_items,
                  sales.item_counts, sales.most_popular_item, sales.top10_items,
                  sales.daily_top3_items, sales.fan_out_report):
        plan = _plan(query(spark, folder))
        assert "Python" not in plan
        assert "ReadSchema: struct<date:string,item:string>" in plan or \
            "ReadSchema: struct<item:string>" in plan or "ReadSchema: struct<date:string>" in plan


def test_per_day_top_k_trims_before_the_shuffle(spark):
    plan = _plan(sales.daily_top3_items(spark, tables("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
