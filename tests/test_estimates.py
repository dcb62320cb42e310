"""Sketch-based estimates, basket analysis and quality reports."""

from __future__ import annotations

import math
from itertools import combinations

import pytest

from tests.conftest import duck_rows, rows_of, tables
from tillsight.operators import baskets as operators
from tillsight.plans import baskets, quality, sketches, trends


def _within(est, exact, share=0.10):
    if exact < 10:
        return est == exact
    return abs(est - exact) <= share * exact


@pytest.mark.parametrize("name,sql", [
    ("approx_distinct_items_per_day",
     "SELECT date, count(DISTINCT item) FROM basket_lines GROUP BY date"),
    ("approx_baskets_per_day", "SELECT date, count(DISTINCT id) FROM basket_lines GROUP BY date"),
    ("approx_item_baskets",
     "SELECT item, count(DISTINCT id) FROM basket_lines WHERE item IS NOT NULL GROUP BY item"),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates(spark, name, sql, scale):
    folder = tables(scale)
    got = dict(rows_of(getattr(sketches, name)(spark, folder)))
    exact = dict(duck_rows(sql, folder))
    assert got.keys() == exact.keys()
    bad = {k: (got[k], exact[k]) for k in exact if not _within(got[k], exact[k])}
    assert not bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_are_day_counts_at_rank(spark, scale):
    folder = tables(scale)
    counts = [r[1] for r in duck_rows("SELECT date, count(*) FROM basket_lines GROUP BY date",
                                      folder)]
    days = len(counts)
    got = rows_of(sketches.approx_daily_count_quantiles(spark, folder))
    assert [q for q, _ in got] == [0.5, 0.9, 0.99]
    for q, value in got:
        assert value in counts
        at_most = sum(1 for c in counts if c <= value)
        assert math.floor((q - 0.01) * days) <= at_most <= math.ceil((q + 0.01) * days)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top10_error_bounds(spark, scale):
    folder = tables(scale)
    exact = dict(duck_rows("SELECT item, count(*) FROM basket_lines WHERE item IS NOT NULL "
                           "GROUP BY item", folder))
    total = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    got = rows_of(sketches.approx_top10_items(spark, folder))
    assert sorted(p for p, _, _ in got) == list(range(1, len(got) + 1))
    returned = {item for _, item, _ in got}
    for _, item, est in got:
        assert abs(est - exact[item]) <= 0.001 * total
        assert exact[item] >= c10 - 0.002 * total
    for item, c in exact.items():
        if c > c10 + 0.002 * total:
            assert item in returned


@pytest.mark.parametrize("name", ["basket_sizes", "item_pair_counts"])
def test_basket_queries_match_sql(spark, name):
    folder = tables("sf0.01")
    got = rows_of(getattr(baskets, name)(spark, folder))
    assert got == duck_rows(getattr(baskets, name.upper() + "_SQL"), folder)


def _brute_force_itemsets(folder):
    rows = duck_rows("SELECT DISTINCT id, item FROM basket_lines "
                     "WHERE id IS NOT NULL AND item IS NOT NULL", folder)
    by_basket: dict = {}
    for basket, item in rows:
        by_basket.setdefault(basket, set()).add(item)
    count = len(by_basket)
    need = max(2, -(-count * 5 // 1000))
    found = {}
    level = {}
    for items in by_basket.values():
        for item in items:
            level[(item,)] = level.get((item,), 0) + 1
    level = {k: v for k, v in level.items() if v >= need}
    size = 1
    while level:
        found.update(level)
        size += 1
        keep = {i for k in level for i in k}
        nxt: dict = {}
        for items in by_basket.values():
            mine = sorted(items & keep)
            for combo in combinations(mine, size):
                if all(tuple(c for c in combo if c != x) in level for x in combo):
                    nxt[combo] = nxt.get(combo, 0) + 1
        level = {k: v for k, v in nxt.items() if v >= need}
    return found, by_basket, need


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_itemsets_and_rules_brute_force(spark, scale):
    folder = tables(scale)
    found, by_basket, need = _brute_force_itemsets(folder)
    got = rows_of(baskets.frequent_itemsets(spark, folder))
    assert got == sorted(((k, len(k), v) for k, v in found.items()), key=repr)
    assert any(size >= 2 for _, size, _ in got)
    count = len(by_basket)
    rules = rows_of(baskets.association_rules(spark, folder))
    want = []
    for k, both in found.items():
        if len(k) != 2:
            continue
        for a, b in (k, k[::-1]):
            conf = both / found[(a,)]
            want.append((a, b, both, round(conf, 9), round(conf / (found[(b,)] / count), 9)))
    assert rules == sorted(want, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repeated_rows_and_trend_match_sql(spark, scale):
    folder = tables(scale)
    assert rows_of(quality.repeated_rows_report(spark, folder)) == \
        duck_rows(quality.REPEATED_ROWS_REPORT_SQL, folder)
    assert rows_of(trends.daily_count_trend(spark, folder)) == \
        duck_rows(trends.DAILY_COUNT_TREND_SQL, folder)


def test_item_keys_merge_spellings(spark):
    # Made-up till lines with three spellings of one product and an empty name.
    df = spark.createDataFrame(
        [("2021-01-04", "08:00:00", "1", "Crème brûlée"),
         ("2021-01-04", "08:00:00", "1", " crème brûlée "),
         ("2021-01-04", "08:00:00", "2", "Crème brûlée".replace(
             "è", "è")),
         ("2021-01-04", "08:00:00", "2", "CRÈME BRÛLÉE"),
         ("2021-01-04", "08:00:00", "3", "   "),
         ("2021-01-04", "08:00:00", "3", None),
         ("2021-01-04", "08:00:00", "3", "Straße"),
         ("2021-01-04", "08:00:00", "3", "STRASSE")],
        "date string, time string, id string, item string")
    spelled = rows_of(quality.spelling_counts(df).select("item", "item_key"))
    keys = dict(spelled)
    assert keys[" crème brûlée "] == keys["Crème brûlée"] == keys["CRÈME BRÛLÉE"] == "crème brûlée"
    assert keys["   "] is None and keys[None] is None
    assert keys["Straße"] == keys["STRASSE"] == "strasse"


def _key(name):
    import unicodedata
    if name is None:
        return None
    k = unicodedata.normalize("NFC", name.strip().casefold())
    return k or None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spelling_queries_brute_force(spark, scale):
    folder = tables(scale)
    raw = dict(duck_rows("SELECT item, count(*) FROM basket_lines GROUP BY item", folder))
    merged: dict = {}
    for item, n in raw.items():
        k = _key(item)
        total, spellings = merged.get(k, (0, 0))
        merged[k] = (total + n, spellings + (item is not None))
    got = rows_of(quality.normalized_item_counts(spark, folder))
    assert got == sorted(((k, n, s) for k, (n, s) in merged.items()), key=repr)
    shared = {k for k, (_, s) in merged.items() if k is not None and s > 1}
    report = rows_of(quality.item_spelling_report(spark, folder))
    want = [(_key(i), i, n) for i, n in raw.items() if i is not None and _key(i) in shared]
    assert report == sorted(want, key=repr)
    assert report, "the tables hold several spellings of some products"


def test_frequent_itemsets_on_odd_rows(spark):
    folder = tables("odd")
    found, _, _ = _brute_force_itemsets(folder)
    got = rows_of(baskets.frequent_itemsets(spark, folder))
    assert got == sorted(((k, len(k), v) for k, v in found.items()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gathered_list_and_map(spark, scale):
    from tillsight.plans import sales
    folder = tables(scale)
    raw = duck_rows("SELECT item, count(*) FROM basket_lines GROUP BY item", folder)
    (entries,), = rows_of(sales.item_count_list(spark, folder))
    ordered = sorted(raw, key=lambda kv: (kv[0] is not None, kv[0] or ""))
    assert list(entries) == [tuple(kv) for kv in ordered]
    (mapping,), = rows_of(sales.item_count_map(spark, folder))
    assert dict(mapping) == {k: v for k, v in raw if k is not None}


def test_approx_top_merges_many_task_sketches(spark):
    from tillsight.operators import approx
    from tillsight.sources.tables import basket_lines
    folder = tables("sf0.01")
    exact = dict(duck_rows("SELECT item, count(*) FROM basket_lines WHERE item IS NOT NULL "
                           "GROUP BY item", folder))
    total = sum(exact.values())
    spread = basket_lines(spark, folder).select("item").repartition(16)
    got = rows_of(approx.approx_top(spread, "item", 10, fan_in=3))
    assert len(got) == 10
    for _, item, est in got:
        assert abs(est - exact[item]) <= 0.001 * total
    top = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert {i for _, i, _ in got} == {i for i, _ in top} or \
        all(exact[i] >= top[-1][1] - 0.002 * total for _, i, _ in got)


def test_pairs_shuffle_each_basket_once(spark):
    sales = spark.createDataFrame([("1", "Tea"), ("1", "Bun")], "id string, item string")
    pairs = operators.pair_counts(operators.basket_items(sales))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    # One shuffle gathers the baskets, the other adds up the counts.
    assert plan.count("Exchange hashpartitioning") == 2


# Made-up lines: null fields, an empty name, repeated lines, a basket of one item and ids
# that differ by a space.
ODD_LINES = [("1", "Tea"), ("1", "Bun"), ("1", "Bun"), ("1", None), (None, "Tea"), (None, "Bun"),
             ("1 ", "tea"), ("1 ", "Tea"), ("2", ""), ("2", "Tea"), ("2", "Bun"), ("3", "Roll"),
             ("4", None), ("", "Éclair"), ("", "Tea"), ("", "")]


@pytest.mark.parametrize("lines", [ODD_LINES, []])
def test_pairs_of_odd_lines(spark, tmp_path, lines):
    spark.createDataFrame(lines, "id string, item string") \
        .write.parquet(str(tmp_path / "basket_lines.parquet"))
    want: dict = {}
    for basket in {b for b, _ in lines if b is not None}:
        held = sorted({item for b, item in lines if b == basket and item is not None})
        for pair in combinations(held, 2):
            want[pair] = want.get(pair, 0) + 1
    assert rows_of(baskets.item_pair_counts(spark, str(tmp_path))) == \
        sorted(((*pair, n) for pair, n in want.items()), key=repr)


@pytest.mark.parametrize("lines", [ODD_LINES, []])
def test_rules_of_odd_lines(spark, tmp_path, lines):
    spark.createDataFrame(lines, "id string, item string") \
        .write.parquet(str(tmp_path / "basket_lines.parquet"))
    held: dict = {}
    for basket, item in lines:
        if basket is not None and item is not None:
            held.setdefault(item, set()).add(basket)
    count = len(set().union(*held.values()))
    want = [(a, b, len(both), round(len(both) / len(held[a]), 9),
             round(len(both) / len(held[a]) / (len(held[b]) / count), 9))
            for a in held for b in held if a != b and len(both := held[a] & held[b]) >= 2]
    got = baskets.association_rules(spark, str(tmp_path))
    assert rows_of(got) == sorted(want, key=repr)
    # Baskets are gathered as numbers, which take less memory than texts.
    assert "items:array<bigint>" in got._jdf.queryExecution().executedPlan().toString()
