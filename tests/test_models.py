"""Queries without a fixed answer, checked by brute force and held-out accuracy."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from tests.conftest import rows_of, tables
from tillsight.functions.dates import calendar_date
from tillsight.operators import baskets as B
from tillsight.operators.forecast import (fit_daily_model, forecast_days, forecast_volume,
                                          item_demand)
from tillsight.plans import baskets, quality, trends
from tillsight.sources.tables import basket_lines


def test_late_entries_match_brute_force(spark):
    # Made-up baskets: 7 and 9 were entered after later sales; 12 has a bad time.
    rows = [("2021-01-04", "08:00:00", "5", "Tea"), ("2021-01-04", "09:00:00", "6", "Tea"),
            ("2021-01-03", "10:00:00", "7", "Bun"), ("2021-01-05", "08:00:00", "8", "Tea"),
            ("2021-01-04", "12:00:00", "9", "Bun"), ("2021-01-04", "12:00:00", "9", "Bun"),
            ("2021-01-06", "08:00:00", "10", None), ("2021-01-06", "25:00:00", "12", "x"),
            ("2021-01-07", "08:00:00", None, "Tea"), ("2021-01-07", "09:00:00", "1000", "Tea"),
            ("2021-01-05", "09:00:00", "999", "Tea")]
    df = spark.createDataFrame(rows, "date string, time string, id string, item string")
    got = sorted(r[0] for r in quality.late_entries(df, blocks=3).collect())
    assert got == ["7", "9", "999"]


def test_late_entries_blocks_do_not_matter(spark):
    sales = basket_lines(spark, tables("sf0.01"))
    one = rows_of(quality.late_entries(sales, blocks=1))
    many = rows_of(quality.late_entries(sales, blocks=97))
    assert one == many and len(one) > 0


def test_completion_suggestions_follow_rules(spark):
    # Made-up baskets: tea goes with scone and bun; a basket with tea lacks both.
    pairs = spark.createDataFrame(
        [(str(i), it) for i in range(10) for it in ("Tea", "Scone", "Bun")]
        + [("20", "Tea"), ("21", "Scone"), ("21", "Tea")], "id string, item string")
    item_baskets = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    rules = B.association_rules(B.pair_counts(pairs), item_baskets, 12, 2)
    got = rows_of(B.completion_suggestions(pairs, rules, 3).select("id", "pos", "item"))
    assert ("20", 1, "Bun") in got or ("20", 1, "Scone") in got
    assert ("21", 1, "Bun") in got
    assert all(basket not in {str(i) for i in range(10)} for basket, _, _ in got)


def test_daily_forecast_beats_flat_mean_on_held_out_weeks(spark):
    per_day = trends.calendar_day_counts(basket_lines(spark, tables("sf0.1")).select("date"))
    cutoff = date(2023, 10, 1)
    train = per_day.where(F.col("day") < F.lit(cutoff))
    test = {r[0].isoformat(): r[1] for r in per_day.where(
        (F.col("day") >= F.lit(cutoff)) & (F.col("day") < F.lit(cutoff + timedelta(days=28))))
        .collect()}
    model = fit_daily_model(train)
    predicted = {r[0]: r[1] for r in forecast_days(spark, model, cutoff.isoformat(), 28).collect()}
    mean = train.agg(F.avg("n")).first()[0]
    model_error = sum(abs(predicted[d] - n) for d, n in test.items())
    flat_error = sum(abs(mean - n) for n in test.values())
    assert model_error < flat_error


def test_suggestions_beat_popularity_on_held_out_baskets(spark):
    from pyspark.sql import Window
    pairs = B.basket_items(basket_lines(spark, tables("sf0.1")))
    # Every tenth basket (by a hash of its id) is held out of the rules.
    held = F.xxhash64("id") % 10 == 0
    train, test = pairs.where(~held), pairs.where(held)
    count = train.select("id").distinct().count()
    need = B.min_baskets_for(count)
    support = train.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = support.where(F.col("baskets") >= need)
    rules = B.association_rules(B.pair_counts(train.join(frequent.select("item"), "item")),
                                frequent, count, need)
    # Hide the last item (by name) of every held-out basket with two or more.
    last = Window.partitionBy("id").orderBy(F.col("item").desc())
    ranked = test.withColumn("r", F.row_number().over(last)) \
        .withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("id"))) \
        .where(F.col("size") >= 2)
    hidden = ranked.where(F.col("r") == 1).select("id", "item")
    shown = ranked.where(F.col("r") > 1).select("id", "item")
    popular = B.popular_items(train, count, 300)

    def hit_rate(suggestions):
        return suggestions.join(hidden, ["id", "item"]).count() / hidden.count()

    with_rules = hit_rate(B.completion_suggestions(shown, rules, 3, popular))
    popularity = hit_rate(B.completion_suggestions(shown, rules.limit(0), 3, popular))
    assert with_rules > popularity


def test_every_basket_gets_the_most_popular_items_it_lacks(spark):
    # Made-up baskets: item k is in the baskets from number k on; one basket holds 30 of 32.
    held = {str(i): set(range(min(i, 29) + 1)) for i in range(60)}
    held["large"] = set(range(32)) - {3, 30}
    held["rare"] = {31}
    pairs = spark.createDataFrame([(i, f"{item:02}") for i, items in held.items() for item in items],
                                  "id string, item string")
    popular = B.popular_items(pairs, len(held), 30 + 3)
    got = {}
    for row in B.most_popular_missing(pairs, popular, 3).collect():
        got.setdefault(row["id"], []).append(int(row["item"]))
    order = [int(row["item"]) for row in popular.orderBy("rank").collect()]
    assert {i: sorted(items) for i, items in got.items()} == {
        i: sorted([item for item in order if item not in items][:3]) for i, items in held.items()}


def _plain_suggestions(held, rules, popular, k):
    """The definition of the suggestions, basket by basket."""
    expected = []
    for basket, items in held.items():
        found = {}
        lacking = [(item, share, 1.0) for item, share in popular if item not in items][:k]
        for item, score, lift in lacking + [(b, c, lift) for a, b, c, lift in rules
                                            if a in items and b not in items]:
            best = found.get(item, (0.0, 0.0))
            found[item] = max(best[0], score), max(best[1], lift)
        ranked = sorted(found.items(), key=lambda hit: (-hit[1][0], -hit[1][1], hit[0]))
        expected += [(basket, pos, item, round(score, 9), round(lift, 9))
                     for pos, (item, (score, lift)) in enumerate(ranked[:k], 1)]
    return sorted(expected, key=repr)


def test_suggestions_match_their_definition_in_any_batches(spark, monkeypatch):
    # Made-up baskets of 1 to 9 of 12 items; some hold nothing that has rules.
    held = {str(i): {f"i{(i * j * j + j) % 12:02}" for j in range(i % 9 + 1)} for i in range(90)}
    pairs = spark.createDataFrame([(i, item) for i, items in held.items() for item in items],
                                  "id string, item string")
    gathered = B.gathered_baskets(pairs)
    items = B.item_baskets(gathered)
    rules = B.association_rules(B.pair_counts(pairs), items, len(held), 9)
    popular = B.most_held(items, len(held), 9 + 3)
    expected = _plain_suggestions(
        held, [(r.antecedent, r.consequent, r.confidence, r.lift) for r in rules.collect()],
        [(r["item"], r.share) for r in popular.orderBy("rank").collect()], 3)
    assert rows_of(B.suggestions(gathered, rules, 3, popular)) == expected
    monkeypatch.setattr(B, "_CANDIDATES", 50)
    assert rows_of(B.completion_suggestions(pairs, rules, 3, popular)) == expected


def test_pairs_of_wide_and_narrow_baskets_add_up(spark, monkeypatch):
    pairs = spark.createDataFrame([(str(i), f"i{j}") for i in range(12) for j in range(i)],
                                  "id string, item string")
    some = pairs.where("item < 'i7'").select("item").distinct()
    expected = rows_of(B.pair_counts(pairs.join(some, "item")))
    for wide in (100, 5, 1):
        monkeypatch.setattr(B, "_WIDE", wide)
        assert rows_of(B.pair_counts_among(B.gathered_baskets(pairs), some)) == expected


def test_suggestions_never_shuffle_or_join_candidates(spark):
    found = baskets.basket_completion_suggestions(spark, tables("sf0.001"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_item_forecast_beats_recent_means_on_held_out_days(spark):
    sales = basket_lines(spark, tables("sf0.1")).where(F.col("item").isNotNull()) \
        .select("item", calendar_date("date").alias("day")).where(F.col("day").isNotNull()) \
        .groupBy("item", "day").agg(F.count(F.lit(1)).alias("n")).cache()
    per_day = sales.groupBy("day").agg(F.sum("n").alias("n")).cache()
    model_error = flat_error = 0.0
    # Held-out days at the end of the log, one forecast per day.
    for offset in range(0, 42, 3):
        target = date(2023, 10, 1) + timedelta(days=offset)
        actual = dict(sales.where(F.col("day") == F.lit(target)).select("item", "n").collect())
        past = per_day.where(F.col("day") < F.lit(target))
        volume = forecast_volume(past, target, 1).first()["forecast"]
        predicted = {r[0]: r[2] for r in item_demand(sales, target, volume).collect()}
        flat = {r[0]: r[1] / 28 for r in sales.where(
            (F.col("day") >= F.lit(target - timedelta(days=28))) & (F.col("day") < F.lit(target)))
            .groupBy("item").agg(F.sum("n")).collect()}
        items = set(actual) | set(predicted)
        model_error += sum(abs(predicted.get(i, 0) - actual.get(i, 0)) for i in items)
        flat_error += sum(abs(flat.get(i, 0) - actual.get(i, 0)) for i in items)
    sales.unpersist()
    per_day.unpersist()
    assert model_error < 0.95 * flat_error


def test_every_item_ever_sold_has_a_forecast(spark):
    # Made-up counts: a steady item, one that stopped a year ago, and a new one.
    start = date(2022, 1, 3)
    rows = [("steady", start + timedelta(days=i), 10) for i in range(400)]
    rows += [("gone", start + timedelta(days=i), 10) for i in range(35)]
    rows += [("new", start + timedelta(days=399), 1)]
    grid = spark.createDataFrame(rows, "item string, day date, n bigint")
    got = {r[0]: r[2] for r in item_demand(grid, start + timedelta(days=400), 12.0).collect()}
    assert 9 < got["steady"] < 12 and 0 < got["gone"] < 1 and 0 < got["new"] < 1


def test_short_logs_are_forecast_by_what_they_show(spark):
    # Made-up counts: 20 on Saturdays, 10 on other days.
    start = date(2023, 1, 2)
    days = [(start + timedelta(days=i), 20 if i % 7 == 5 else 10) for i in range(70)]
    schema = "day date, n bigint"
    weeks = forecast_volume(spark.createDataFrame(days, schema), start + timedelta(days=70), 7)
    assert [round(r[1]) for r in weeks.orderBy("date").collect()] == [10] * 5 + [20, 10]
    few = forecast_volume(spark.createDataFrame(days[:3], schema), start + timedelta(days=3), 2)
    assert rows_of(few) == [("2023-01-05", 10.0), ("2023-01-06", 10.0)]
    assert forecast_volume(spark.createDataFrame([], schema), start, 7).count() == 0
