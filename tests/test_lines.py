"""Export-line queries: splitting, checking and user-code paths."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tests.conftest import duck_rows, rows_of, tables
from tillsight.operators import user_code
from tillsight.plans import lines
from tillsight.sources import lines as L


@pytest.mark.parametrize("name", ["first_field", "line_validation_report",
                                  "user_fn_parse_lines"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_queries_match_sql(spark, name, scale):
    folder = tables(scale)
    got = rows_of(getattr(lines, name)(spark, folder))
    assert got == duck_rows(getattr(lines, name.upper() + "_SQL"), folder)


def test_map_udf_equals_first_field(spark):
    folder = tables("sf0.01")
    assert rows_of(lines.map_udf_first_field(spark, folder)) == \
        rows_of(lines.first_field(spark, folder))


def _lines(spark, values):
    return spark.createDataFrame([("f.csv", i + 1, v) for i, v in enumerate(values)],
                                 "file_name string, line_no bigint, value string")


def test_strict_parse_keeps_fields_exactly(spark):
    df = _lines(spark, ["Date,Time,Transaction,Item", '2021-03-01,08:00:00,1,"Tea"',
                        "2021-03-01,08:00:00,1,", " 2021-03-01,08:00:00,1,Tea "])
    got = rows_of(L.parse_strict(df, keep=("line_no",)))
    assert got == [(1, "Date", "Time", "Transaction", "Item"),
                   (2, "2021-03-01", "08:00:00", "1", '"Tea"'),
                   (3, "2021-03-01", "08:00:00", "1", ""),
                   (4, " 2021-03-01", "08:00:00", "1", "Tea ")]


@pytest.mark.parametrize("bad", ["2021-03-01,08:00:00,1", "2021-03-01,08:00:00,1,Tea,extra",
                                 '2021-03-01,08:00:00,1,"Tea, iced"', ""])
def test_strict_parse_fails_even_when_pruned(spark, bad):
    df = _lines(spark, ["2021-03-01,08:00:00,1,Tea", bad])
    with pytest.raises(PySparkException):
        L.parse_strict(df).select("date").collect()
    with pytest.raises(PySparkException):
        L.parse_strict(df).where("date = 'nothing'").count()


def test_parse_transactions_fails_on_damaged_table(spark):
    with pytest.raises(PySparkException):
        lines.parse_transactions(spark, tables("sf0.01")).collect()


def test_combine_per_key_equals_count(spark):
    # Keys repeat across partitions, and one key is null.
    df = spark.createDataFrame([("a",), ("b",), (None,), ("a",)] * 50, "k string") \
        .repartition(7)
    got = rows_of(user_code.combine_per_key(df.withColumn("one", df.k.isNull().cast("long") * 0 + 1),
                                            "k", "one", lambda s: s.sum(), "string", "bigint"))
    assert got == [("a", 100), ("b", 50), (None, 50)]


def test_feed_checks_match_sql(spark):
    from tillsight.plans import feed
    for scale in ("sf0.01", "odd"):
        folder = tables(scale)
        for name in ("feed_resent_messages", "feed_late_messages", "cogroup_daily_counts"):
            got = rows_of(getattr(feed, name)(spark, folder))
            assert got == duck_rows(getattr(feed, name.upper() + "_SQL"), folder), name


def test_user_code_reports_equal_builtins(spark):
    from tillsight.plans import sales, user_code as uc
    folder = tables("odd")
    assert rows_of(uc.udaf_item_counts(spark, folder)) == rows_of(sales.item_counts(spark, folder))
    assert rows_of(uc.udtf_top10_from_list(spark, folder)) == \
        rows_of(sales.top10_items(spark, folder))


def test_late_messages_with_malformed_sale_date(spark):
    from datetime import datetime
    from tillsight.plans import feed
    # Made-up messages: one sent two days late, one early, one with a bad date.
    rows = [(1, datetime(2021, 3, 3, 9), "2021-03-01", "08:00:00", "1", "Tea"),
            (1, datetime(2021, 3, 3, 9), "2021-03-01", "08:00:00", "1", "Tea"),
            (2, datetime(2021, 2, 28, 23, 59), "2021-03-01", "00:01:00", "2", None),
            (3, datetime(2021, 3, 1, 9), "2021/03/01", "09:00:00", "3", "Bun")]
    df = spark.createDataFrame(rows, "msg_id bigint, sent_at timestamp, date string, "
                                     "time string, id string, item string")
    got = rows_of(feed.late_messages(df))
    assert got == [("2021-03-01", 2, 1, 2), ("2021/03/01", 1, 0, None)]


@pytest.mark.parametrize("held", [3, 200_000])
def test_combined_values_do_not_depend_on_what_tasks_hold(spark, monkeypatch, held):
    monkeypatch.setattr(user_code, "HELD_PARTIALS", held)
    monkeypatch.setitem(user_code.combine_per_key.__globals__, "HELD_PARTIALS", held)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = spark.range(200).selectExpr("IF(id % 11 = 0, NULL, CAST(id % 11 AS STRING)) AS k",
                                           "id AS v")
        got = user_code.combine_per_key(rows, "k", "v", lambda values: int(values.max()),
                                        "string", "bigint")
        assert rows_of(got) == rows_of(rows.groupBy("k").max("v"))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
