"""Empty texts in sketches, odd times and both date spellings."""

from __future__ import annotations

import datetime

from tests.conftest import rows_of
from tillsight.functions.dates import sale_timestamp, valid_hour
from tillsight.operators.approx import approx_distinct


def test_empty_text_is_counted(spark):
    rows = [("d1", ""), ("d1", "a"), ("d1", "b"), ("d2", ""), ("d3", None)]
    got = approx_distinct(spark.createDataFrame(rows, "date string, item string"), "date", "item")
    assert rows_of(got) == [("d1", 3), ("d2", 1), ("d3", 0)]


def test_time_with_a_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("08:00:00",), ("08:00:00\n",)], "time string")
    assert [row[0] for row in rows.select(valid_hour()).collect()] == [8, None]


def test_sale_time_of_both_date_spellings(spark):
    rows = spark.createDataFrame([("2021-01-04", "08:00:00"), ("2021/01/04", "08:00:00")],
                                 "date string, time string")
    assert {row[0] for row in rows.select(sale_timestamp()).collect()} == {
        datetime.datetime(2021, 1, 4, 8)}
