"""Feed streams: resends dropped, late sales counted, restarts lose nothing."""

from __future__ import annotations

from datetime import datetime, timedelta

from tests.conftest import rows_of
from tillsight.session import work_folder
from tillsight.sources.tables import FEED_SCHEMA
from tillsight.streaming import feed as S

T0 = datetime(2021, 3, 1, 8, 0, 0)


def _messages():
    # Made-up feed: message 3 is resent, message 5 sells days before it is sent.
    rows = [
        (1, T0, "2021-03-01", "08:00:00", "1", "Latte"),
        (2, T0 + timedelta(seconds=5), "2021-03-01", "08:00:00", "1", "Bagel"),
        (3, T0 + timedelta(minutes=1), "2021-03-01", "08:01:00", "2", "Latte"),
        (3, T0 + timedelta(minutes=1), "2021-03-01", "08:01:00", "2", "Latte"),
        (4, T0 + timedelta(minutes=2), "2021-03-01", "08:02:00", "3", None),
        (5, T0 + timedelta(days=3), "2021-02-26", "17:00:00", "4", "Scone"),
        (6, T0 + timedelta(days=3, minutes=1), "2021-03-04", "09:00:00", "5", "Latte"),
        (6, T0 + timedelta(days=3, minutes=1), "2021-03-04", "09:00:00", "5", "Latte"),
        (7, T0 + timedelta(days=3, minutes=2), "2021-03-01", "12:00:00", "6", "Bagel"),
    ]
    return rows


def _run(spark, start):
    base = work_folder(spark, "stream-test")
    incoming, target, checkpoint = f"{base}/in", f"{base}/out", f"{base}/ck"
    rows = _messages()
    # Three arrivals; the resend of 6 lands in the last one.
    for part in (rows[:4], rows[4:7], rows[7:]):
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
        S.run_available(start(S.feed_stream(spark, incoming), target, checkpoint))
    return target


def test_feed_to_table_keeps_each_message_once(spark):
    target = _run(spark, S.feed_to_table)
    got = rows_of(spark.read.parquet(target).select("msg_id"))
    assert got == [(i,) for i in range(1, 8)]


def test_stream_day_and_item_counts(spark):
    days = S.current_snapshot(spark, _run(spark, S.daily_counts), S.DAILY_COUNTS_SCHEMA)
    assert rows_of(days) == [("2021-02-26", 1), ("2021-03-01", 5), ("2021-03-04", 1)]
    items = S.current_snapshot(spark, _run(spark, S.item_counts), S.ITEM_COUNTS_SCHEMA)
    assert rows_of(items) == [("Bagel", 2), ("Latte", 3), ("Scone", 1), (None, 1)]


def test_stream_day_items_and_top_item(spark):
    lists = S.current_snapshot(spark, _run(spark, S.daily_items), S.DAILY_ITEMS_SCHEMA)
    assert rows_of(lists) == [("2021-02-26", ("Scone",)), ("2021-03-01", ("Bagel", "Latte")),
                              ("2021-03-04", ("Latte",))]
    top = S.current_snapshot(spark, _run(spark, S.daily_top_item), S.DAILY_TOP_ITEM_SCHEMA)
    assert rows_of(top) == [("2021-02-26", "Scone", 1), ("2021-03-01", "Bagel", 2),
                            ("2021-03-04", "Latte", 1)]


def test_hourly_item_counts_keep_late_messages_and_close_hours(spark):
    base = work_folder(spark, "stream-hours")
    incoming, target, checkpoint = f"{base}/in", f"{base}/out", f"{base}/ck"
    # Made-up sales: two hours of lattes, then a day later, then one very late sale.
    first = [(1, T0, "2021-03-01", "08:10:00", "1", "Latte"),
             (2, T0, "2021-03-01", "08:20:00", "2", "Latte"),
             (2, T0, "2021-03-01", "08:20:00", "2", "Latte"),
             (3, T0, "2021-03-01", "09:05:00", "3", "Bagel")]
    second = [(4, T0 + timedelta(days=1), "2021-03-02", "12:00:00", "4", "Latte"),
              (7, T0 + timedelta(days=1), "someday", "12:00:00", "4", None)]
    third = [(5, T0 + timedelta(days=2), "2021-03-01", "08:30:00", "5", "Latte"),
             (6, T0 + timedelta(days=2), "2021-03-03", "07:00:00", "6", "Bagel")]
    seen = []
    for part in (first, second, third):
        spark.createDataFrame(part, FEED_SCHEMA).write.mode("append").parquet(incoming)
        S.run_available(S.windowed_item_counts(S.feed_stream(spark, incoming), target,
                                               checkpoint))
        counts = S.hourly_item_counts(spark, target).select("hour_start", "item", "n", "late",
                                                            "closed")
        seen.append(rows_of(counts))
    eight, nine = datetime(2021, 3, 1, 8), datetime(2021, 3, 1, 9)
    assert seen[0] == [(eight, "Latte", 2, 0, False), (nine, "Bagel", 1, 0, False)]
    undated = (None, None, 1, 0, False)
    assert seen[1] == [undated, (eight, "Latte", 2, 0, True), (nine, "Bagel", 1, 0, True),
                       (datetime(2021, 3, 2, 12), "Latte", 1, 0, False)]
    assert seen[2] == [undated, (eight, "Latte", 3, 1, True), (nine, "Bagel", 1, 0, True),
                       (datetime(2021, 3, 2, 12), "Latte", 1, 0, True),
                       (datetime(2021, 3, 3, 7), "Bagel", 1, 0, False)]


def test_baskets_come_together_from_late_and_repeated_messages(spark):
    got = rows_of(S.current_baskets(spark, _run(spark, S.baskets)))
    assert got[:4] == [
        ("1", "2021-03-01", "08:00:00", ("Bagel", "Latte"), 2, T0 + timedelta(seconds=5)),
        ("2", "2021-03-01", "08:01:00", ("Latte",), 1, T0 + timedelta(minutes=1)),
        ("3", "2021-03-01", "08:02:00", (), 1, T0 + timedelta(minutes=2)),
        ("4", "2021-02-26", "17:00:00", ("Scone",), 1, T0 + timedelta(days=3))]
