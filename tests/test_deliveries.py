"""Deliveries to stored tables: corrections, repeats, interruptions and overlaps."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tests.conftest import duck_rows, rows_of, tables
from tillsight.plans import deliveries, jobs, lines, loads, quality
from tillsight.session import read_stored, work_folder
from tillsight.sinks import files
from tillsight.sources.lines import HEADER
from tillsight.sources.tables import FEED_SCHEMA, LINES_SCHEMA, till_lines

TEA, BUN = "2021-03-01,08:00:00,1,Tea", "2021-03-01,08:00:00,1,Bun"


def _lines(spark, **files):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_a_corrected_file_replaces_its_rows_and_damaged_lines(spark):
    target = work_folder(spark, "corrections")
    # Made-up exports: file b is first sent with a doubled and a damaged line.
    first = _lines(spark, a=[HEADER, TEA, "damaged"], b=[HEADER, TEA, TEA, "damaged too"])
    second = _lines(spark, b=[HEADER, BUN])
    third = _lines(spark, a=[HEADER])
    assert deliveries.replace_files(first, target, 1)
    assert not deliveries.replace_files(first, target, 1)
    assert deliveries.current_rows(spark, target).count() == 3
    # A delivery that stops before it is recorded stays invisible.
    loads.rows_with_headers(second).write.partitionBy("kind").parquet(f"{target}/rows/run=stopped")
    assert deliveries.current_rows(spark, target).count() == 3
    assert deliveries.replace_files(second, target, 2)
    assert rows_of(deliveries.current_rows(spark, target).select("file_name", "item")) == [
        ("a", "Tea"), ("b", "Bun")]
    assert rows_of(deliveries.current_quarantine(spark, target)) == [("a", 3, "damaged")]
    assert deliveries.replace_files(third, target, 3)
    assert rows_of(deliveries.current_rows(spark, target).select("file_name")) == [("b",)]
    assert deliveries.current_quarantine(spark, target).count() == 0
    assert not deliveries.replace_files(first.limit(0), target, 4)


def test_overlapping_files_count_each_sale_once(spark):
    given = {"a": [HEADER, TEA, TEA, "damaged"], "b": [HEADER, TEA, TEA, "damaged", BUN],
             "c": [HEADER, BUN, TEA, TEA, TEA]}
    again = {**given, "d": given["c"]}
    for number, files_given in enumerate((given, dict(reversed(again.items())))):
        target = work_folder(spark, f"overlaps-{number}")
        merged = deliveries.merge_overlaps(_lines(spark, **files_given), target)
        assert rows_of(merged.select("item")) == [("Bun",)] + [("Tea",)] * 3
        assert rows_of(deliveries.merged_quarantine(spark, target)) == [("damaged",)]


@pytest.mark.parametrize("seed", [1, 2])
def test_versions_do_not_depend_on_how_the_feed_is_cut(spark, seed):
    draw = random.Random(seed)
    start = datetime(2021, 3, 1, 12)
    # Made-up messages about five days, sent up to five days late; some come twice.
    sent = [(i, start + timedelta(hours=draw.randrange(120)), f"2021-03-0{draw.randrange(1, 6)}",
             "08:00:00", "1", None) for i in range(60)]
    arrived = sent + draw.choices(sent, k=15)
    draw.shuffle(arrived)
    target = work_folder(spark, "versions")
    for number, at in enumerate(range(0, 75, 25)):
        delivery = spark.createDataFrame(arrived[at:at + 25], FEED_SCHEMA)
        assert deliveries.publish_day_counts(delivery, target, number)
        assert not deliveries.publish_day_counts(delivery, target, number)
    want = []
    for day in {message[2] for message in sent}:
        on = sorted(message[1].date() for message in sent if message[2] == day)
        versions = sorted(set(on))
        want += [(day, published, sum(other <= published for other in on), later)
                 for published, later in zip(versions, [*versions[1:], None])]
    assert rows_of(deliveries.day_count_versions(spark, target)) == sorted(want, key=repr)


def test_saved_counts_differ_by_headers_and_damaged_lines(spark):
    folder, reports = tables("odd"), work_folder(spark, "saved-counts")
    exports = f"{reports}/exports"
    till_lines(spark, folder).select("value").write.text(exports)
    jobs.first_field_daily_counts(spark, exports, reports)
    saved = files.read_key_counts(spark, f"{reports}/day-list-count", "date", "n")
    good = loads.loaded_rows_of(till_lines(spark, folder))
    found = quality.saved_count_differences(saved, good).collect()
    assert all(row.saved_n > row.loaded_n for row in found)
    assert sum(row.saved_n - row.loaded_n for row in found) == duck_rows(
        f"SELECT (SELECT count(*) FROM till_lines) - count(*) FROM ({lines.LOAD_TILL_EXPORTS_SQL})",
        folder)[0][0]


def test_keyed_counts_survive_their_tuple_text(spark):
    # Made-up keys with quotes, escapes and other scripts.
    rows = [("it's", 1), ('"a" b\'', 2), ("tab\t\\ line\n", 3), ("漢字 \U0001f600", 4), ("", 5), (None, 6)]
    folder = work_folder(spark, "tuple-text")
    files.write_key_counts(spark.createDataFrame(rows, "k string, n bigint"), "k", "n", folder)
    assert rows_of(files.read_key_counts(spark, folder, "k", "n")) == sorted(rows, key=repr)


def test_only_a_missing_table_reads_as_empty(spark):
    folder = work_folder(spark, "stored")
    assert read_stored(spark, folder, "n bigint").count() == 0
    spark.createDataFrame([("x",)], "value string").write.text(folder)
    with pytest.raises(Exception):
        read_stored(spark, folder, "n bigint").count()
