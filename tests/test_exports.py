"""Exports round-trip exactly, including awkward names."""

from __future__ import annotations

from tests.conftest import rows_of, tables
from tillsight.plans import exports, sales
from tillsight.session import work_folder
from tillsight.sinks import files

# Made-up item names covering quoting and escaping corner cases.
AWKWARD = ["Bagel", "Miller's mix", 'Say "cheese"', "It's \"both\"", "back\\slash",
           " spaced ", "", "Soup/Salad", "Café", "é", "tab\there", "new\nline",
           "🎂 cake", "a,b", " nbsp", "\x7f"]


def test_tuple_text_is_python_repr(spark):
    df = spark.createDataFrame([(name, i) for i, name in enumerate(AWKWARD)] + [(None, 99)],
                               "item string, n bigint")
    out = work_folder(spark, "t")
    files.write_key_counts(df, "item", "n", out)
    got = sorted(r[0] for r in files.read_lines(spark, out).collect())
    want = sorted(repr((name, i)) for i, name in enumerate(AWKWARD)) + []
    want = sorted(want + [repr((None, 99))])
    assert got == want


def test_list_text_is_python_repr(spark):
    df = spark.createDataFrame([("2021-03-01", AWKWARD), ("2021-03-02", [])],
                               "date string, items array<string>")
    out = work_folder(spark, "t")
    files.write_key_lists(df, "date", "items", out)
    got = sorted(r[0] for r in files.read_lines(spark, out).collect())
    assert got == sorted([repr(("2021-03-01", AWKWARD)), repr(("2021-03-02", []))])


def test_csv_round_trip_keeps_names(spark):
    df = spark.createDataFrame([(name, i) for i, name in enumerate(AWKWARD)] + [(None, 99)],
                               "item string, n bigint")
    out = work_folder(spark, "t")
    files.write_csv(df, out)
    assert rows_of(files.read_csv(spark, out, "item string, n bigint")) == rows_of(df)


def test_exports_equal_their_queries(spark):
    for scale in ("sf0.01", "odd"):
        folder = tables(scale)
        counts = sales.item_counts(spark, folder)
        assert rows_of(exports.export_item_counts_csv(spark, folder)) == rows_of(counts)
        assert rows_of(exports.export_daily_items_json(spark, folder)) == \
            rows_of(sales.daily_distinct_items(spark, folder))
        text = rows_of(exports.write_counts(spark, folder))
        assert text == sorted(((repr((r[0], r[1])),) for r in counts.collect()), key=repr)
        lists = rows_of(exports.write_lists(spark, folder))
        assert lists == sorted(((repr((r[0], list(r[1]))),)
                                for r in sales.daily_distinct_items(spark, folder).collect()),
                               key=repr)
        names = rows_of(exports.write_lines(spark, folder))
        distinct = {r[0] for r in counts.collect() if r[0] is not None and "\n" not in r[0]
                    and "\r" not in r[0]}
        assert sorted(n for (n,) in names) == sorted(distinct)
