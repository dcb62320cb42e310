"""Whole jobs on small made-up export files, and the incremental loads."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.conftest import rows_of, tables
from tillsight.plans import jobs, loads
from tillsight.session import work_folder
from tillsight.sinks import files
from tillsight.sources.tables import till_lines

# Made-up till export covering the header, identical lines, NONE, a trailing
# space, an apostrophe, a day without sales and ties at both ends.
TINY = [
    "Date,Time,Transaction,Item",
    "2021-03-01,08:00:00,1,Latte",
    "2021-03-01,08:00:00,1,Latte",
    "2021-03-01,08:00:00,1,Bagel",
    "2021-03-01,09:15:30,2,NONE",
    "2021-03-01,09:15:30,2,Latte",
    "2021-03-02,10:00:00,3,Bagel",
    "2021-03-02,10:00:00,3,Scone ",
    "2021-03-02,11:45:10,4,Scone",
    "2021-03-04,07:30:00,5,Miller's mix",
    "2021-03-04,07:30:00,5,Bagel",
    "2021-03-04,12:00:00,6,Soup/Salad",
]


def _folder(*texts: str) -> str:
    folder = tempfile.mkdtemp(prefix="exports-")
    for i, text in enumerate(texts):
        with open(os.path.join(folder, f"export_{i}.csv"), "w", newline="") as f:
            f.write(text)
    return folder


def _expected(lines_: list[str]):
    parsed = [line.split(",") for line in lines_]
    days = Counter(p[0] for p in parsed)
    day_items = {}
    for p in parsed:
        day_items.setdefault(p[0], set()).add(p[3])
    items = Counter(p[3] for p in parsed)
    ranked_desc = sorted(items.items(), key=lambda kv: (-kv[1], kv[0]))
    ranked_asc = sorted(items.items(), key=lambda kv: (kv[1], kv[0]))
    report = [("most", 1, *ranked_desc[0]), ("least", 1, *ranked_asc[0])]
    report += [("top10", i + 1, *kv) for i, kv in enumerate(ranked_desc[:10])]
    report += [("bottom10", i + 1, *kv) for i, kv in enumerate(ranked_asc[:10])]
    return days, {d: sorted(v) for d, v in day_items.items()}, sorted(report, key=repr)


def _read_text(spark, folder):
    return sorted(r[0] for r in files.read_lines(spark, folder).collect())


def test_sales_report_on_tiny_export(spark):
    folder = _folder("\n".join(TINY) + "\n")
    out = work_folder(spark, "t")
    got = rows_of(jobs.sales_report(spark, folder, out))
    days, day_items, report = _expected(TINY)
    assert got == report
    assert ("least", 1, "Item", 1) in got
    assert _read_text(spark, f"{out}/day-list-count") == sorted(repr(kv) for kv in days.items())
    assert _read_text(spark, f"{out}/daily-items-list") == \
        sorted(repr(kv) for kv in day_items.items())


def test_sales_report_counts_two_files_with_crlf(spark):
    folder = _folder("\n".join(TINY) + "\n", "\r\n".join(TINY) + "\r\n")
    got = rows_of(jobs.sales_report(spark, folder, work_folder(spark, "t")))
    _, _, report = _expected(TINY + TINY)
    assert got == report


@pytest.mark.parametrize("bad", ["2021-03-01,08:00:00,1", "", "2021-03-01,08:00:00,1,Tea,x",
                                 '2021-03-01,08:00:00,1,"Tea, iced"'])
def test_sales_jobs_fail_on_damaged_line(spark, bad):
    folder = _folder("\n".join(TINY + [bad] + TINY[1:3]) + "\n")
    with pytest.raises(PySparkException):
        jobs.sales_report(spark, folder, work_folder(spark, "t")).collect()
    with pytest.raises(PySparkException):
        jobs.sales_export(spark, folder, work_folder(spark, "t")).collect()


def test_sales_export_outputs(spark):
    folder = _folder("\n".join(TINY[1:]) + "\n")
    got = rows_of(jobs.sales_export(spark, folder, work_folder(spark, "t")))
    days, day_items, _ = _expected(TINY[1:])
    want = [("day_counts", repr(kv)) for kv in days.items()]
    want += [("day_items", repr(kv)) for kv in day_items.items()]
    want += [("max_item", "Bagel"), ("min_item", "Miller's mix")]
    assert got == sorted(want, key=repr)


def test_empty_input_gives_empty_outputs(spark):
    folder = _folder()
    out = work_folder(spark, "t")
    assert jobs.sales_report(spark, folder, out).collect() == []
    assert _read_text(spark, f"{out}/day-list-count") == []
    assert jobs.sales_export(spark, folder, work_folder(spark, "t")).collect() == []


def test_first_field_job_accepts_any_line(spark):
    lines_ = TINY + ["", " 2021-03-01,x", "2021-03-01,08:00:00,1", "nocomma"]
    out = work_folder(spark, "t")
    got = rows_of(jobs.first_field_daily_counts(spark, _folder("\n".join(lines_) + "\n"), out))
    want = Counter(line.split(",", 1)[0] for line in lines_)
    assert got == sorted(want.items(), key=repr)
    assert _read_text(spark, f"{out}/day-list-count") == sorted(repr(kv) for kv in want.items())


def _batches(spark, folder, parts=3):
    names = sorted(r[0] for r in till_lines(spark, folder).select("file_name").distinct().collect())
    size = -(-len(names) // parts)
    return [names[i:i + size] for i in range(0, len(names), size)]


def test_incremental_load_survives_stops_and_reruns(spark):
    folder = tables("odd")
    lines_ = till_lines(spark, folder)
    target = work_folder(spark, "incremental")
    present = []
    for number, batch in enumerate(_batches(spark, folder)):
        present += batch
        arrived = lines_.where(lines_.file_name.isin(present))
        if number == 0:
            loads.stage_run(arrived, target)  # stopped before its ledger entry
        loads.load_new_files(arrived, target)
        assert loads.load_new_files(arrived, target) is None
    once = work_folder(spark, "once")
    want_rows = rows_of(loads.load_exports(lines_, once))
    assert rows_of(loads.incremental_loaded(spark, target)) == want_rows
    assert rows_of(loads.incremental_quarantined(spark, target)) == \
        rows_of(loads.quarantined(spark, once))


def test_day_count_merge_equals_full_count(spark):
    folder = tables("odd")
    lines_ = till_lines(spark, folder)
    target = work_folder(spark, "merge")
    present = []
    for batch in _batches(spark, folder, 4):
        present += batch
        arrived = lines_.where(lines_.file_name.isin(present))
        loads.merge_day_counts(arrived, target)
        assert loads.merge_day_counts(arrived, target) is None
    full = loads.loaded_rows_of(lines_).groupBy("date").count()
    assert rows_of(loads.stored_day_counts(spark, target)) == rows_of(full)


def test_day_count_merge_resumes_after_stop_and_quarantines(spark):
    folder = tables("odd")
    lines_ = till_lines(spark, folder)
    target = work_folder(spark, "merge-stop")
    batches = _batches(spark, folder, 2)
    first = lines_.where(lines_.file_name.isin(batches[0]))
    loads.merge_day_counts(first, target)
    # A stopped run: the next version's rows written, its files not recorded.
    loads.write_load(lines_, f"{target}/batches/version=1", mode="overwrite")
    loads.merge_day_counts(lines_, target)
    full = loads.loaded_rows_of(lines_).groupBy("date").count()
    assert rows_of(loads.stored_day_counts(spark, target)) == rows_of(full)
    once = work_folder(spark, "once")
    loads.write_load(lines_, once)
    assert rows_of(loads.merge_quarantine(spark, target)) == rows_of(loads.quarantined(spark, once))


def test_command_line_runs_the_report(spark, capsys):
    from tillsight.__main__ import main
    folder = _folder("\n".join(TINY) + "\n")
    out = work_folder(spark, "cli")
    main(["report", folder, out])
    assert "Latte" in capsys.readouterr().out
    assert len(_read_text(spark, f"{out}/day-list-count")) == 4


def test_sales_report_can_drop_headers(spark):
    folder = _folder("\n".join(TINY) + "\n", "\n".join(TINY) + "\n")
    got = rows_of(jobs.sales_report(spark, folder, work_folder(spark, "t"), drop_headers=True))
    _, _, report = _expected(TINY[1:] * 2)
    assert got == report
