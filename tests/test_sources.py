"""Reading folders of export files as lines."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import rows_of
from tillsight.sources import lines as L


def _folder(files: dict[str, bytes]) -> str:
    folder = tempfile.mkdtemp(prefix="lines-")
    for name, data in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    return folder


def test_lines_from_every_file_and_subfolder(spark):
    folder = _folder({
        "a.csv": b"Date,Time,Transaction,Item\n2021-03-01,08:00:00,1,Tea\n\n",
        "b.csv": b"Date,Time,Transaction,Item\r\n2021-03-02,09:00:00,2,Caf\xc3\xa9 \r\n",
        "nested/c.csv": b"2021-03-03,10:00:00,3,\"Scone\"",
        "empty.csv": b"",
    })
    got = rows_of(L.read_lines(spark, folder))
    assert got == sorted([("Date,Time,Transaction,Item",), ("2021-03-01,08:00:00,1,Tea",), ("",),
                          ("Date,Time,Transaction,Item",), ("2021-03-02,09:00:00,2,Café ",),
                          ('2021-03-03,10:00:00,3,"Scone"',)], key=repr)


def test_validation_counts_each_kind(spark):
    df = spark.createDataFrame(
        [("f", 1, "Date,Time,Transaction,Item"), ("f", 2, "2021-03-01,08:00:00,1,Tea"),
         ("f", 3, ""), ("f", 4, "2021-03-01,08:00:00,1"), ("f", 5, "a,b,c,d,e"),
         ("g", 1, "Date,Time,Transaction,Item")],
        "file_name string, line_no bigint, value string")
    got = rows_of(L.validation_report(df))
    assert got == [("f", 5, 1, 1, 1, 2, 3), ("g", 1, 1, 0, 0, 0, None)]
