"""Work folders and written intermediates."""

from __future__ import annotations

from tests.conftest import rows_of
from tillsight.session import checkpoint_root, materialize, work_folder


def test_work_folders_are_fresh_and_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_folder(spark, "job"), work_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_returns_the_same_rows_from_written_files(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("", 3)], "k string, n bigint")
    written = materialize(df, "copy")
    assert rows_of(written) == rows_of(df)
    assert all("/tillsight/copy-" in f for f in written.inputFiles())
