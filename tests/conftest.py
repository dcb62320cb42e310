"""Shared fixtures: one local Spark session and helpers to compare results."""

from __future__ import annotations

import math
import os
import tempfile
import unicodedata

import duckdb
import pytest
from pyspark.sql import SparkSession

from tillsight.session import DEFAULT_CONF


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillsight-tests-")
    builder = SparkSession.builder.master("local[8]").appName("tillsight-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if math.isfinite(value) else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def rows_of(df) -> list:
    """Rows of a Spark DataFrame as normalised tuples, sorted."""
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def _item_key(text: str | None) -> str | None:
    return unicodedata.normalize("NFC", text.strip().casefold()) or None if text else None


def duck_rows(sql: str, folder: str) -> list:
    """Rows of a DuckDB query over the Parquet tables of ``folder``, sorted.

    ``item_key(text)`` is the item key as its definition states it.
    """
    con = duckdb.connect()
    con.create_function("item_key", _item_key, ["VARCHAR"], "VARCHAR", null_handling="special")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{folder}/{name}')")
    got = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in got), key=repr)
