"""Python tuple text, the line format of the report and export jobs.

A keyed count is written as ``('2021-03-01', 5)`` and a keyed list as
``('2021-03-01', ['Bagel', "Miller's mix"])``: exactly what Python 3 prints
for the tuple, including its choice of quotes and its escapes for
non-printable characters.  Python's own ``repr`` is the only exact source
of that format, so these are Arrow-batched pandas functions.  They run on
aggregated rows (one per day or item), never on sale lines.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType


def _text(value):
    return None if value is None or (isinstance(value, float) and value != value) else value


@F.pandas_udf(StringType())
def _key_count_text(keys: pd.Series, counts: pd.Series) -> pd.Series:
    return pd.Series([repr((_text(k), int(n))) for k, n in zip(keys, counts)], dtype=object)


@F.pandas_udf(StringType())
def _key_list_text(keys: pd.Series, values: pd.Series) -> pd.Series:
    return pd.Series([repr((_text(k), [str(v) for v in vs])) for k, vs in zip(keys, values)],
                     dtype=object)


def key_count_text(key: str | Column, count: str | Column) -> Column:
    """``repr((key, count))`` for a string key (None when null) and an integer count."""
    return _key_count_text(F.col(key) if isinstance(key, str) else key,
                           F.col(count) if isinstance(count, str) else count)


def key_list_text(key: str | Column, values: str | Column) -> Column:
    """``repr((key, [values...]))`` for a string key and an array of strings."""
    return _key_list_text(F.col(key) if isinstance(key, str) else key,
                          F.col(values) if isinstance(values, str) else values)


@F.pandas_udf(StructType().add("key", StringType()).add("n", LongType()))
def _parsed_key_count(lines: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([ast.literal_eval(line) for line in lines], columns=["key", "n"])


def parsed_key_count(line: str | Column) -> Column:
    """``key`` and ``n`` of a line written by :func:`key_count_text`; other lines fail."""
    return _parsed_key_count(F.col(line) if isinstance(line, str) else line)
