"""Queries over the raw export lines table ``till_lines``.

Each row is one line of an export file with its file name and 1-based line
number, which identify it.  These queries split, check and load lines; the
text-file jobs in :mod:`tillsight.plans.jobs` run the same logic on folders
of files.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tillsight.operators import user_code
from tillsight.plans import loads
from tillsight.session import work_folder
from tillsight.sources import lines as L
from tillsight.sources.tables import till_lines

ORIGIN = ("file_name", "line_no")

FIRST_FIELD_SQL = """
SELECT file_name, line_no, split_part(value, ',', 1) AS field FROM till_lines"""


def first_field(spark: SparkSession, tables: str) -> DataFrame:
    """The text before the first comma of every line; no line is rejected."""
    return till_lines(spark, tables).select(*ORIGIN, L.first_field().alias("field"))


def parse_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Every line as four text fields; fails if any line has another field count."""
    return L.parse_strict(till_lines(spark, tables), keep=ORIGIN)


LINE_VALIDATION_REPORT_SQL = """
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE value = 'Date,Time,Transaction,Item') AS headers,
  count(*) FILTER (WHERE value = '') AS blank,
  count(*) FILTER (WHERE value <> 'Date,Time,Transaction,Item' AND value <> ''
                   AND len(string_split(value, ',')) = 4) AS good,
  count(*) FILTER (WHERE value <> 'Date,Time,Transaction,Item' AND value <> ''
                   AND len(string_split(value, ',')) <> 4) AS bad,
  min(line_no) FILTER (WHERE value = '' OR (value <> 'Date,Time,Transaction,Item'
                   AND len(string_split(value, ',')) <> 4)) AS first_bad
FROM till_lines GROUP BY file_name"""


def line_validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per export file: header, blank, good and bad lines and the first bad line."""
    return L.validation_report(till_lines(spark, tables))


def _first_field_of(text: str) -> str:
    """A user's per-row function: the text before the first comma."""
    return text.split(",", 1)[0]


def map_udf_first_field(spark: SparkSession, tables: str) -> DataFrame:
    """The first field of every line, computed by a user-written Python function."""
    return user_code.map_values(till_lines(spark, tables), _first_field_of, "value", "field",
                                StringType(), keep=ORIGIN)


PARSED_SCHEMA = ("file_name string, line_no bigint, date string, time string, "
                 "id string, item string")


def _parse_batch(batch: pd.DataFrame) -> pd.DataFrame:
    """A user's batch function: four fields for each well-formed line, nothing for others."""
    fields = batch["value"].str.split(",", regex=False)
    good = fields.str.len() == 4
    kept = batch.loc[good, ["file_name", "line_no"]].reset_index(drop=True)
    parts = pd.DataFrame(fields[good].to_list(), columns=["date", "time", "id", "item"])
    return pd.concat([kept, parts], axis=1)


USER_FN_PARSE_LINES_SQL = """
SELECT file_name, line_no, split_part(value, ',', 1) AS date, split_part(value, ',', 2) AS time,
       split_part(value, ',', 3) AS id, split_part(value, ',', 4) AS item
FROM till_lines WHERE len(string_split(value, ',')) = 4"""


def user_fn_parse_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Well-formed lines parsed by a user function over batches of raw lines."""
    return user_code.map_batches(till_lines(spark, tables), _parse_batch, PARSED_SCHEMA)


def load_till_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Load every export line into a sales table, quarantining damaged lines.

    Writes the load (rows and quarantine) to a fresh folder below the
    checkpoint folder and returns the loaded rows read back.
    """
    return loads.load_exports(till_lines(spark, tables), work_folder(spark, "till-load"))


LOAD_TILL_EXPORTS_SQL = """
SELECT file_name, line_no, split_part(value, ',', 1) AS date, split_part(value, ',', 2) AS time,
       split_part(value, ',', 3) AS id, split_part(value, ',', 4) AS item
FROM till_lines
WHERE value <> 'Date,Time,Transaction,Item' AND len(string_split(value, ',')) = 4"""
