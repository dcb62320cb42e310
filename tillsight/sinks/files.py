"""Writing results as folders of part files, and reading them back.

Spark writes one part file per partition; results here are aggregated
(one row per day or item), so they are written as they come, without a
shuffle to a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.pytext import key_count_text, key_list_text, parsed_key_count

# CSV conventions used on both sides: RFC 4180 quote doubling, spaces kept,
# multi-line fields allowed.  A null is an unquoted empty field and an empty
# string a quoted one ("").
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On reading, Spark maps an unquoted empty field to the null marker and a
# quoted one to the empty value.  A marker that differs from "" keeps the
# two apart.
_CSV_NULL_MARK = "\u0000null\u0000"


def write_lines(df: DataFrame, column: str, folder: str) -> None:
    """Each value of ``column`` as one unquoted line."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(folder)


def read_lines(spark: SparkSession, folder: str, name: str = "line") -> DataFrame:
    return spark.read.text(folder).withColumnRenamed("value", name)


def write_key_counts(df: DataFrame, key: str, count: str, folder: str) -> None:
    """Each row as the Python tuple text of ``(key, count)``."""
    write_lines(df.select(key_count_text(key, count).alias("line")), "line", folder)


def read_key_counts(spark: SparkSession, folder: str, key: str, count: str) -> DataFrame:
    """Keyed counts read back from their tuple text, quotes and escapes undone."""
    parsed = read_lines(spark, folder).select(parsed_key_count("line").alias("_parsed"))
    return parsed.select(F.col("_parsed.key").alias(key), F.col("_parsed.n").alias(count))


def write_key_lists(df: DataFrame, key: str, values: str, folder: str) -> None:
    """Each row as the Python tuple text of ``(key, [values...])``."""
    write_lines(df.select(key_list_text(key, values).alias("line")), "line", folder)


def write_csv(df: DataFrame, folder: str) -> None:
    """Real CSV with a header; names holding commas, quotes or spaces survive."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("multiLine", "true").option("nullValue", _CSV_NULL_MARK)
            .option("emptyValue", "").csv(folder))


def write_json_lines(df: DataFrame, folder: str) -> None:
    """One JSON object per line."""
    df.write.mode("errorifexists").json(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(folder)
