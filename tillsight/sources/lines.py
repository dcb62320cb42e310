"""Till export files as text: reading, splitting and validating lines.

An export file is comma-separated text with no quoting: a line is split at
every comma, so a quote is an ordinary character and an item holding a
comma gives a fifth field.  Line 1 of every file is a header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The header line every export file starts with.
HEADER = "Date,Time,Transaction,Item"
# Names of the four fields of a well-formed line, in file order.
FIELDS = ("date", "time", "id", "item")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file below ``folder`` as a ``value`` row.

    Header, blank and damaged lines are returned unchanged.  Sub-folders are
    read too, and folder names are not turned into columns.
    """
    return spark.read.option("recursiveFileLookup", "true").text(folder)


def split_fields(value: str | Column = "value") -> Column:
    """The line split at every comma, trailing empty fields kept."""
    return F.split(F.col(value) if isinstance(value, str) else value, ",", -1)


def field_count(value: str | Column = "value") -> Column:
    return F.size(split_fields(value))


def is_header(value: str | Column = "value") -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return col == F.lit(HEADER)


def first_field(value: str | Column = "value") -> Column:
    """Text before the first comma, or the whole text if it has none."""
    col = F.col(value) if isinstance(value, str) else value
    return F.substring_index(col, ",", 1)


def field_columns(value: str | Column = "value") -> list[Column]:
    parts = split_fields(value)
    return [F.get(parts, i).alias(name) for i, name in enumerate(FIELDS)]


def parse_strict(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Four text fields per line; any line with another field count fails the job.

    The check sits in a filter, so it runs for every line even when a later
    projection keeps only some of the fields.  Header lines are data here.
    """
    checked = lines.where(
        F.assert_true(field_count() == 4,
                      F.concat(F.lit("line does not have four fields: "),
                               F.col("value"))).isNull())
    return checked.select(*keep, *field_columns())


def parse_lenient(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Four text fields for each well-formed line; other lines are skipped."""
    return lines.where(field_count() == 4).select(*keep, *field_columns())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Label each line as ``header``, ``blank``, ``good`` or ``bad``."""
    return lines.withColumn(
        "kind",
        F.when(is_header(), "header")
        .when(F.col("value") == "", "blank")
        .when(field_count() == 4, "good")
        .otherwise("bad"))


def validation_report(lines: DataFrame) -> DataFrame:
    """Per export file: counts of header, blank, good and bad lines.

    ``first_bad`` is the first line number that is blank or damaged.  One
    aggregation with partial sums on the map side; only one small row per
    file and task crosses the shuffle.
    """
    kinds = classify_lines(lines)
    kind = F.col("kind")

    def tally(name: str) -> Column:
        return F.count(F.when(kind == name, 1)).cast("long").alias(name)

    return kinds.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        tally("header"), tally("blank"), tally("good"), tally("bad"),
        F.min(F.when(kind.isin("bad", "blank"), F.col("line_no"))).alias("first_bad"),
    ).select("file_name", "lines", F.col("header").alias("headers"),
             "blank", "good", "bad", "first_bad")
