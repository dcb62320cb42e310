"""Stored tables that take one delivery after another.

Every delivery has a number given by its sender.  Its rows are written under a
new run folder first and the delivery is recorded in a ledger last; readers see
recorded runs only.  A delivery that stopped half-way is therefore invisible and
can be repeated, and repeating a recorded one changes nothing.  Nothing that was
stored is overwritten or removed.  Deliveries to one target must not overlap.

* :func:`replace_files` keeps the latest delivery of every export file;
* :func:`publish_day_counts` keeps all versions of the feed's day counts;
* :func:`merge_overlaps` loads files that repeat each other's lines, at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import utc_day
from tillsight.plans.loads import (LOADED_SCHEMA, QUARANTINE_SCHEMA, RUN_SCHEMA, classified_rows,
                                   rows_with_headers)
from tillsight.session import read_stored
from tillsight.sources.lines import FIELDS

LEDGER_SCHEMA = "delivery bigint, run string"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _recorded(ledger: DataFrame, delivery: int) -> bool:
    return not ledger.where(F.col("delivery") == delivery).isEmpty()


# ---------------------------------------------------------------- corrected files

FILES_SCHEMA = f"{LEDGER_SCHEMA}, file_name string"


def replace_files(lines: DataFrame, target: str, delivery: int) -> bool:
    """Load a delivery of export files; each file replaces its earlier deliveries.

    Headers are dropped and damaged lines quarantined, and both the rows and the
    quarantined lines of a file give way to those of its next delivery.  Files
    that are not delivered again stay as they are.  Returns whether anything was
    recorded: not for a delivery that already was, or one without any line.
    """
    spark = lines.sparkSession
    if _recorded(read_stored(spark, f"{target}/files", FILES_SCHEMA), delivery):
        return False
    run = uuid.uuid4().hex
    folder = f"{target}/rows/run={run}"
    rows_with_headers(lines).write.partitionBy("kind").parquet(folder)
    files = spark.read.schema(RUN_SCHEMA).parquet(folder).select("file_name").distinct()
    if files.isEmpty():
        return False
    # One part file, so the whole delivery becomes visible at once.
    files.coalesce(1).write.parquet(f"{target}/files/delivery={delivery}/run={run}")
    return True


def _current(spark: SparkSession, target: str, kind: str, schema: str) -> DataFrame:
    latest = read_stored(spark, f"{target}/files", FILES_SCHEMA).groupBy("file_name").agg(
        F.max_by("run", "delivery").alias("run"))
    rows = read_stored(spark, f"{target}/rows", f"{RUN_SCHEMA}, run string")
    return rows.where(F.col("kind") == kind).join(latest, ["run", "file_name"], "left_semi") \
        .select(*_names(schema))


def current_rows(spark: SparkSession, target: str) -> DataFrame:
    """Good lines of the latest delivery of every file."""
    return _current(spark, target, "loaded", LOADED_SCHEMA)


def current_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Damaged lines of the latest delivery of every file."""
    return _current(spark, target, "quarantined", QUARANTINE_SCHEMA)


# ---------------------------------------------------------------- versions of day counts

MESSAGES_SCHEMA = "run string, sent_on date, msg_id bigint, date string"
VERSIONS_SCHEMA = ("run string, date string, published_on date, added bigint, n bigint, "
                   "replaced_on date")
COUNTS_LEDGER_SCHEMA = f"{LEDGER_SCHEMA}, serial bigint"


def _versions(spark: SparkSession, target: str, ledger: DataFrame) -> tuple[DataFrame, int]:
    """The versions as of the last recorded delivery, and its serial number."""
    last = ledger.orderBy(F.desc("serial")).first()
    stored = read_stored(spark, f"{target}/versions", VERSIONS_SCHEMA)
    return stored.where(F.col("run") == (last["run"] if last else "")), last["serial"] if last else 0


def publish_day_counts(feed: DataFrame, target: str, delivery: int) -> bool:
    """Add a delivery of feed messages to the stored versions of the day counts.

    A sale day has a version for every UTC day on which messages about it were
    sent: their number up to then.  Copies of a message count once, also across
    deliveries.  Copies share their ``sent_at``, so a delivery is only compared
    with stored messages of the days it spans; the reader skips the files of other
    deliveries by the days they hold.  The versions, a few rows per sale
    day, are written anew with each delivery.  Returns whether the delivery was
    recorded, which a repeated one is not.
    """
    spark = feed.sparkSession
    ledger = read_stored(spark, f"{target}/deliveries", COUNTS_LEDGER_SCHEMA)
    if _recorded(ledger, delivery):
        return False
    messages = feed.select("msg_id", "date", utc_day("sent_at").alias("sent_on")).distinct()
    span = feed.agg(F.min(utc_day("sent_at")).alias("first"),
                    F.max(utc_day("sent_at")).alias("last")).first()
    seen = read_stored(spark, f"{target}/messages", MESSAGES_SCHEMA) \
        .where(F.col("sent_on").between(F.lit(span["first"]), F.lit(span["last"]))) \
        .join(ledger.select("run"), "run", "left_semi")
    run = uuid.uuid4().hex
    new = f"{target}/messages/run={run}"
    messages.join(seen.select("msg_id"), "msg_id", "left_anti").write.parquet(new)
    added = read_stored(spark, new, "sent_on date, msg_id bigint, date string").groupBy(
        "date", F.col("sent_on").alias("published_on")).agg(F.count(F.lit(1)).alias("added"))
    before, serial = _versions(spark, target, ledger)
    by_day = Window.partitionBy("date").orderBy("published_on")
    before.select("date", "published_on", "added").unionByName(added) \
        .groupBy("date", "published_on").agg(F.sum("added").alias("added")) \
        .withColumn("n", F.sum("added").over(by_day)) \
        .withColumn("replaced_on", F.lead("published_on").over(by_day)) \
        .write.parquet(f"{target}/versions/run={run}")
    spark.range(1).select(F.lit(serial + 1).cast("bigint").alias("serial")).coalesce(1) \
        .write.parquet(f"{target}/deliveries/delivery={delivery}/run={run}")
    return True


def day_count_versions(spark: SparkSession, target: str) -> DataFrame:
    """``date, published_on, n, replaced_on``: every version of every day's count.

    The report as known at the end of a day D has the rows published by then
    that were not replaced by then.
    """
    ledger = read_stored(spark, f"{target}/deliveries", COUNTS_LEDGER_SCHEMA)
    return _versions(spark, target, ledger)[0].select("date", "published_on", "n", "replaced_on")


# ---------------------------------------------------------------- overlapping files

def merge_overlaps(lines: DataFrame, target: str) -> DataFrame:
    """Load export files that repeat lines of one another, counting each sale once.

    A line that one file holds several times stands for several sales; in
    several files it was delivered again.  So every distinct line is kept as
    often as in the file that holds it most often.  The order and the names of
    the files do not matter.  Writes ``<target>`` with damaged lines set aside
    and returns the merged sales read back.
    """
    spark = lines.sparkSession
    most = lines.groupBy("file_name", "value").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("value").agg(F.max("n").alias("n"))
    numbered = most.select(F.lit("").alias("file_name"), F.explode(
        F.sequence(F.lit(1).cast("bigint"), F.col("n"))).alias("line_no"), "value")
    classified_rows(numbered).select(*FIELDS, "value", "kind") \
        .write.mode("errorifexists").partitionBy("kind").parquet(target)
    return merged_rows(spark, target)


MERGED_SCHEMA = "date string, time string, id string, item string, value string, kind string"


def merged_rows(spark: SparkSession, target: str) -> DataFrame:
    """Sales merged from overlapping files."""
    return spark.read.schema(MERGED_SCHEMA).parquet(target).where("kind = 'loaded'").select(*FIELDS)


def merged_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Damaged lines of overlapping files, repeated like good ones."""
    return spark.read.schema(MERGED_SCHEMA).parquet(target).where("kind = 'quarantined'") \
        .select("value")
