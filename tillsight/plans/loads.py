"""Loading till export lines into the sales table, once and incrementally.

Loading never fails on a damaged line: header lines are dropped, lines that
split into exactly four fields are loaded with the fields as written, and
every other line (blank ones included) goes to a quarantine with its file
name, line number and text.  One pass over the lines writes both, as two
partitions of one Parquet folder.

Incremental loads keep a ledger of loaded files beside the data.  A run
writes its rows under a new run folder first and records its files in the
ledger last; readers only see runs present in the ledger.  A run stopped
before its ledger entry is therefore invisible, and its files are loaded
again by the next run, so every line ends up loaded exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import read_stored
from tillsight.sources import lines as L

LOADED_SCHEMA = ("file_name string, line_no bigint, date string, time string, "
                 "id string, item string")
QUARANTINE_SCHEMA = "file_name string, line_no bigint, value string"
RUN_SCHEMA = ("file_name string, line_no bigint, date string, time string, id string, "
              "item string, value string, kind string")


def classified_rows(lines: DataFrame) -> DataFrame:
    """Non-header lines with their fields when good and their raw text when not."""
    body = lines.where(~L.is_header())
    good = L.field_count() == 4
    fields = [F.when(good, c).alias(name)
              for c, name in zip([F.get(L.split_fields(), i) for i in range(4)], L.FIELDS)]
    return body.select(
        "file_name", "line_no", *fields,
        F.when(~good, F.col("value")).alias("value"),
        F.when(good, "loaded").otherwise("quarantined").alias("kind"))


def write_load(lines: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write loaded rows and quarantined lines of ``lines`` below ``folder``."""
    classified_rows(lines).write.mode(mode).partitionBy("kind").parquet(folder)


def _read(spark: SparkSession, folder: str, kind: str, schema: str) -> DataFrame:
    data = read_stored(spark, folder, RUN_SCHEMA)
    cols = [c.split()[0] for c in schema.split(", ")]
    return data.where(F.col("kind") == kind).select(*cols)


def loaded(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded sales rows below a load folder."""
    return _read(spark, folder, "loaded", LOADED_SCHEMA)


def quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined lines below a load folder."""
    return _read(spark, folder, "quarantined", QUARANTINE_SCHEMA)


def load_exports(lines: DataFrame, folder: str) -> DataFrame:
    """Load all of ``lines`` into ``folder`` and return the loaded rows."""
    write_load(lines, folder)
    return loaded(lines.sparkSession, folder)


# ---------------------------------------------------------------- incremental loads

def _ledger(spark: SparkSession, target: str) -> DataFrame:
    return read_stored(spark, f"{target}/ledger", "file_name string, run string")


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """Files recorded as loaded, with the run that loaded them."""
    return _ledger(spark, target).select("file_name", "run")


def pending_lines(lines: DataFrame, target: str) -> DataFrame:
    """Lines of files not yet recorded as loaded."""
    done = loaded_files(lines.sparkSession, target).select("file_name")
    return lines.join(done, "file_name", "left_anti")


def stage_run(lines: DataFrame, target: str) -> str | None:
    """Write the lines of not-yet-loaded files under a new run; None if there are none.

    One pass over the input: header lines are kept too (as kind ``header``),
    so that the run's files, header-only ones included, can be read back
    from the run itself when it is committed.
    """
    fresh = pending_lines(lines, target)
    run = uuid.uuid4().hex
    folder = f"{target}/rows/run={run}"
    rows_with_headers(fresh).write.mode("errorifexists").partitionBy("kind").parquet(folder)
    if _files_in(lines.sparkSession, folder).isEmpty():
        return None
    return run


def rows_with_headers(lines: DataFrame) -> DataFrame:
    """Classified rows plus one ``header`` row per header line, so every file shows."""
    headers = lines.where(L.is_header()).select(
        "file_name", "line_no", *[F.lit(None).cast("string").alias(n) for n in L.FIELDS],
        F.lit(None).cast("string").alias("value"), F.lit("header").alias("kind"))
    return classified_rows(lines).unionByName(headers)


def _files_in(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct file names written below a run or batch folder (empty if none)."""
    return spark.read.schema(RUN_SCHEMA).parquet(folder).select("file_name").distinct()


def _run_files(spark: SparkSession, target: str, run: str) -> DataFrame:
    return _files_in(spark, f"{target}/rows/run={run}")


def commit_run(spark: SparkSession, target: str, run: str) -> None:
    """Record the files of a staged run in the ledger, which makes its rows visible."""
    files = _run_files(spark, target, run)
    files.coalesce(1).write.mode("errorifexists").parquet(f"{target}/ledger/run={run}")


def load_new_files(lines: DataFrame, target: str) -> str | None:
    """Load the files of ``lines`` that ``target`` has not loaded yet.

    Safe to rerun at any time, also after a run that stopped part-way.
    Returns the run id, or None when nothing was new.  Runs on one target
    must not overlap.
    """
    run = stage_run(lines, target)
    if run is not None:
        commit_run(lines.sparkSession, target, run)
    return run


def _committed(spark: SparkSession, target: str, kind: str, schema: str) -> DataFrame:
    runs = loaded_files(spark, target).select("run").distinct()
    rows = read_stored(spark, f"{target}/rows", f"{RUN_SCHEMA}, run string")
    cols = [c.split()[0] for c in schema.split(", ")]
    # Spark broadcasts the run list when its measured size allows.
    return rows.where(F.col("kind") == kind).join(runs, "run", "left_semi").select(*cols)


def incremental_loaded(spark: SparkSession, target: str) -> DataFrame:
    """The sales rows of every committed run of an incremental target."""
    return _committed(spark, target, "loaded", LOADED_SCHEMA)


def incremental_quarantined(spark: SparkSession, target: str) -> DataFrame:
    return _committed(spark, target, "quarantined", QUARANTINE_SCHEMA)


# ---------------------------------------------------------------- merged day counts

def _count_versions(spark: SparkSession, target: str) -> DataFrame:
    return read_stored(spark, f"{target}/counted", "file_name string, version bigint")


def current_version(spark: SparkSession, target: str) -> int | None:
    got = _count_versions(spark, target).agg(F.max("version")).first()[0]
    return None if got is None else int(got)


def stored_day_counts(spark: SparkSession, target: str) -> DataFrame:
    """The stored (date, n) table as of the last committed merge."""
    version = current_version(spark, target)
    if version is None:
        return spark.createDataFrame([], "date string, n bigint")
    return spark.read.parquet(f"{target}/counts/version={version}")


def merge_day_counts(lines: DataFrame, target: str) -> int | None:
    """Add the loaded lines of new files to the stored per-day counts.

    The batch is loaded once (damaged lines go to the batch's quarantine),
    counted per date, merged with the stored table (days already present are
    updated, new days inserted) and written as the next table version; the
    counted files are recorded last, which commits the version.
    Rerunning a committed batch finds no new files; rerunning a stopped one
    rewrites the same uncommitted version.  Returns the new version or None.
    """
    spark = lines.sparkSession
    done = _count_versions(spark, target).select("file_name")
    fresh = lines.join(done, "file_name", "left_anti")
    previous = current_version(spark, target)
    version = 0 if previous is None else previous + 1
    # One pass over the new lines classifies the batch (loaded, quarantined,
    # header); everything after reads the written batch.
    staged = f"{target}/batches/version={version}"
    rows_with_headers(fresh).write.mode("overwrite").partitionBy("kind").parquet(staged)
    files = _files_in(spark, staged)
    if files.isEmpty():
        return None
    batch = loaded(spark, staged).groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    merged = stored_day_counts(spark, target).unionByName(batch) \
        .groupBy("date").agg(F.sum("n").alias("n"))
    merged.write.mode("overwrite").parquet(f"{target}/counts/version={version}")
    files.withColumn("version", F.lit(version).cast("long")).coalesce(1) \
        .write.mode("overwrite").parquet(f"{target}/counted/v={version}")
    return version


def merge_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Damaged lines of every committed merge batch."""
    version = current_version(spark, target)
    if version is None:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    versions = spark.read.parquet(f"{target}/batches").select("version").distinct() \
        .where(F.col("version") <= version)
    data = spark.read.parquet(f"{target}/batches").where(F.col("kind") == "quarantined") \
        .join(versions, "version", "left_semi")
    return data.select("file_name", "line_no", "value")


def loaded_rows_of(lines: DataFrame) -> DataFrame:
    """The rows a load would keep: non-header lines with exactly four fields."""
    return L.parse_lenient(lines.where(~L.is_header()), keep=("file_name", "line_no"))
