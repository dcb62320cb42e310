"""The text operators over stored tables, as functions of ``(spark, tables_folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (benchmark_leaks, license_scan, line_rules, mixing, near_duplicates,
                           page_archive, page_text, periodic_runs, repeated_passages,
                           rule_ensemble, token_codes, whitening)
from tillsight.session import work_folder
from tillsight.sources.tables import read_table


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate component of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, tables, "documents"))


def visible_page_text(spark: SparkSession, tables: str) -> DataFrame:
    """Visible text of every stored page."""
    return page_text.page_texts(read_table(spark, tables, "pages"))


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics and the cleaning verdict of every document."""
    return line_rules.clean_lines(read_table(spark, tables, "documents").select(
        "doc_id", "text")).drop("text", "clean_text")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Place, size and checksum of every document in freshly written token files."""
    folder = work_folder(spark, "tokens")
    token_codes.write_token_files(read_table(spark, tables, "documents"), folder)
    return token_codes.token_index(token_codes.read_token_files(spark, folder))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Type and payload digest of every page's record in a freshly written archive."""
    folder = work_folder(spark, "archive")
    page_archive.write_archive(read_table(spark, tables, "pages"), folder)
    return page_archive.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_with_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents, word for word or nearly so."""
    return benchmark_leaks.benchmark_leaks(read_table(spark, tables, "documents"),
                                           read_table(spark, tables, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Words removed from every document as repeated passages, and a digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, tables, "documents"))
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.encode("kept_text", "utf-8"), 256).alias("kept_sha256"))


def document_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Learned quality score of every document."""
    return rule_ensemble.quality_scores(read_table(spark, tables, "documents"),
                                        read_table(spark, tables, "labels"))


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Copies and place of every document in the mixture of sources."""
    return mixing.mix_sources(read_table(spark, tables, "documents"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding along the principal components of all, in standard deviations."""
    return whitening.whiten(read_table(spark, tables, "embeddings")).withColumnRenamed(
        "id", "vec_id")


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of periodic runs per document, the longest one, and digests of runs and text.

    The longest run is that of the most words, of equally long ones the first,
    then that of the smallest period.  ``exponent_milli`` is its length in
    thousandths of its period.  The digests are of all runs as lines of
    ``start,length,period`` and of the collapsed text.
    """
    found = periodic_runs.periodic_runs(documents)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"),
        (-run["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    found = found.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.encode(lines, "utf-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed_text", "utf-8"), 256).alias("collapsed_sha256"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License labels of every document."""
    return license_scan.scan_licenses(read_table(spark, tables, "documents")).drop("spans")
