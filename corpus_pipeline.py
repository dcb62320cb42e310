"""From raw documents to token files, in five steps.

Each step takes the documents that the one before it kept, as written Parquet,
and returns what is left with the same columns; the last one returns the index
of the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.benchmark_leaks import benchmark_leaks
from tillsight.llm.line_rules import clean_lines
from tillsight.llm.mixing import mix_sources
from tillsight.llm.near_duplicates import near_duplicates
from tillsight.llm.token_codes import read_token_files, token_index, write_token_files
from tillsight.session import materialize, work_folder
from tillsight.sources.tables import read_table


def clean(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    kept = clean_lines(docs).where("kept").withColumn("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies; rows without an id all stay."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id IS NULL")))


def decontaminate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, read_table(spark, tables, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(
        *docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document as often as the mixture of sources uses it."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    return (docs.join(copies, "doc_id", "left")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1)))))
            .select(*docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Index of the token files written for the documents."""
    folder = work_folder(spark, "tokens")
    write_token_files(docs, folder)
    return token_index(read_token_files(spark, folder))


STAGES = [("quality rules", clean), ("near duplicates", deduplicate),
          ("benchmark decontamination", decontaminate), ("source mixing", mix),
          ("token files", tokenize)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All steps over the table ``documents``, each written before the next."""
    docs = read_table(spark, tables, "documents")
    for name, step in STAGES:
        docs = materialize(step(spark, docs, tables), name.replace(" ", "-"))
    return docs
