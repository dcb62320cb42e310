"""A content-addressed archive of web captures in WARC records.

An archive is two Parquet tables.  ``payloads`` holds every distinct payload
once, under its SHA-256; ``records`` holds the exact header bytes of every
record and the digest of its payload.  The original records come back from a
join of the two, and a payload is checked against its digest when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import materialize

# Captures of shorter payloads are stored as full responses even when equal.
REVISIT_BYTES = 1000
RECORD_END = "\r\n\r\n"
CAPTURED_AT = "1970-01-01T00:00:00Z"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _header() -> Column:
    """WARC header lines of a record, up to and with the blank line."""
    revisit = F.col("refers_to").isNotNull()
    fields = (
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(_record_id(F.col("page_id")),
                                                       F.lit("<urn:page:>"))),
        F.lit(f"WARC-Date: {CAPTURED_AT}"),
        # A line break in a URL would end the header line.
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "%0A")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                              "identical-payload-digest")),
        F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to"))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(
            F.col("payload_bytes")).cast("string")))
    return F.encode(F.concat(F.concat_ws("\r\n", *fields), F.lit(RECORD_END)), "utf-8")


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write one WARC record per row of ``pages`` (``page_id, url, html``).

    Of records with equal payloads of at least 1000 bytes, the one with the
    largest ``page_id`` is the response and the others revisit it.

    A null ``html`` is an empty payload and a null ``url`` leaves its header
    line out.  Rows without a ``page_id`` cannot be referred to and are always
    responses.  Of rows that repeat a ``page_id`` with the same payload each is
    a record of the same type.  Other columns are not archived.
    """
    html = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "utf-8")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"),
                         F.col("url").cast("string").alias("url"), html.alias("payload"))
    captures = materialize(pages.select(
        "page_id", "url", F.sha2("payload", 256).alias("digest"), F.sha1("payload").alias("sha1"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes")), "captures")
    stored = captures.groupBy("digest").agg(
        F.max("page_id").alias("response"), F.max("payload_bytes").alias("bytes"))
    records = (captures.join(stored, "digest")
               .withColumn("refers_to", F.when((F.col("bytes") >= REVISIT_BYTES)
                                               & (F.col("page_id") < F.col("response")),
                                               F.col("response"))))
    records.select("page_id", _header().alias("header"), "digest").write.parquet(
        f"{folder}/records")

    # Each payload is taken from the record that the others would refer to.
    # Rows that repeat it are together after the join, so payloads move only once.
    source = stored.where("response IS NOT NULL").select("response", "digest")
    known = (pages.join(source, (F.col("page_id") == F.col("response"))
                        & (F.sha2("payload", 256) == F.col("digest")))
             .dropDuplicates(["response", "digest"]))
    unnamed = (pages.where("page_id IS NULL").withColumn("digest", F.sha2("payload", 256))
               .join(stored.where("response IS NULL").select("digest"), "digest", "left_semi")
               .dropDuplicates(["digest"]))
    (known.select("digest", "payload").union(unnamed.select("digest", "payload"))
     .write.parquet(f"{folder}/payloads"))


def _field(name: str) -> Column:
    found = F.regexp_extract("head", rf"\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its header fields and its payload, from a join.

    Columns: ``page_id, record_type, refers_to, url, payload_bytes,
    payload_digest`` (SHA-1), ``header`` and ``payload``; a revisit has the
    payload that it refers to.  Reading fails if a stored payload does not
    match its digest.
    """
    records = spark.read.parquet(f"{folder}/records")
    payloads = spark.read.parquet(f"{folder}/payloads")
    checked = payloads.select(
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("digest"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "payload")
    referred = F.regexp_extract("head", r"\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n", 1)
    return (records.withColumn("head", F.decode("header", "utf-8")).join(checked, "digest")
            .select("page_id", _field("WARC-Type").alias("record_type"),
                    F.when(referred != "", referred).cast("bigint").alias("refers_to"),
                    _field("WARC-Target-URI").alias("url"), "payload_bytes", "payload_digest",
                    "header", "payload"))


def record_bytes(records: DataFrame) -> DataFrame:
    """``page_id, record``: the original WARC records, byte for byte."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.select("page_id", F.concat("header", body, F.lit(RECORD_END.encode()))
                          .alias("record"))
