"""A content-addressed web archive: every payload once, every record's header as written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.shared import new_folder

#: A shorter payload is repeated in its record, as a reference would take as much room.
LEAST_REVISIT = 100


def _field(name: str, value: str) -> Column:
    """A header field's value, by a pattern with one group."""
    return F.regexp_extract(F.col("header").cast("string"), rf"\n{name}: {value}\r\n", 1)


def _page_line(name: str, page: str) -> Column:
    return F.concat(F.lit(f"{name}: <urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a WARC record for each row of pages (page_id, url, html) below `path`.

    `path`/payloads has each distinct payload (UTF-8, null counts as empty) once, under its
    SHA-256 digest; `path`/headers has each record's exact header.  Of records with an equal
    payload of at least LEAST_REVISIT bytes, the one with the least page_id is a response and
    the others revisit it.  A null page_id or url is written as an empty value, and repeated
    rows have a record each.  All records are dated by the time of writing.
    """
    pages = pages.select(
        "page_id",
        F.coalesce("url", F.lit("")).alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    once = pages.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.first("payload").alias("payload"))
    once.write.parquet(f"{path}/payloads")
    first = pages.sparkSession.read.parquet(f"{path}/payloads").select(
        "digest", "first_page", F.octet_length("payload").alias("length"), F.hash("digest").alias("again")
    )
    records = pages.select("page_id", "url", "digest", F.hash("digest").alias("again")).join(first, ["digest", "again"])
    revisit = (F.col("length") >= LEAST_REVISIT) & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = [
        F.lit("WARC/1.1"),
        F.lit(f"WARC-Date: {now}"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        _page_line("WARC-Record-ID", "page_id"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, _page_line("WARC-Refers-To", "first_page")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("length")).cast("string")),
        F.lit("\r\n"),
    ]
    records.select("digest", F.concat_ws("\r\n", *lines).cast("binary").alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: page_id, record_type, refers_to, target_uri, payload, record and its checks.

    The header's fields are read from the header as written.  payload is the full payload,
    also for a revisit; payload_bytes and payload_digest are measured anew on the stored
    bytes; record is the WARC record, header and content.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), F.hash("digest").alias("again"),
    )
    headers = spark.read.parquet(f"{path}/headers").select(
        "digest",
        "header",
        F.hash("digest").alias("again"),
        _field("WARC-Record-ID", "<urn:page:(.*)>").alias("page_id"),
        _field("WARC-Type", "(.*)").alias("record_type"),
        F.nullif(_field("WARC-Refers-To", "<urn:page:(.*)>"), F.lit("")).alias("refers_to"),
        _field("WARC-Target-URI", "(.*)").alias("target_uri"),
    )
    content = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(payloads, ["digest", "again"]).select(
        "page_id", "record_type", "refers_to", "target_uri", "payload", "payload_bytes", "payload_digest",
        F.concat("header", content, F.lit(b"\r\n\r\n")).alias("record"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and tell what it holds for each page."""
    path = new_folder(spark, "archive")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    write_archive(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archive(spark, path).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind)
    )
