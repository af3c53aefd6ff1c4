"""Web archive that stores every payload once.

Pages become WARC 1.1 records.  Their payloads go into a table keyed by SHA-256
digest, one row for all pages with equal bytes; the exact header of every
record goes into a second table.  Joining both on the digest gives the original
records back, and each payload is checked against its digest on the way.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT = 100  # smaller payloads are cheaper to repeat than to refer to
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "urn:page:"
_END = "\r\n"
_PAYLOADS, _HEADERS = "payloads", "headers"


def _line(name: str, value: Column) -> Column:
    """A header line, left out where the value is null; line breaks inside the value cannot start another one."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(_END)), F.lit(""))


def _header(key: Column, url: Column, digest: Column, size: Column, first: Column, date: str) -> Column:
    """WARC and HTTP header of a record; ``first`` is null for a response, else the key of the response revisited."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    size.cast("string"), F.lit(_END * 2))
    revisit = first.isNotNull()
    named = lambda k: F.concat(F.lit(f"<{_RECORD}"), F.coalesce(F.url_encode(k.cast("string")), F.lit("")), F.lit(">"))
    return F.concat(
        F.lit(f"WARC/1.1{_END}"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", named(key)), _line("WARC-Date", F.lit(date)), _line("WARC-Target-URI", url),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        _line("WARC-Refers-To", F.when(revisit, named(first))), _line("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(size)).cast("string")),
        F.lit(_END), http)


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                  date: str | None = None) -> None:
    """Store one record per row of ``pages`` under ``path``.

    Of rows with equal payloads of 100 bytes or more, the one with the smallest
    key is a response and the others revisit it; smaller payloads are always
    responses.  A null payload is empty.  Rows that repeat the smallest key of
    their payload, and rows of a null key where no other key exists, are
    responses too.  ``date`` is the time of capture (default: now).
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    own = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), body.alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    # Two different payloads under one digest would differ in size or in an unrelated hash.
    sign = F.struct(F.octet_length("payload"), F.xxhash64("payload"))
    own.groupBy("digest").agg(
        F.any_value("payload").alias("payload"), F.min("key").alias("first"),
        F.min(sign).alias("low"), F.max(sign).alias("high")) \
        .select("digest", F.when(F.col("low") == F.col("high"), F.col("payload"))
                .otherwise(F.raise_error(F.lit("two payloads share a digest")).cast("binary")).alias("payload"), "first") \
        .write.option("compression", "zstd").parquet(f"{path}/{_PAYLOADS}")
    firsts = pages.sparkSession.read.parquet(f"{path}/{_PAYLOADS}").select("digest", "first")
    size = F.octet_length("payload")
    seen = F.when((F.col("size") >= MIN_REVISIT) & ~F.col("key").eqNullSafe(F.col("first")), F.col("first"))
    own.select("key", "url", "digest", size.alias("size")).join(firsts, "digest") \
        .select("key", "digest", _header(F.col("key"), F.col("url"), F.col("digest"), F.col("size"), seen, date).alias("header")) \
        .write.option("compression", "zstd").parquet(f"{path}/{_HEADERS}")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(key, header, payload, payload_bytes, payload_digest, record_type, refers_to) of every record.

    All but key and payload is read from the stored bytes: type and reference
    from the header, size and digest from the payload.  Reading fails if a
    payload no longer has the digest it is stored under.
    """
    digest = F.sha2("payload", 256)
    payloads = spark.read.parquet(f"{path}/{_PAYLOADS}").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(digest == F.col("digest"), digest).otherwise(F.raise_error(
            F.concat(F.lit("damaged payload "), F.col("digest"))).cast("string")).alias("payload_digest"))
    headers = spark.read.parquet(f"{path}/{_HEADERS}")
    field = lambda pattern: F.nullif(F.regexp_extract("header", pattern, 1), F.lit(""))
    return headers.join(payloads, "digest").select(
        "key", "header", "payload", "payload_bytes", "payload_digest",
        field(r"\r\nWARC-Type: (\w+)\r\n").alias("record_type"),
        F.url_decode(field(rf"\r\nWARC-Refers-To: <{_RECORD}([^>]*)>\r\n")).cast(dict(headers.dtypes)["key"]).alias("refers_to"))


def export_warc(records: DataFrame, path: str, records_per_file: int = 100_000) -> None:
    """Write records of :func:`read_archive` as gzipped WARC files for other tools; revisits carry no payload."""
    whole = F.concat(F.col("header").cast("binary"),
                     F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload")))
    # Every record ends with two line breaks, which the text writer puts behind each row.
    records.select(whole.cast("string").alias("value")).write \
        .option("lineSep", _END * 2).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)
