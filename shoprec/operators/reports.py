"""Operational reports over parsed logs: traffic, quality, lateness, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprec.functions import logline as L
from shoprec.functions import timeparse as TP
from shoprec.session import materialize

# Browser family by user-agent text, first match wins (case-sensitive).
BROWSER_RULES = [
    ("Opera", "startswith", "Opera"),
    ("IE", "contains", "MSIE"),
    ("IE", "contains", "Trident"),
    ("Firefox", "contains", "Firefox/"),
    ("Chrome", "contains", "Chrome/"),
    ("Safari", "contains", "Safari/"),
]
OTHER_BROWSER = "Other"


def browser_family(agent):
    expr = None
    for family, kind, needle in BROWSER_RULES:
        cond = agent.startswith(needle) if kind == "startswith" else agent.contains(needle)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit(OTHER_BROWSER))


def age_years(birth, on):
    """Whole years from ``birth`` to ``on`` (birthday not yet reached counts one less)."""
    before = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth)))
    return F.year(on) - F.year(birth) - F.when(before, 1).otherwise(0)


def age_band(age):
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when(age < 20, "<20").when(age < 30, "20-29").when(age < 40, "30-39")
            .when(age < 50, "40-49").when(age < 60, "50-59").otherwise("60+"))


def line_problems(lines: DataFrame) -> DataFrame:
    """Reason a line cannot feed the recommender, or NULL for a good line.

    'short' (under 9 tokens), else 'bad_rating' (token 5 not an integer), else
    'bad_user' (token 6 not an integer).
    """
    toks = L.tokens(F.col("value"))
    staged = lines.select("*", toks.alias("_t"))
    t = F.col("_t")
    reason = (F.when(F.size(t) < 9, "short")
              .when(L.int_token(L.token(t, 5), "int").isNull(), "bad_rating")
              .when(L.int_token(L.token(t, 6), "bigint").isNull(), "bad_user"))
    return staged.withColumn("reason", reason).drop("_t")


def repeated_values(lines: DataFrame) -> DataFrame:
    """Lines delivered two or more times, grouped by exact value.

    Long lines are not shuffled wholesale: a 128-bit fingerprint (two
    independent 64-bit hashes) is counted first, and only lines whose
    fingerprint repeats are grouped by their exact text, so a hash collision
    can never merge two different values.
    """
    fp = lines.filter(F.col("value") != "").select(
        "line_id", "log_file", "value",
        F.xxhash64("value").alias("_h1"), F.hash("value").alias("_h2"))
    repeated_fp = (fp.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
                   .filter(F.col("_n") >= 2).select("_h1", "_h2"))
    candidates = fp.join(repeated_fp, ["_h1", "_h2"], "left_semi")
    return (candidates.groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"),
                 F.max("line_id").alias("last_line_id"),
                 F.countDistinct("log_file").alias("files"))
            .filter(F.col("copies") >= 2))


def file_day(log_file):
    """Arrival day from a 'webNNN/access-YYYY-MM-DD.log' file name."""
    text = F.regexp_extract(log_file, r"access-(\d{4}-\d{2}-\d{2})\.log", 1)
    return TP.iso_date_midnight(text).cast("date")


def sessions(events: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 3600) -> DataFrame:
    """Cut each shopper's lines into sessions split by more than ``gap`` of silence.

    A shopper may own a large share of all lines, so rows are never grouped
    by shopper alone.  They are ordered within (shopper, time bucket); the
    first line of a bucket compares with the last time of the shopper's
    previous non-empty bucket, and a session that began in an earlier bucket
    is carried forward, both from small per-bucket tables (one row per
    shopper and bucket).  Sessions are then aggregated by (shopper, start),
    partially before the shuffle.  Equal times never split a session.
    """
    gap = gap_minutes * 60 * 1_000_000
    rows = (events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .select("user_id", "ts", "item_id", "action", F.unix_micros("ts").alias("_us"))
            .withColumn("_b", F.floor(F.col("_us") / (bucket_seconds * 1_000_000))))
    # Both narrow row tables feed several branches; write each once.
    rows = materialize(rows, "session-rows")
    by_shopper = Window.partitionBy("user_id").orderBy("_b")
    bounds = (rows.groupBy("user_id", "_b").agg(F.max("_us").alias("_last"))
              .select("user_id", "_b", F.lag("_last").over(by_shopper).alias("_prev_last")))
    in_bucket = Window.partitionBy("user_id", "_b").orderBy("_us")
    flagged = (rows.join(bounds, ["user_id", "_b"])
               .withColumn("_prev", F.coalesce(F.lag("_us").over(in_bucket), F.col("_prev_last")))
               .withColumn("_new", F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") > gap)))
    flagged = flagged.withColumn("_start_here", F.last(F.when(F.col("_new"), F.col("_us")), ignorenulls=True)
                                 .over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    flagged = materialize(flagged, "session-flags")
    carried = (flagged.groupBy("user_id", "_b").agg(F.max(F.when(F.col("_new"), F.col("_us"))).alias("_ls"))
               .select("user_id", "_b", F.last("_ls", ignorenulls=True).over(
                   by_shopper.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried")))
    keyed = (flagged.join(carried, ["user_id", "_b"])
             .withColumn("_start", F.coalesce(F.col("_start_here"), F.col("_carried"))))
    return (keyed.groupBy("user_id", "_start")
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("lines"),
                 F.size(F.collect_set("item_id")).cast("bigint").alias("items"),
                 F.max(F.col("action") == "Buy").alias("bought"))
            .select("user_id", "session_start", "session_end", "lines", "items",
                    F.coalesce(F.col("bought"), F.lit(False)).alias("bought")))


def share_within(df: DataFrame, count_col: str, partition: list[str]) -> DataFrame:
    """Add ``share`` = count / total count of the partition (aggregated rows only)."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return df.withColumn("share", F.col(count_col) / F.sum(count_col).over(w))


def lookup_category(df: DataFrame, products: DataFrame, item_col: str = "item_id") -> DataFrame:
    """Rows of ``df`` whose product exists, with that product's category as stored.

    ``product_id`` is unique in the catalogue, so the join never multiplies
    rows; the catalogue is one row per product and AQE broadcasts it when its
    measured size is small.
    """
    cats = products.select(F.col("product_id").alias(item_col), "category")
    return df.join(cats, item_col, "inner")
