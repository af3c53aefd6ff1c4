"""Quarantines, sketches and graph groupings over logs, ratings and similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.functions import timeparse as TP
from shoprec.operators import neighbors as N
from shoprec.operators import quality as QO
from shoprec.operators import similarity as S
from shoprec.operators.graph import connected_components
from shoprec.operators.parsing import parse_access_events, parse_access_lines
from shoprec.operators.preferences import weighted_ratings
from shoprec.session import materialize, scratch_path
from shoprec.sources.store import FolderStore
from shoprec.sources.tables import read_table

# Relative standard deviation asked of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def quarantine_access_lines(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Write parsed good lines and a quarantine of unreadable lines; return the quarantine."""
    store = store or FolderStore(spark, scratch_path(spark, "store"))
    # Tokenise once; both output tables are written from the materialised rows.
    classified = materialize(QO.classify_and_parse_lines(read_table(spark, data_dir, "access_lines")),
                             "classified-lines")
    store.replace("logs", classified.filter(F.col("reason").isNull())
                  .select("line_id", "user_id", "action", "rating", "item_id"))
    store.replace("quarantine_lines", classified.filter(F.col("reason").isNotNull())
                  .select("line_id", "log_file", "reason"))
    return store.read("quarantine_lines")


def quarantine_ratings(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Write clean ratings and a quarantine of unusable ratings rows; return the quarantine."""
    store = store or FolderStore(spark, scratch_path(spark, "store"))
    classified = QO.classify_ratings(read_table(spark, data_dir, "ratings"),
                                     read_table(spark, data_dir, "shoppers"),
                                     read_table(spark, data_dir, "products"))
    store.replace("ratings_clean", classified.filter(F.col("reason").isNull()).drop("reason"))
    store.replace("quarantine_ratings", classified.filter(F.col("reason").isNotNull()))
    return store.read("quarantine_ratings")


def approx_distinct_shoppers_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lines and HyperLogLog++ distinct shoppers per product."""
    logs = parse_access_lines(read_table(spark, data_dir, "access_lines")).filter(
        F.col("item_id").isNotNull() & F.col("user_id").isNotNull())
    return logs.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("shoppers_est"))


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lines and estimated distinct hosts and shoppers per UTC day."""
    ev = parse_access_events(read_table(spark, data_dir, "access_lines")).filter(F.col("ts").isNotNull())
    return ev.groupBy(TP.utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("host", DISTINCT_RSD).alias("hosts_est"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("shoppers_est"))


def approx_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response bytes per server."""
    ev = parse_access_events(read_table(spark, data_dir, "access_lines")).filter(
        F.col("server").isNotNull() & F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return ev.groupBy("server").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "server", "lines", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_items(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of item-bearing access lines.

    Counts are exact (a partial-then-final aggregate, so the hot product
    is combined map-side) and written once; their sum is the grand total that
    each share is taken of.
    """
    logs = parse_access_lines(read_table(spark, data_dir, "access_lines")).filter(F.col("item_id").isNotNull())
    counts = materialize(logs.groupBy("item_id").agg(F.count(F.lit(1)).alias("lines_est")), "item-lines")
    total = counts.agg(F.sum("lines_est")).first()[0] or 1  # no lines: no rows either
    with_share = counts.withColumn("share_est", F.col("lines_est") / F.lit(total))
    return with_share.filter(F.col("share_est") >= min_share).select("item_id", "lines_est", "share_est")


def similar_item_groups(spark: SparkSession, data_dir: str, min_score: float = N.DEFAULT_MIN_SCORE,
                        min_pairs: int = N.DEFAULT_MIN_PAIRS) -> DataFrame:
    """Clusters of products linked, transitively, by kept similarity pairs."""
    logs = parse_access_lines(read_table(spark, data_dir, "access_lines"))
    sim = S.item_similarity(read_table(spark, data_dir, "ratings"), weighted_ratings(logs), min_score=min_score)
    edges = N.filter_similar(sim, min_score, min_pairs).select(F.col("item1").alias("src"),
                                                               F.col("item2").alias("dst"))
    comps = connected_components(edges)
    sizes = comps.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "group_id").select(F.col("node").alias("item_id"), "group_id", "group_size")


# ---------------------------------------------------------------- equivalent SQL

QUARANTINE_ACCESS_LINES_SQL = r"""
SELECT line_id, log_file, reason FROM (
  SELECT line_id, log_file,
         CASE WHEN len(t) < 9 THEN 'short'
              WHEN NOT regexp_full_match(t[6], '-?[0-9]+') OR TRY_CAST(t[6] AS INTEGER) IS NULL THEN 'bad_rating'
              WHEN NOT regexp_full_match(t[7], '-?[0-9]+') OR TRY_CAST(t[7] AS BIGINT) IS NULL THEN 'bad_user'
         END AS reason
  FROM (SELECT line_id, log_file, string_split(regexp_replace(value, '\r$', ''), ' ') AS t FROM access_lines))
WHERE reason IS NOT NULL
"""

QUARANTINE_RATINGS_SQL = """
SELECT * FROM (
  SELECT r.user_id, r.item_id, r.rating, r.rated_on,
         CASE WHEN r.user_id IS NULL OR r.item_id IS NULL OR r.rating IS NULL OR r.rated_on IS NULL THEN 'null_field'
              WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
              WHEN r.user_id NOT IN (SELECT shopper_id FROM shoppers) THEN 'unknown_user'
              WHEN r.item_id NOT IN (SELECT product_id FROM products) THEN 'unknown_item' END AS reason
  FROM ratings r)
WHERE reason IS NOT NULL
"""

