"""Synthetic-data queries and the two data-generation jobs.

Sizes default to the size of the corresponding input table, so the work
grows with the data; every size can be passed explicitly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators import synth as G
from shoprec.operators.render import render_lines
from shoprec.session import scratch_path
from shoprec.sources import files
from shoprec.sources.tables import read_table

START = _dt.date(2026, 3, 2)
END = _dt.date(2026, 3, 29)
SEED = 42
ROWS = 500  # default size of synthetic catalogues, profiles and logs
RATINGS = 300_000


def _categories(spark, data_dir):
    """Distinct catalogue categories, trimmed and lower-cased."""
    return (read_table(spark, data_dir, "products").select(F.lower(F.trim("category")).alias("category"))
            .filter(F.col("category").isNotNull()).distinct())


def assign_weighted(spark: SparkSession, data_dir: str, values: list | None = None,
                    weights: list | None = None, seed: int = SEED) -> DataFrame:
    """Every action-log row plus ``drawn``, a value drawn from a weighted list."""
    values = values or list(G.ACCESS_PATHS)
    log = G.row_keys(read_table(spark, data_dir, "action_log"))
    return G.assign_weighted(log, "drawn", values, weights, F.col("_rk"), seed).select(
        "user_id", "action", "access_path", "ts_text", "rating", "item_id", "drawn")


def assign_diurnal_time(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Each dated ratings row plus a time of day on the shop's traffic curve."""
    rated = G.row_keys(read_table(spark, data_dir, "ratings").filter(F.col("rated_on").isNotNull()))
    return G.assign_diurnal_time(rated, "rated_on", F.col("_rk"), seed).select(
        "user_id", "item_id", "rating", "rated_on", "ts")


def sample_keys(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Each access line with a shopper drawn uniformly with replacement."""
    lines = read_table(spark, data_dir, "access_lines").select("line_id")
    shoppers = read_table(spark, data_dir, "shoppers")
    return G.sample_keys(lines, shoppers, "shopper_id", "sampled_shopper", F.col("line_id"), seed) \
        .select("line_id", "sampled_shopper")


def synth_products(spark: SparkSession, data_dir: str, n: int = ROWS, seed: int = SEED) -> DataFrame:
    """A synthetic catalogue drawing categories from the given one."""
    return G.synth_products(spark, n, _categories(spark, data_dir), seed)


def synth_shoppers(spark: SparkSession, data_dir: str, n: int = ROWS, seed: int = SEED) -> DataFrame:
    """Synthetic shopper profiles of any size."""
    return G.synth_shoppers(spark, n, seed)


def synth_ratings(spark: SparkSession, data_dir: str, n: int = RATINGS, start=START, end=END,
                  seed: int = SEED) -> DataFrame:
    """A synthetic ratings feed over the given shoppers and products."""
    return G.synth_ratings(spark, n,
                           read_table(spark, data_dir, "shoppers"),
                           read_table(spark, data_dir, "products"), start, end, seed)


def synth_action_log(spark: SparkSession, data_dir: str, n: int = ROWS, start=START, end=END,
                     seed: int = SEED) -> DataFrame:
    """A synthetic typed action log over the given shoppers and products."""
    return G.synth_action_log(spark, n,
                              read_table(spark, data_dir, "shoppers"),
                              read_table(spark, data_dir, "products"), start, end, seed)


def synth_access_events(spark: SparkSession, data_dir: str, n: int = ROWS, start=START, end=END,
                        seed: int = SEED) -> DataFrame:
    """Synthetic typed web-access events over the given shoppers and products."""
    return G.synth_access_events(spark, n,
                                 read_table(spark, data_dir, "shoppers"),
                                 read_table(spark, data_dir, "products"), start, end, seed)


def _counts(spark, counted: dict) -> DataFrame:
    from functools import reduce
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
             for name, df in counted.items()]
    return reduce(DataFrame.unionByName, parts)


def generate_first_run_inputs(spark: SparkSession, data_dir: str, out: str | None = None,
                              sizes: dict | None = None, seed: int = SEED, start=START,
                              end=END) -> DataFrame:
    """Write synthetic products, shoppers, action log and ratings files; return their row counts."""
    out = (out or scratch_path(spark, "first-run")).rstrip("/")
    n = {"products": ROWS, "shoppers": ROWS, "action_log": ROWS, "ratings": RATINGS} | dict(sizes or {})
    files.write_csv(G.synth_products(spark, n["products"], _categories(spark, data_dir), seed),
                    f"{out}/products")
    files.write_shoppers(G.synth_shoppers(spark, n["shoppers"], seed), f"{out}/shoppers")
    products = files.read_products(spark, f"{out}/products")
    shoppers = files.read_shoppers(spark, f"{out}/shoppers")
    files.write_action_log_csv(G.synth_action_log(spark, n["action_log"], shoppers, products, start, end,
                                                  seed), f"{out}/action_log")
    files.write_ratings(G.synth_ratings(spark, n["ratings"], shoppers, products, start, end, seed),
                        f"{out}/ratings")
    return _counts(spark, {"products": files.read_products(spark, f"{out}/products"),
                           "shoppers": files.read_shoppers(spark, f"{out}/shoppers"),
                           "action_log": files.read_action_log_csv(spark, f"{out}/action_log"),
                           "ratings": files.read_ratings(spark, f"{out}/ratings")})


def generate_daily_inputs(spark: SparkSession, data_dir: str, out: str | None = None,
                          sizes: dict | None = None, day: _dt.date = END, seed: int = SEED) -> DataFrame:
    """Write a fresh synthetic ratings feed (TSV) and one day's access log (text)."""
    out = (out or scratch_path(spark, "daily")).rstrip("/")
    sizes = dict(sizes or {})
    shoppers = read_table(spark, data_dir, "shoppers")
    products = read_table(spark, data_dir, "products")
    n_ratings = sizes.get("ratings", RATINGS)
    n_lines = sizes.get("access_log", ROWS)
    files.write_ratings(G.synth_ratings(spark, n_ratings, shoppers, products, day, day, seed + 1),
                        f"{out}/ratings")
    events = G.synth_access_events(spark, n_lines, shoppers, products, day, day, seed + 1)
    # Searches are logged as 'search?q=<category>'.
    logged = events.withColumn("action", F.when(F.col("action") == "ItemSearch", "search")
                               .otherwise(F.col("action"))) \
        .withColumn("category", F.coalesce(F.col("category"), F.lit(""))) \
        .withColumn("line_id", F.lit(0))
    files.write_access_log(render_lines(logged, keep=()), f"{out}/access_log")
    return _counts(spark, {"ratings": files.read_ratings(spark, f"{out}/ratings"),
                           "access_log": files.read_access_log(spark, f"{out}/access_log")})
