"""Synthetic shop data built on the executors, seeded and any size.

Every draw is keyed on a row key (a generated sequence number, an existing
unique id, or a content-plus-occurrence key for tables without one), so the
same seed and input give the same rows however the data is partitioned.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprec.operators.render import clock_text
from shoprec.functions import random as RND
from shoprec.functions import timeparse as TP
from shoprec.session import spread_tasks

FIRST_ID = 100001

# Hour bands of the shop's daily traffic: [start, end) hours and weights.
DIURNAL_BANDS = [(0, 4), (4, 6), (6, 9), (9, 11), (11, 14), (14, 16), (16, 18), (18, 21), (21, 24)]
DIURNAL_WEIGHTS = [1, 6, 10, 19, 11, 11, 17, 17, 8]

# Logged actions and their weights (normalised by their 0.95 total).
ACTIONS = ["View", "ItemSearch", "Buy", "AddtoCart"]
ACTION_WEIGHTS = [0.55, 0.125, 0.125, 0.15]
ACCESS_PATHS = ["facebook", "direct", "instagram", "google", "naver", "etc"]
RATING_WEIGHTS = [10, 10, 25, 25, 30]          # explicit ratings 1..5
METHODS = ["GET", "POST", "DELETE", "PUT"]
METHOD_WEIGHTS = [0.80, 0.10, 0.05, 0.05]
STATUSES = [200, 404, 500, 301]
STATUS_WEIGHTS = [0.90, 0.04, 0.02, 0.04]
UTC_OFFSETS = ["+0900", "+0000", "-0500"]
UTC_OFFSET_WEIGHTS = [0.7, 0.2, 0.1]
SERVERS = ["alpha", "beta", "gamma", "delta", "omega"]
BROWSERS = ["Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) "
            "Chrome/120.0.0.0 Safari/537.36",
            "Mozilla/5.0 (X11; Linux x86_64; rv:120.0) Gecko/20100101 Firefox/120.0",
            "Mozilla/5.0 (Macintosh; Intel Mac OS X 13_4) AppleWebKit/605.1.15 (KHTML, like Gecko) "
            "Version/16.5 Safari/605.1.15",
            "Mozilla/5.0 (compatible; MSIE 10.0; Windows NT 6.1; Trident/6.0)",
            "Opera/9.80 (X11; Linux i686; U; en) Presto/2.12.388 Version/12.16"]
BROWSER_WEIGHTS = [0.50, 0.30, 0.10, 0.05, 0.05]
PATH_WORDS = ["img", "css", "js", "docs", "static", "media"]
FILE_WORDS = ["index", "main", "logo", "cart", "item", "list"]
FILE_TYPES = ["html", "png", "js", "css", "txt", "jpg"]
NAME_ADJECTIVES = ["Sturdy", "Bold", "Warm", "Bright", "Quiet", "Swift", "Gentle", "Classic",
                   "Smart", "Cozy", "Sleek", "Rustic"]
NAME_NOUNS = ["Speaker", "Pillow", "Blanket", "Lamp", "Kettle", "Backpack", "Chair", "Mug",
              "Watch", "Jacket", "Puzzle", "Planter"]
GIVEN_NAMES = ["Ada", "Belka", "Caro", "Dario", "Elin", "Femi", "Gus", "Hana", "Ivo", "Juno"]
FAMILY_NAMES = ["Gortas", "Ultas", "Quipa", "Marsh", "Lindqvist", "Okoro", "Patel", "Rossi"]
STREETS = ["Lantern Drive", "Kettle Path", "Harbor Road", "Maple Lane", "Orchard Way"]
CITIES = ["Saltmere", "Linden Hollow", "Northfield", "Riverton", "Ashby"]
REGIONS = ["QD", "QB", "NV", "TX", "ON"]


def _pick(values: list, u) -> F.Column:
    """Uniform choice from a short list of literals."""
    idx = F.least(F.floor(u * len(values)).cast("int"), F.lit(len(values) - 1))
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def row_keys(df: DataFrame, key_col: str = "_rk") -> DataFrame:
    """Give every row a stable key when the table has no unique id.

    Identical rows are counted (partial aggregation, so a huge group of
    copies never reaches one task raw) and re-expanded with an occurrence
    number; the key hashes the content and that number.  The multiset of
    (row, key) pairs is the same whatever the partitioning or row order.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    expanded = expand_multiplicity_indexed(counted, "_copies", "_occ")
    return expanded.withColumn(key_col, F.xxhash64(*[F.col(c) for c in cols], F.col("_occ"))) \
        .drop("_occ")


def expand_multiplicity_indexed(df: DataFrame, count_col: str, index_col: str,
                                chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count`` times with an occurrence number 1..count.

    Rows with a large count are cut into chunks that are spread over the
    cluster before expansion, so no single task emits a huge run of copies.
    """
    cnt = F.col(count_col)
    cols = [c for c in df.columns if c != count_col]
    small = df.filter(cnt <= chunk).select(
        *cols, F.explode(F.sequence(F.lit(1), cnt.cast("long"))).alias(index_col))
    big = (df.filter(cnt > chunk)
           .select(*cols, cnt.alias("_n"),
                   F.explode(F.sequence(F.lit(0), ((cnt - 1) / chunk).cast("long"))).alias("_c"))
           .repartition(spread_tasks(df.sparkSession), F.xxhash64(*cols, "_c"))
           .select(*cols, F.explode(F.sequence(
               F.col("_c") * chunk + 1, F.least(F.col("_n"), (F.col("_c") + 1) * chunk))).alias(index_col)))
    return small.unionByName(big)


def assign_weighted(df: DataFrame, name: str, values: list, weights: list | None, row_key: F.Column,
                    seed: int) -> DataFrame:
    """Add column ``name``: a value drawn from ``values`` with ``weights`` (default equal).

    The draw is a hash of (seed, name, row key), so it is the same for a row
    whatever the partitioning or order, and independent of the row's values.
    """
    return df.withColumn(name, RND.weighted_choice(RND.uniform(seed, name, row_key), values, weights))


def dense_index(dim: DataFrame, key: str, buckets: int = 256) -> DataFrame:
    """Number the distinct keys of ``dim`` 0..n-1 without a global sort.

    Keys are hashed into buckets, numbered within each bucket, and shifted by
    the running total of earlier buckets (a window over ``buckets`` rows).
    """
    keys = dim.select(F.col(key).alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    bucketed = keys.withColumn("_b", F.pmod(F.xxhash64("_key"), F.lit(buckets)).cast("int"))
    numbered = bucketed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_b").orderBy("_key")) - 1)
    sizes = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_size").over(Window.orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (numbered.join(offsets.select("_b", "_off"), "_b")
            .select("_key", (F.col("_off") + F.col("_rn")).alias("_idx")))


def sample_keys(df: DataFrame, dim: DataFrame, dim_key: str, out_col: str, row_key: F.Column,
                seed: int, field: str | None = None) -> DataFrame:
    """Attach to each row a key of ``dim`` drawn uniformly with replacement.

    The draw is ``floor(u * n)`` into a dense index of the dimension, joined
    on that index (an equi-join; draws are uniform, so no index value is hot).
    """
    index = dense_index(dim, dim_key)
    n = index.count()
    if n == 0:
        raise ValueError("cannot sample keys from an empty dimension")
    u = RND.uniform(seed, field or out_col, row_key)
    drawn = df.withColumn("_draw", F.least(F.floor(u * n).cast("long"), F.lit(n - 1)))
    return (drawn.join(index.select(F.col("_idx").alias("_draw"), F.col("_key").alias(out_col)),
                       "_draw", "inner").drop("_draw"))


def diurnal_seconds(seed: int, field: str, row_key: F.Column) -> F.Column:
    """Seconds after midnight: a weighted hour band, then a uniform second in it."""
    band = RND.weighted_choice(RND.uniform(seed, field + ":band", row_key),
                               list(range(len(DIURNAL_BANDS))), DIURNAL_WEIGHTS)
    starts = F.array(*[F.lit(a * 3600) for a, _ in DIURNAL_BANDS])
    widths = F.array(*[F.lit((b - a) * 3600) for a, b in DIURNAL_BANDS])
    u = RND.uniform(seed, field + ":second", row_key)
    width = F.element_at(widths, band + 1)
    return F.element_at(starts, band + 1) + F.least(F.floor(u * width), width - 1).cast("int")


def assign_diurnal_time(df: DataFrame, date_col: str, row_key: F.Column, seed: int,
                        out_col: str = "ts") -> DataFrame:
    """Give each dated row a clock time following the daily traffic curve."""
    midnight = F.to_timestamp_ntz(F.col(date_col))
    secs = diurnal_seconds(seed, out_col, row_key)
    return df.withColumn(out_col, F.timestamp_add("SECOND", secs, midnight))


def random_date(seed: int, field: str, row_key: F.Column, start: _dt.date, end: _dt.date) -> F.Column:
    days = (end - start).days
    return F.date_add(F.lit(start), RND.uniform_int(seed, field, 0, days, row_key))


def synth_products(spark: SparkSession, n: int, categories: DataFrame, seed: int = 42) -> DataFrame:
    """n products with ids 100001.., two-word names, prices in tens, uniform categories.

    ``categories`` is a one-column DataFrame of category values to draw from.
    """
    base = spark.range(n).select((F.col("id") + FIRST_ID).alias("product_id"))
    pid = F.col("product_id")
    name = F.concat_ws(" ", _pick(NAME_ADJECTIVES, RND.uniform(seed, "adjective", pid)),
                       _pick(NAME_NOUNS, RND.uniform(seed, "noun", pid)))
    price = (F.bround(RND.uniform(seed, "price", pid) * 99_939 + 60) * 10).cast("double")
    with_cat = sample_keys(base, categories.toDF("category"), "category", "category", pid, seed)
    return with_cat.select("product_id", name.alias("name"), price.alias("price"), "category")


def synth_shoppers(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """n shopper profiles with ids 100001.., two-line addresses and birthdates 1950-2007."""
    base = spark.range(n).select((F.col("id") + FIRST_ID).alias("shopper_id"))
    sid = F.col("shopper_id")
    given = _pick(GIVEN_NAMES, RND.uniform(seed, "given", sid))
    family = _pick(FAMILY_NAMES, RND.uniform(seed, "family", sid))
    username = F.lower(F.concat(given, family, (sid % 10000).cast("string")))
    address = F.concat(RND.uniform_int(seed, "house", 1, 9999, sid).cast("string"), F.lit(" "),
                       _pick(STREETS, RND.uniform(seed, "street", sid)), F.lit("\n"),
                       _pick(CITIES, RND.uniform(seed, "city", sid)), F.lit(", "),
                       _pick(REGIONS, RND.uniform(seed, "region", sid)), F.lit(" "),
                       F.lpad(RND.uniform_int(seed, "zip", 0, 99999, sid).cast("string"), 5, "0"))
    birth = random_date(seed, "birth", sid, _dt.date(1950, 1, 1), _dt.date(2007, 12, 31))
    return base.select(
        "shopper_id", username.alias("username"), F.concat_ws(" ", given, family).alias("name"),
        _pick(["M", "F"], RND.uniform(seed, "sex", sid)).alias("sex"), address.alias("address"),
        F.concat(username, F.lit("@mail.example.com")).alias("mail"), birth.alias("birthdate"))


def synth_ratings(spark: SparkSession, n: int, shoppers: DataFrame, products: DataFrame,
                  start: _dt.date, end: _dt.date, seed: int = 42) -> DataFrame:
    """n ratings: uniform shopper and product, ratings 1-5 weighted 10/10/25/25/30."""
    base = spark.range(n).withColumnRenamed("id", "_rk")
    rk = F.col("_rk")
    with_user = sample_keys(base, shoppers, "shopper_id", "user_id", rk, seed)
    with_item = sample_keys(with_user, products, "product_id", "item_id", rk, seed)
    rating = RND.weighted_choice(RND.uniform(seed, "rating", rk), [1, 2, 3, 4, 5], RATING_WEIGHTS)
    return with_item.select("user_id", "item_id", rating.cast("int").alias("rating"),
                            random_date(seed, "rated_on", rk, start, end).alias("rated_on"))


def synth_action_log(spark: SparkSession, n: int, shoppers: DataFrame, products: DataFrame,
                     start: _dt.date, end: _dt.date, seed: int = 42) -> DataFrame:
    """n typed action rows over existing shoppers and products, times on the daily curve."""
    base = spark.range(n).withColumnRenamed("id", "_rk")
    rk = F.col("_rk")
    keyed = sample_keys(sample_keys(base, shoppers, "shopper_id", "user_id", rk, seed),
                        products, "product_id", "item_id", rk, seed)
    dated = keyed.withColumn("_day", random_date(seed, "day", rk, start, end))
    timed = assign_diurnal_time(dated, "_day", rk, seed)
    return timed.select(
        "user_id",
        RND.weighted_choice(RND.uniform(seed, "action", rk), ACTIONS, ACTION_WEIGHTS).alias("action"),
        _pick(ACCESS_PATHS, RND.uniform(seed, "access_path", rk)).alias("access_path"),
        "ts", RND.uniform_int(seed, "rating", 1, 4, rk).alias("rating"), "item_id")


def synth_access_events(spark: SparkSession, n: int, shoppers: DataFrame, products: DataFrame,
                        start: _dt.date, end: _dt.date, seed: int = 42) -> DataFrame:
    """n typed web-access events with every log field, keyed to existing shoppers and products."""
    base = spark.range(n).withColumnRenamed("id", "_rk")
    rk = F.col("_rk")
    keyed = sample_keys(sample_keys(base, shoppers, "shopper_id", "user_id", rk, seed),
                        products, "product_id", "item_id", rk, seed)
    cats = products.select(F.col("product_id").alias("item_id"), "category")
    with_cat = keyed.join(cats, "item_id", "left")
    dated = with_cat.withColumn("_day", random_date(seed, "day", rk, start, end))
    timed = assign_diurnal_time(dated, "_day", rk, seed, out_col="local_ts")
    offset = RND.weighted_choice(RND.uniform(seed, "offset", rk), UTC_OFFSETS, UTC_OFFSET_WEIGHTS)
    host = F.concat_ws(".", F.lit("10"), *[RND.uniform_int(seed, f"octet{i}", 0, 255, rk).cast("string")
                                          for i in (2, 3, 4)])
    depth = RND.uniform_int(seed, "depth", 0, 2, rk)
    dirs = F.concat(F.when(depth >= 1, F.concat(F.lit("/"), _pick(PATH_WORDS, RND.uniform(seed, "d1", rk))))
                    .otherwise(F.lit("")),
                    F.when(depth >= 2, F.concat(F.lit("/"), _pick(PATH_WORDS, RND.uniform(seed, "d2", rk))))
                    .otherwise(F.lit("")))
    path = F.concat(dirs, F.lit("/"), _pick(FILE_WORDS, RND.uniform(seed, "file", rk)), F.lit("."),
                    _pick(FILE_TYPES, RND.uniform(seed, "ftype", rk)))
    bytes_ = F.floor(5000 + 50 * RND.standard_normal(seed, "bytes", rk)).cast("bigint")
    events = timed.select(
        host.alias("host"), "local_ts", offset.alias("utc_offset"),
        RND.uniform_int(seed, "rating", 1, 5, rk).alias("rating"), "user_id",
        RND.weighted_choice(RND.uniform(seed, "method", rk), METHODS, METHOD_WEIGHTS).alias("method"),
        RND.weighted_choice(RND.uniform(seed, "action", rk), ACTIONS, ACTION_WEIGHTS).alias("action"),
        "item_id", RND.uniform_int(seed, "quantity", 1, 10, rk).alias("quantity"), "category",
        RND.weighted_choice(RND.uniform(seed, "status", rk), STATUSES, STATUS_WEIGHTS)
        .cast("int").alias("status"),
        bytes_.alias("bytes"),
        F.concat(F.lit("https://shop.example.com/Item?id="), F.col("item_id").cast("string")).alias("referrer"),
        _pick(SERVERS, RND.uniform(seed, "server", rk)).alias("server"), path.alias("path"),
        RND.weighted_choice(RND.uniform(seed, "agent", rk), BROWSERS, BROWSER_WEIGHTS).alias("user_agent"))
    local_text = clock_text(F.col("local_ts"))
    ts = TP.access_time(F.concat(F.lit("["), local_text), F.concat(F.col("utc_offset"), F.lit("]")))
    return events.select("host", ts.alias("ts"), "local_ts", "utc_offset", "rating", "user_id", "method",
                         "action", "item_id", "quantity", "category", "status", "bytes", "referrer",
                         "server", "path", "user_agent")
