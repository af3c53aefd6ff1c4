"""Synthetic data: reproducible under any partitioning, right shares, valid keys."""

import datetime as dt

from pyspark.sql import functions as F

from shoprec.functions import random as RND
from shoprec.operators import synth as G
from shoprec.operators.parsing import parse_access_lines
from shoprec.operators.render import render_lines
from shoprec.plans import synth as P
from shoprec.sources.tables import read_table

from conftest import data_dir

START, END = dt.date(2026, 3, 2), dt.date(2026, 3, 29)


def shares(df, col):
    total = df.count()
    return {r[col]: r["count"] / total for r in df.groupBy(col).count().collect()}


def test_weighted_choice_shares(spark):
    df = spark.range(200_000).select(RND.weighted_choice(
        RND.uniform(7, "x", F.col("id")), ["a", "b", "c"], [1, 2, 5]).alias("v"))
    got = shares(df, "v")
    for value, want in {"a": 1 / 8, "b": 2 / 8, "c": 5 / 8}.items():
        assert abs(got[value] - want) < 0.01


def test_dense_index_is_a_permutation(spark):
    keys = spark.range(5000).select((F.col("id") * 7 + 3).alias("k"))
    idx = G.dense_index(keys, "k", buckets=16)
    row = idx.agg(F.min("_idx"), F.max("_idx"), F.countDistinct("_idx"), F.count("*")).first()
    assert tuple(row) == (0, 4999, 5000, 5000)


def test_sample_keys_reproducible_and_uniform(spark):
    d = data_dir("sf0.001")
    a = P.sample_keys(spark, d)
    lines = read_table(spark, d, "access_lines").repartition(7).select("line_id")
    b = G.sample_keys(lines, read_table(spark, d, "shoppers"), "shopper_id", "sampled_shopper",
                      F.col("line_id"), 42).select("line_id", "sampled_shopper")
    assert a.exceptAll(b).count() == 0 and a.count() == read_table(spark, d, "access_lines").count()
    shoppers = read_table(spark, d, "shoppers").select(F.col("shopper_id").alias("sampled_shopper"))
    assert a.join(shoppers, "sampled_shopper", "left_anti").count() == 0
    big = spark.range(120_000).withColumnRenamed("id", "rk")
    drawn = G.sample_keys(big, read_table(spark, d, "shoppers"), "shopper_id", "s", F.col("rk"), 3)
    per = [r["count"] for r in drawn.groupBy("s").count().collect()]
    n = read_table(spark, d, "shoppers").count()
    assert len(per) == n and all(abs(c - 120_000 / n) <= 0.2 * 120_000 / n for c in per)


def test_row_keys_stable_under_repartition(spark):
    d = data_dir("odd")
    log = read_table(spark, d, "action_log")
    a = P.assign_weighted(spark, d)
    b_log = G.row_keys(log.repartition(5).orderBy(F.rand(1)))
    b = b_log.select("user_id", "action", "access_path", "ts_text", "rating", "item_id",
                     RND.weighted_choice(RND.uniform(42, "drawn", F.col("_rk")), G.ACCESS_PATHS).alias("drawn"))
    assert a.count() == log.count()
    assert a.exceptAll(b).count() == 0


def test_row_keys_expand_large_copy_groups(spark):
    df = spark.range(0, 250_001).select(F.lit(1).alias("x"))
    keyed = G.row_keys(df)
    assert keyed.count() == 250_001 and keyed.select("_rk").distinct().count() == 250_001


def test_diurnal_bands(spark):
    df = spark.range(200_000).select(F.lit(dt.date(2026, 3, 5)).alias("d"), F.col("id"))
    timed = G.assign_diurnal_time(df, "d", F.col("id"), 11)
    hours = shares(timed.select(F.hour("ts").alias("h")), "h")
    for (a, b), w in zip(G.DIURNAL_BANDS, G.DIURNAL_WEIGHTS):
        band = sum(hours.get(h, 0) for h in range(a, b))
        assert abs(band - w / 100) < 0.01
        for h in range(a, b):
            assert abs(hours.get(h, 0) - w / 100 / (b - a)) < 0.01
    assert timed.filter(F.to_date("ts") != F.col("d")).count() == 0


def test_synth_ratings_distribution(spark):
    d = data_dir("sf0.001")
    df = P.synth_ratings(spark, d, n=100_000)
    assert df.count() == 100_000
    got = shares(df, "rating")
    for r, w in zip([1, 2, 3, 4, 5], G.RATING_WEIGHTS):
        assert abs(got[r] - w / 100) < 0.01
    assert df.filter(F.col("rated_on").isNull() | F.col("user_id").isNull()).count() == 0
    products = read_table(spark, d, "products").select(F.col("product_id").alias("item_id"))
    assert df.join(products, "item_id", "left_anti").count() == 0


def test_synth_is_partition_independent(spark):
    d = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    a = P.synth_action_log(spark, d, n=2000).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = P.synth_action_log(spark, d, n=2000).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_synth_products(spark):
    d = data_dir("sf0.01")
    df = P.synth_products(spark, d, n=1000)
    row = df.agg(F.min("product_id"), F.max("product_id"), F.countDistinct("product_id")).first()
    assert tuple(row) == (100001, 101000, 1000)
    assert df.filter((F.col("price") % 10 != 0) | F.col("price").isNull() | (F.col("name") == "")).count() == 0
    cats = {r[0] for r in P._categories(spark, d).collect()}
    assert {r.category for r in df.select("category").distinct().collect()} <= cats


def test_access_events_render_and_parse(spark):
    d = data_dir("sf0.001")
    ev = P.synth_access_events(spark, d, n=3000)
    assert ev.count() == 3000
    assert ev.filter(~F.col("referrer").endswith(F.concat(F.lit("Item?id="), F.col("item_id").cast("string")))).count() == 0
    mean = ev.agg(F.avg("bytes")).first()[0]
    assert abs(mean - 5000) < 25
    logged = ev.withColumn("action", F.when(F.col("action") == "ItemSearch", "search").otherwise(F.col("action"))) \
        .withColumn("line_id", F.monotonically_increasing_id())
    lines = render_lines(logged)
    parsed = parse_access_lines(lines)
    assert parsed.filter(F.col("user_id").isNull() | F.col("rating").isNull()).count() == 0


def test_generation_jobs(spark, tmp_path):
    d = data_dir("sf0.001")
    first = {r.dataset: r.row_count for r in P.generate_first_run_inputs(
        spark, d, str(tmp_path / "first"), sizes={"products": 50, "shoppers": 40, "action_log": 300,
                                                   "ratings": 1000}).collect()}
    assert first == {"products": 50, "shoppers": 40, "action_log": 300, "ratings": 1000}
    daily = {r.dataset: r.row_count for r in P.generate_daily_inputs(
        spark, d, str(tmp_path / "daily"), sizes={"ratings": 500, "access_log": 700}).collect()}
    assert daily == {"ratings": 500, "access_log": 700}


def test_synth_shoppers(spark):
    d = data_dir("sf0.001")
    df = P.synth_shoppers(spark, d, n=3000)
    row = df.agg(F.min("shopper_id"), F.max("shopper_id"), F.countDistinct("shopper_id"),
                 F.min("birthdate"), F.max("birthdate")).first()
    assert tuple(row)[:3] == (100001, 103000, 3000)
    assert row[3] >= dt.date(1950, 1, 1) and row[4] <= dt.date(2007, 12, 31)
    assert df.filter(~F.col("address").contains("\n") | ~F.col("address").contains(",")).count() == 0
    got = shares(df, "sex")
    assert set(got) == {"M", "F"} and abs(got["M"] - 0.5) < 0.05
