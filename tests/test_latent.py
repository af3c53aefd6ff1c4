"""Implicit ALS: unseen products only, ten per shopper, and better than popularity."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoprec.plans import latent as L

from conftest import data_dir


def test_als_beats_popularity(spark):
    d = data_dir("sf0.01")
    prefs = L.implicit_preferences(spark, d)
    train, held = L.split_holdout(prefs, 42)
    model, users, items = L.train_als(train)
    recs = L.recommend_unseen(model, train, users, items).cache()
    assert recs.join(train, ["user_id", "item_id"], "left_semi").count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("m"),
                                           F.countDistinct("item_id").alias("d"))
    assert per_user.filter((F.col("n") > 10) | (F.col("n") != F.col("m")) | (F.col("d") != F.col("n"))).count() == 0
    hits = recs.join(held, ["user_id", "item_id"]).count()
    pop = train.groupBy("item_id").count()
    candidates = held.select("user_id").join(pop.orderBy(F.desc("count"), "item_id").limit(400).hint("broadcast"),
                                             how="cross")
    base = (candidates.join(train.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
            .withColumn("r", F.row_number().over(Window.partitionBy("user_id")
                                                 .orderBy(F.desc("count"), "item_id")))
            .filter("r <= 10").join(held, ["user_id", "item_id"]).count())
    assert hits >= 1.2 * base


def test_item_factors(spark):
    d = data_dir("sf0.001")
    f = L.als_item_factors(spark, d, rank=5)
    row = f.first()
    assert len(row.factors) == 5
    assert f.count() == L.implicit_preferences(spark, d).select("item_id").distinct().count()


def test_scoring_many_blocks_takes_little_memory():
    """Two hundred pairs of blocks in one batch: a million results, 24 MB as numbers."""
    rng = np.random.default_rng(1)
    block = lambda n: [{"id": i, "features": rng.random(4).tolist()} for i in range(n)]
    kind = pa.list_(pa.struct([("id", pa.int64()), ("features", pa.list_(pa.float32()))]))
    shoppers, products = (pa.array([block(n)], kind).take(pa.array([0] * 200)) for n in (500, 20))
    seen = pa.nulls(200, pa.list_(pa.struct([("user_id", pa.int64()), ("item_id", pa.int64())])))
    tracemalloc.start()
    best = L._best_of_block(10).func(shoppers, products, seen)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(best) == 200 and len(best[0]) == 5000 and len(best.flatten()) == 1_000_000
    assert peak < 60 << 20
