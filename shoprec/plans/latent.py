"""Latent-factor recommendations learned from weighted preferences (implicit ALS).

Weighted preferences above zero are treated as implicit confidence.  Ids are
mapped to dense integers with a bucketed index (ALS needs 32-bit ids), the
factor model is trained with Spark MLlib's distributed ALS, and each
shopper's top ten products exclude everything the shopper was trained on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprec.functions import random as RND
from shoprec.operators.parsing import parse_access_lines
from shoprec.operators.preferences import weighted_ratings
from shoprec.operators.synth import dense_index
from shoprec.session import checkpoint_root, materialize, spread_tasks
from shoprec.sources.tables import read_table

TOP_N = 10
MIN_PRODUCTS_FOR_HOLDOUT = 5


def implicit_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    w = weighted_ratings(parse_access_lines(read_table(spark, data_dir, "access_lines")))
    return w.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
                    & (F.col("weighted_rating") > 0))


def split_holdout(prefs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """(train, held_out): one seeded product per shopper with at least 5 products."""
    key = RND.uniform(seed, "holdout", F.col("user_id"), F.col("item_id"))
    picked = (prefs.groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("_n"), F.min_by("item_id", key).alias("item_id"))
              .filter(F.col("_n") >= MIN_PRODUCTS_FOR_HOLDOUT).select("user_id", "item_id"))
    train = prefs.join(picked, ["user_id", "item_id"], "left_anti")
    return train, picked


def _indexed(prefs: DataFrame):
    users = dense_index(prefs, "user_id").select(F.col("_key").alias("user_id"),
                                                 F.col("_idx").cast("int").alias("u"))
    items = dense_index(prefs, "item_id").select(F.col("_key").alias("item_id"),
                                                 F.col("_idx").cast("int").alias("i"))
    return users, items


def train_als(train: DataFrame, rank: int = 20, reg: float = 1.0, alpha: float = 2.0,
              iterations: int = 10, seed: int = 42):
    """Fit implicit ALS on (user_id, item_id, weighted_rating); returns (model, users, items).

    The rows are read several times, so pass a written table.
    """
    from pyspark.ml.recommendation import ALS
    checkpoint_root(train.sparkSession)
    users, items = _indexed(train)
    users, items = materialize(users, "als-users"), materialize(items, "als-items")
    data = train.join(users, "user_id").join(items, "item_id").select("u", "i", "weighted_rating")
    als = ALS(rank=rank, regParam=reg, alpha=alpha, maxIter=iterations, implicitPrefs=True, seed=seed,
              userCol="u", itemCol="i", ratingCol="weighted_rating", coldStartStrategy="drop",
              checkpointInterval=5, nonnegative=False)
    return als.fit(data), users, items


# Shoppers and products are scored in blocks of these sizes; a task holds one block of each at a time.
SHOPPER_BLOCK = 512
PRODUCT_BLOCK = 4096


def _best_of_block(n: int):
    """Arrow UDF: the ``n`` best unseen products of one block for each shopper of another, ties by product id."""
    pair = pa.struct([("user_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64())])

    def best(shoppers: pa.Array, products: pa.Array, seen: pa.Array) -> pa.Array:
        # Results stay in Arrow: a batch holds many pairs of blocks, and Python objects would take ten times the memory.
        out, ends = [pa.array([], pair)], [0]
        for row in range(len(shoppers)):
            (users, left), (items, right) = _factors(shoppers[row].values), _factors(products[row].values)
            scores = left @ right.T
            if seen[row].is_valid:
                pairs = seen[row].values
                scores[np.searchsorted(users, pairs.field("user_id").to_numpy()),
                       np.searchsorted(items, pairs.field("item_id").to_numpy())] = -np.inf
            floor = np.partition(scores, -n, axis=1)[:, -n, None] if n < len(items) else -np.inf
            who, what = np.nonzero((scores >= floor) & np.isfinite(scores))
            order = np.lexsort((what, -scores[who, what], who))
            who, what = who[order], what[order]
            top = np.arange(len(who)) - np.searchsorted(who, who) < n
            who, what = who[top], what[top]
            out.append(pa.StructArray.from_arrays([pa.array(v) for v in (users[who], items[what], scores[who, what])], fields=list(pair)))
            ends.append(ends[-1] + len(who))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(out))

    return F.arrow_udf(best, "array<struct<user_id long, item_id long, score double>>")


def _factors(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ids and the factor matrix of an array of (id, features)."""
    ids = block.field("id").to_numpy()
    return ids, block.field("features").flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)


def recommend_unseen(model, train: DataFrame, users: DataFrame, items: DataFrame,
                     n: int = TOP_N) -> DataFrame:
    """Top n products per trained shopper among products not in its training rows, ties by product id.

    Every block of shoppers meets every block of products, each keeps its n
    best, and the best of all blocks remain.  No task holds the catalogue.
    """
    spark = train.sparkSession
    users = users.select("user_id", "u", F.floor(F.col("u") / SHOPPER_BLOCK).cast("int").alias("shoppers_at"))
    items = items.select("item_id", "i", F.floor(F.col("i") / PRODUCT_BLOCK).cast("int").alias("products_at"))

    def blocks(factors: DataFrame, ids: DataFrame, key: str, index: str, name: str) -> DataFrame:
        return (factors.join(ids, F.col("id") == F.col(index)).groupBy(f"{name}_at")
                .agg(F.array_sort(F.collect_list(F.struct(F.col(key).alias("id"), "features"))).alias(name)))

    last = items.agg(F.max("products_at")).first()[0]
    seen = (train.join(users, "user_id").join(items, "item_id").groupBy("shoppers_at", "products_at")
            .agg(F.collect_list(F.struct("user_id", "item_id")).alias("seen")))
    pairs = (blocks(model.userFactors, users, "user_id", "u", "shoppers")
             .withColumn("products_at", F.explode(F.sequence(F.lit(0), F.lit(last))))
             .join(seen, ["shoppers_at", "products_at"], "left")
             .repartition(spread_tasks(spark), "shoppers_at", "products_at")
             .join(blocks(model.itemFactors, items, "item_id", "i", "products"), "products_at"))
    best = pairs.select(F.explode(_best_of_block(n)("shoppers", "products", "seen")).alias("b")).select("b.*")
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "item_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
            .select("user_id", "rank", "item_id", "score"))


def als_recommendations(spark: SparkSession, data_dir: str, seed: int = 42, rank: int = 20,
                        reg: float = 1.0, alpha: float = 2.0, iterations: int = 10) -> DataFrame:
    """Each trained shopper's top ten unseen products (one product per shopper held out)."""
    train, _ = split_holdout(implicit_preferences(spark, data_dir), seed)
    train = materialize(train.select("user_id", "item_id", "weighted_rating"), "als-train")
    if train.isEmpty():  # nothing to learn from
        return spark.createDataFrame([], "user_id long, rank int, item_id long, score double")
    model, users, items = train_als(train, rank, reg, alpha, iterations, seed)
    return recommend_unseen(model, train, users, items)


def als_item_factors(spark: SparkSession, data_dir: str, seed: int = 42, rank: int = 20,
                     reg: float = 1.0, alpha: float = 2.0, iterations: int = 10) -> DataFrame:
    """Latent factor vector per product, learned from all implicit preferences."""
    prefs = materialize(implicit_preferences(spark, data_dir), "als-train")
    if prefs.isEmpty():
        return spark.createDataFrame([], "item_id long, factors array<float>")
    model, _, items = train_als(prefs, rank, reg, alpha, iterations, seed)
    return model.itemFactors.join(items, model.itemFactors["id"] == items["i"]).select(
        "item_id", F.col("features").alias("factors"))
