"""A shopper holding a third of all ratings is paired by many tasks, with exact results."""

from pyspark.sql import functions as F

from shoprec.operators.pairs import bucket_rows, shopper_pairs
from shoprec.operators.similarity import co_rated_counts


def skewed_ratings(spark):
    heavy = spark.range(1, 3001).select(F.lit(1).cast("bigint").alias("user_id"), F.col("id").alias("item_id"))
    light = spark.range(0, 500).select((F.col("id") % 100 + 2).alias("user_id"),
                                       (F.col("id") * 7 % 60 + 1).alias("item_id"))
    return heavy.unionByName(light).select("user_id", "item_id", F.lit(4).alias("rating"),
                                           F.lit(None).cast("date").alias("rated_on"))


def test_heavy_shopper_gets_many_buckets(spark):
    rows = skewed_ratings(spark).groupBy("user_id", "item_id").count()
    staged = {r._u: r._nb for r in bucket_rows(rows, ["count"], rows_per_bucket=500)
              .select("_u", "_nb").distinct().collect()}
    assert staged[1] == 6
    assert all(nb == 1 for u, nb in staged.items() if u != 1)


def test_heavy_shopper_pairs_are_exact(spark):
    ratings = skewed_ratings(spark)
    rows = ratings.groupBy("user_id", "item_id").agg(F.count("*").alias("k"))
    pairs = shopper_pairs(rows, ["k"], rows_per_bucket=500)
    heavy = pairs.filter(F.col("user_id") == 1)
    assert heavy.count() == 3000 * 2999 // 2
    assert heavy.select("item1", "item2").distinct().count() == 3000 * 2999 // 2
    # the heavy shopper's pairs come from several join tasks, not one
    per_task = heavy.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_task) > 1
    brute = (ratings.alias("a").join(ratings.alias("b"), (F.col("a.user_id") == F.col("b.user_id"))
                                     & (F.col("a.item_id") < F.col("b.item_id")))
             .groupBy(F.col("a.item_id").alias("item1"), F.col("b.item_id").alias("item2")).count())
    counts = co_rated_counts(ratings, rows_per_bucket=500).select("item1", "item2", F.col("pair_rows").alias("count"))
    assert brute.exceptAll(counts).count() == 0 and counts.exceptAll(brute).count() == 0
