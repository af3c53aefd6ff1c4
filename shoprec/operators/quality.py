"""Data-quality checks: dangling keys and quarantines of unusable rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoprec.operators.reports import line_problems


def dangling_keys(spark: SparkSession, sources: dict, user_keys: DataFrame,
                  item_keys: DataFrame) -> DataFrame:
    """Per source column: rows and distinct values naming no known key, and NULL rows.

    ``sources`` maps a source name to ``(df, column, kind)`` with kind 'user'
    or 'item'.  References are counted per (source, value) before the join,
    so each distinct value crosses the shuffle once per map task, not once
    per row.  Every source gets a row, even an empty one.
    """
    refs = reduce(DataFrame.unionByName, [
        df.groupBy(F.col(col).alias("key")).agg(F.count(F.lit(1)).alias("n"))
          .select(F.lit(name).alias("source"), F.lit(kind).alias("kind"), "key", "n")
        for name, (df, col, kind) in sources.items()])
    known = (user_keys.select("key", F.lit("user").alias("kind"))
             .unionByName(item_keys.select("key", F.lit("item").alias("kind")))
             .distinct().withColumn("_known", F.lit(True)))
    flagged = refs.join(known, ["key", "kind"], "left")
    bad = F.col("key").isNotNull() & F.col("_known").isNull()
    agg = flagged.groupBy("source").agg(
        F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).cast("bigint").alias("bad_rows"),
        F.countDistinct(F.when(bad, F.col("key"))).alias("bad_keys"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_rows"))
    names = spark.createDataFrame([(n,) for n in sources], T.StructType(
        [T.StructField("source", T.StringType())]))
    return names.join(agg, "source", "left").select(
        "source", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                    for c in ("bad_rows", "bad_keys", "null_rows")])


def classify_lines(lines: DataFrame) -> DataFrame:
    """Access lines with a ``reason`` column (NULL for lines the recommender can read)."""
    return line_problems(lines)


def classify_and_parse_lines(lines: DataFrame) -> DataFrame:
    """Each line's recommender fields and its quarantine ``reason`` (NULL when readable)."""
    from shoprec.functions import logline as L
    staged = lines.select("line_id", "log_file", L.tokens(F.col("value")).alias("_t"))
    t = F.col("_t")
    rating = L.int_token(L.token(t, 5), "int")
    user = L.int_token(L.token(t, 6), "bigint")
    request = L.token(t, 8)
    reason = (F.when(F.size(t) < 9, "short").when(rating.isNull(), "bad_rating")
              .when(user.isNull(), "bad_user"))
    return staged.select("line_id", "log_file", user.alias("user_id"),
                         L.extract_action(request).alias("action"), rating.alias("rating"),
                         L.extract_item_id(request).alias("item_id"), reason.alias("reason"))


def classify_ratings(ratings: DataFrame, shopper_ids: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Ratings rows with a ``reason``: null_field, out_of_range, unknown_user, unknown_item."""
    users = shopper_ids.select(F.col("shopper_id").alias("user_id")).distinct() \
        .withColumn("_user_ok", F.lit(True))
    items = product_ids.select(F.col("product_id").alias("item_id")).distinct() \
        .withColumn("_item_ok", F.lit(True))
    joined = ratings.join(users, "user_id", "left").join(items, "item_id", "left")
    any_null = (F.col("user_id").isNull() | F.col("item_id").isNull() | F.col("rating").isNull()
                | F.col("rated_on").isNull())
    reason = (F.when(any_null, "null_field")
              .when(~F.col("rating").between(1, 5), "out_of_range")
              .when(F.col("_user_ok").isNull(), "unknown_user")
              .when(F.col("_item_ok").isNull(), "unknown_item"))
    return joined.select("user_id", "item_id", "rating", "rated_on", reason.alias("reason"))
