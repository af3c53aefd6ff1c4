"""Item-item similarity over co-rated product pairs.

Two scores live here:

* the project's action-weighted score (``item_similarity``), which crosses
  every co-rated pair with *all* weighted preferences of its two products.
  Because that cross ignores who gave each preference, the cosine factorises
  into per-product numbers:  with n rows, m non-NULL weights, S their sum and
  Q their sum of squares per product,  ``h = S / sqrt(n * Q)``  and
  ``score(i, j) = h_i * h_j``,  ``num_pairs = c_ij * m_i * m_j``  where
  ``c_ij`` counts co-rating pairs.  Computing it that way avoids
  materialising the cross, which grows with the square of product
  popularity.
* the textbook, user-aligned cosine over explicit ratings
  (``textbook_item_cosine``), also reduced per shopper before pairing.

Sums are exact integers wherever the inputs allow, so results do not depend
on partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.operators.pairs import ROWS_PER_BUCKET, expand_multiplicity, shopper_pairs
from shoprec.session import materialize


def _rated(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())


def co_rated_pairs(ratings: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Every pair of one shopper's ratings on two products, lower product first.

    A multiset: repeated ratings rows multiply the output.  Identical rows
    are collapsed to a count before pairing and expanded afterwards.
    """
    reduced = (_rated(ratings).groupBy("user_id", "item_id", "rating")
               .agg(F.count(F.lit(1)).alias("k")))
    pairs = shopper_pairs(reduced, ["rating", "k"], rows_per_bucket=rows_per_bucket)
    counted = pairs.select("item1", "item2", F.col("rating_a").alias("rating1"),
                           F.col("rating_b").alias("rating2"),
                           (F.col("k_a") * F.col("k_b")).alias("_m"))
    return expand_multiplicity(counted, "_m")


def rating_multiplicity(ratings: DataFrame) -> DataFrame:
    """(user_id, item_id, k): how many ratings rows each shopper has on each product."""
    return _rated(ratings).groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("k"))


def co_rated_counts(ratings: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per product pair: co-rating pair rows (``pair_rows``) and distinct shoppers."""
    return pair_counts_from_multiplicity(rating_multiplicity(ratings), rows_per_bucket)


def pair_counts_from_multiplicity(reduced: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Pair counts from (user_id, item_id, k) rows."""
    pairs = shopper_pairs(reduced, ["k"], rows_per_bucket=rows_per_bucket)
    return (pairs.groupBy("item1", "item2")
            .agg(F.sum(F.col("k_a") * F.col("k_b")).alias("pair_rows"),
                 F.count(F.lit(1)).alias("shoppers")))


def weighted_item_stats(weighted: DataFrame) -> DataFrame:
    """Per product: n rows, m non-NULL weights, exact sums S and Q, and h.

    Weighted ratings carry two decimals, so sums run on whole hundredths.
    Squares are summed as doubles: exact up to 2^53, and without overflow.
    ``h`` is NULL when Q is 0 or NULL (a zero or undefined norm).
    """
    cents = F.round(F.col("weighted_rating") * 100).cast("bigint")
    stats = (weighted.filter(F.col("item_id").isNotNull())
             .groupBy("item_id")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count(cents).alias("m"),
                  F.sum(cents).alias("s100"),
                  F.sum(cents.cast("double") * cents).alias("q10000")))
    h = F.when(F.col("q10000") > 0,
               F.col("s100").cast("double")
               / F.sqrt(F.col("n").cast("double") * F.col("q10000").cast("double")))
    return stats.select("item_id", "n", "m", "s100", "q10000", h.alias("h"))


def score_pairs(counts: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach per-product factors to pair counts: the action-weighted score."""
    s1 = stats.select(F.col("item_id").alias("item1"), F.col("h").alias("h1"), F.col("m").alias("m1"))
    s2 = stats.select(F.col("item_id").alias("item2"), F.col("h").alias("h2"), F.col("m").alias("m2"))
    return (counts.join(s1, "item1").join(s2, "item2")
            .select("item1", "item2", (F.col("h1") * F.col("h2")).alias("score"),
                    _capped(F.col("pair_rows"), F.col("m1"), F.col("m2")).alias("num_pairs")))


def _capped(*counts):
    """Product of counts as a bigint; one beyond its range is published as the largest bigint."""
    product = F.lit(1).cast("decimal(38,0)")
    for c in counts:
        product = product * c.cast("decimal(20,0)")
    return F.least(product, F.lit(str((1 << 63) - 1)).cast("decimal(38,0)")).cast("bigint")


def score_bound_items(stats: DataFrame, min_score: float) -> DataFrame:
    """Products that can reach ``round(score, 6) > min_score`` at all.

    ``|h| <= 1``, so a pair scoring above a non-negative threshold needs
    ``|h| > threshold`` on both sides (less a rounding margin).  Filtering
    ratings to these products before pairing is exact and usually removes
    most of the quadratic work.
    """
    bound = min_score - 1e-6
    return stats.filter(F.col("m") > 0).filter(F.abs(F.col("h")) > F.lit(bound)).select("item_id")


def item_similarity(ratings: DataFrame, weighted: DataFrame, min_score: float | None = None,
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Action-weighted cosine per co-rated product pair, with its pair count.

    ``min_score`` (optional, >= 0) prunes products that cannot reach that
    score before pairing; rows that could pass ``round(score, 6) >
    min_score`` are exactly those of the unpruned result.
    """
    # Per-product factors feed the pruning filter and both sides of the score;
    # one row per product, materialised once in the shared checkpoint folder.
    stats = materialize(weighted_item_stats(weighted), "item-factors")
    rated = _rated(ratings)
    if min_score is not None and min_score >= 0:
        rated = rated.join(score_bound_items(stats, min_score), "item_id", "left_semi")
    counts = co_rated_counts(rated, rows_per_bucket)
    return score_pairs(counts, stats)


def attach_weighted_ratings(ratings: DataFrame, weighted: DataFrame,
                            rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Cross each co-rated pair with all weighted preferences of its products.

    The multiset input of the action-weighted cosine.  Preferences are
    reduced to (product, value, count) and pairs to (item1, item2, count)
    first; the final rows are produced by expanding the product of counts,
    spread in chunks so a popular product does not land on one task.
    """
    counts = co_rated_counts(ratings, rows_per_bucket).select("item1", "item2", "pair_rows")
    values = (weighted.filter(F.col("item_id").isNotNull())
              .groupBy("item_id", "weighted_rating").agg(F.count(F.lit(1)).alias("cnt")))
    v1 = values.select(F.col("item_id").alias("item1"), F.col("weighted_rating").alias("rating1"),
                       F.col("cnt").alias("c1"))
    v2 = values.select(F.col("item_id").alias("item2"), F.col("weighted_rating").alias("rating2"),
                       F.col("cnt").alias("c2"))
    crossed = (counts.join(v1, "item1").join(v2, "item2")
               .select("item1", "item2", "rating1", "rating2",
                       (F.col("pair_rows") * F.col("c1") * F.col("c2")).alias("_m")))
    return expand_multiplicity(crossed, "_m")


def cosine_scores(pair_ratings: DataFrame) -> DataFrame:
    """Generic cosine per (item1, item2) over rows (item1, item2, rating1, rating2).

    ``sum(xy) / (sqrt(sum x^2) * sqrt(sum y^2))`` with each sum skipping
    NULLs, NULL on a zero or NULL denominator; ``num_pairs`` counts rows
    where both values are present.
    """
    x, y = F.col("rating1").cast("double"), F.col("rating2").cast("double")
    agg = (pair_ratings.groupBy("item1", "item2")
           .agg(F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"),
                F.sum(y * y).alias("syy"), F.count(x * y).alias("num_pairs")))
    den = F.sqrt("sxx") * F.sqrt("syy")
    return agg.select("item1", "item2", F.when(den != 0, F.col("sxy") / den).alias("score"),
                      "num_pairs")


def textbook_item_cosine(ratings: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """User-aligned item-item cosine over explicit ratings.

    Over co-rating pairs with both ratings present.  Each shopper's ratings
    of a product are reduced to count, sum and sum of squares, since
    ``sum_{a,b} r_a r_b = s_a s_b`` and ``sum r_a^2 = q_a m_b``; the sums are
    whole numbers kept as doubles, exact up to 2^53.
    """
    r = F.col("rating").cast("double")
    reduced = (_rated(ratings).filter(F.col("rating").isNotNull())
               .groupBy("user_id", "item_id")
               .agg(F.count(F.lit(1)).alias("m"), F.sum(r).alias("s"), F.sum(r * r).alias("q")))
    pairs = shopper_pairs(reduced, ["m", "s", "q"], rows_per_bucket=rows_per_bucket)
    agg = (pairs.groupBy("item1", "item2")
           .agg(F.sum(F.col("s_a") * F.col("s_b")).alias("sxy"),
                F.sum(F.col("q_a") * F.col("m_b")).alias("sxx"),
                F.sum(F.col("m_a") * F.col("q_b")).alias("syy"),
                F.sum(F.col("m_a") * F.col("m_b")).alias("num_pairs")))
    den = F.sqrt(F.col("sxx").cast("double")) * F.sqrt(F.col("syy").cast("double"))
    return agg.select("item1", "item2",
                      F.when(den != 0, F.col("sxy").cast("double") / den).alias("score"),
                      "num_pairs")


def sampled_item_cosine(ratings: DataFrame, max_products_per_shopper: int = 200, seed: int = 42,
                        rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """User-aligned item cosine estimated from a seeded sample of each shopper's products.

    Pairing is quadratic in a shopper's product count.  A shopper with d
    rated products keeps each product with probability ``p = min(1, cap / d)``
    (a hash of seed, shopper and product, so the sample is reproducible), which
    bounds their expected pairs by about ``cap^2 / 2``.  A kept pair was drawn
    with probability ``p^2``; every sum is weighted by ``1 / p^2``
    (Horvitz-Thompson), so sums and ``num_pairs`` are unbiased, and
    shoppers with at most ``cap`` products are used in full.
    """
    from pyspark.sql import Window

    from shoprec.functions.random import uniform
    r = F.col("rating").cast("double")
    reduced = (_rated(ratings).filter(F.col("rating").isNotNull())
               .groupBy("user_id", "item_id")
               .agg(F.count(F.lit(1)).alias("m"), F.sum(r).alias("s"), F.sum(r * r).alias("q")))
    d = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    keep_p = F.least(F.lit(1.0), F.lit(float(max_products_per_shopper)) / d)
    sampled = (reduced.withColumn("p", keep_p)
               .filter(uniform(seed, "sample", F.col("user_id"), F.col("item_id")) < F.col("p")))
    pairs = shopper_pairs(sampled, ["m", "s", "q", "p"], rows_per_bucket=rows_per_bucket)
    w = 1.0 / (F.col("p_a") * F.col("p_b"))
    agg = (pairs.groupBy("item1", "item2")
           .agg(F.sum(F.col("s_a") * F.col("s_b") * w).alias("sxy"),
                F.sum(F.col("q_a") * F.col("m_b") * w).alias("sxx"),
                F.sum(F.col("m_a") * F.col("q_b") * w).alias("syy"),
                F.sum(F.col("m_a") * F.col("m_b") * w).alias("n_est"),
                F.count(F.lit(1)).alias("sampled_shoppers")))
    den = F.sqrt("sxx") * F.sqrt("syy")
    return agg.select("item1", "item2", F.when(den != 0, F.col("sxy") / den).alias("score"),
                      F.round("n_est").cast("bigint").alias("num_pairs"), "sampled_shoppers")
