"""Thresholding similarity, ranking neighbours and attaching them to log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Scores are rounded to this many places before thresholding and ranking, so
# ties and threshold tests do not hinge on the last bits of a double.
SCORE_PLACES = 6

DEFAULT_MIN_SCORE = 0.96
DEFAULT_MIN_PAIRS = 1000
DEFAULT_K = 4


def rounded_score():
    return F.round(F.col("score"), SCORE_PLACES)


def filter_similar(sim: DataFrame, min_score: float = DEFAULT_MIN_SCORE,
                   min_pairs: int = DEFAULT_MIN_PAIRS) -> DataFrame:
    """Keep pairs with rounded score > min_score and num_pairs > min_pairs (both strict)."""
    return sim.filter((rounded_score() > F.lit(min_score)) & (F.col("num_pairs") > F.lit(min_pairs)))


def directed_edges(kept: DataFrame, both_directions: bool = False) -> DataFrame:
    """(item_id, neighbor, rscore) rows from kept pairs, optionally mirrored."""
    fwd = kept.select(F.col("item1").alias("item_id"), F.col("item2").alias("neighbor"),
                      rounded_score().alias("rscore"))
    if not both_directions:
        return fwd
    back = kept.select(F.col("item2").alias("item_id"), F.col("item1").alias("neighbor"),
                       rounded_score().alias("rscore"))
    return fwd.unionByName(back)


def top_k_from_edges(edges: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """First k neighbours per item as columns rec1..rec{max(k,4)}, NULL-padded.

    Ranked by rounded score descending, then neighbour ascending.  Written
    as a rank filter so Spark plans a ``WindowGroupLimit``: each task keeps
    only its local top k per item before the shuffle.
    """
    order = Window.partitionBy("item_id").orderBy(F.col("rscore").desc(), F.col("neighbor").asc())
    ranked = edges.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= k)
    slots = max(k, DEFAULT_K)
    return ranked.groupBy("item_id").agg(
        *[F.max(F.when(F.col("_rank") == n, F.col("neighbor"))).alias(f"rec{n}")
          for n in range(1, slots + 1)])


def top_k_neighbors(sim: DataFrame, min_score: float = DEFAULT_MIN_SCORE,
                    min_pairs: int = DEFAULT_MIN_PAIRS, k: int = DEFAULT_K) -> DataFrame:
    """Best higher-id neighbours of each product above the thresholds."""
    return top_k_from_edges(directed_edges(filter_similar(sim, min_score, min_pairs)), k)


def ranked_neighbors(sim: DataFrame, min_score: float = DEFAULT_MIN_SCORE,
                     min_pairs: int = DEFAULT_MIN_PAIRS) -> DataFrame:
    """The full ordered neighbour list of each product (no length cap)."""
    edges = directed_edges(filter_similar(sim, min_score, min_pairs))
    collected = edges.groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("rscore")).alias("k"), "neighbor"))).alias("_l"))
    return collected.select("item_id", F.transform("_l", lambda s: s["neighbor"]).alias("neighbors"))


def recommend_for_logs(logs: DataFrame, top: DataFrame) -> DataFrame:
    """One row per log row whose product has neighbours: the user and its recs.

    Repeated log rows repeat; NULL users stay; rows without a product match
    nothing.  The neighbour table is at most one row per product, so AQE
    broadcasts it once its measured size is under the broadcast threshold
    and otherwise keeps a (skew-split) sort-merge join.
    """
    recs = [c for c in top.columns if c.startswith("rec")]
    return (logs.filter(F.col("item_id").isNotNull())
            .join(top, "item_id", "inner")
            .select("user_id", *recs))
