"""Action-weighted preferences per shopper and product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.functions.weights import DEFAULT_WEIGHT, scaled_action_weight


def weighted_rating_sums(logs: DataFrame, weights: dict | None = None,
                         default: float = DEFAULT_WEIGHT,
                         group_extra: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """Exact per-(user, item) sums of rating x weight, kept as scaled integers.

    Returns ``(df, scale)`` where df has ``user_id, item_id, wsum, rated``:
    ``wsum`` is the sum of rating * weight * scale over rows with a rating
    and ``rated`` counts those rows.  Integer sums are exact, so partial
    results (per partition, per day, per micro-batch) can be added in any
    order and still round to the same final value.
    """
    w, scale = scaled_action_weight(F.col("action"), weights, default)
    sums = (logs.groupBy(*group_extra, "user_id", "item_id")
            .agg(F.sum(F.col("rating").cast("bigint") * w).alias("wsum"),
                 F.count("rating").alias("rated")))
    return sums, scale


def finish_weighted_rating(wsum, scale: int):
    """Round a scaled integer sum to the published two-decimal rating."""
    return F.round(wsum.cast("double") / F.lit(float(scale)), 2)


def weighted_ratings(logs: DataFrame, weights: dict | None = None,
                     default: float = DEFAULT_WEIGHT) -> DataFrame:
    """One action-weighted preference per distinct (user_id, item_id).

    ``weighted_rating = round(sum(rating * weight), 2)`` over the group's
    rows; rows without a rating are skipped and an all-NULL group gives
    NULL.  NULL keys form groups of their own.  The aggregate runs partial
    then final, so a hot product or shopper never sends its raw rows to one
    task.
    """
    sums, scale = weighted_rating_sums(logs, weights, default)
    return sums.select("user_id", "item_id",
                       finish_weighted_rating(F.col("wsum"), scale).alias("weighted_rating"))
