"""Incremental refreshes: merge new days of logs and ratings into stored results.

Weighted preferences are kept as exact scaled integer sums per (user, item),
so merging a day is an addition and the published rounding always comes from
the exact total.  Co-rating pair counts are additive too: new ratings only
change the pairs of the shoppers who made them, so only those shoppers are
re-paired (pairs after minus pairs before).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.functions.weights import weight_scale
from shoprec.operators import neighbors as N
from shoprec.operators import similarity as S
from shoprec.operators.parsing import parse_access_lines
from shoprec.operators.preferences import finish_weighted_rating, weighted_rating_sums
from shoprec.operators.reports import file_day
from shoprec.plans.daily import add_new_days
from shoprec.session import scratch_path
from shoprec.sources.store import FolderStore
from shoprec.sources.tables import read_table

KEYS = ["user_id", "item_id"]


def _null_safe_merge(a: DataFrame, b: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Full outer merge on possibly-NULL keys, adding the ``sums`` columns."""
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(b[k])
        cond = c if cond is None else cond & c
    joined = a.alias("a").join(b.alias("b"), cond, "full_outer")
    out = [F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys]
    out += [(F.coalesce(F.col(f"a.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0))).alias(c)
            for c in sums]
    return joined.select(*out)


def _merge_weighted(stored: DataFrame, day: DataFrame) -> DataFrame:
    merged = _null_safe_merge(stored, day, KEYS, ["wsum", "rated"])
    return merged.withColumn("wsum", F.when(F.col("rated") > 0, F.col("wsum")))


def _lines_with_day(spark, data_dir):
    lines = read_table(spark, data_dir, "access_lines")
    return lines.withColumn("_day", file_day(F.col("log_file")))


def merge_log_days(lines: DataFrame, path: str) -> DataFrame:
    """Add the sums of arrival days that the table at ``path`` does not hold yet; return the merged sums.

    The table keeps exact (user, item) sums per arrival day.  Only lines of new
    days are parsed, and reruns change nothing.  Returns (user_id, item_id,
    wsum, rated).
    """
    daily = add_new_days(lines, path, lambda new: weighted_rating_sums(
        parse_access_lines(new, keep=("line_id", "arrival")), group_extra=("arrival",))[0])
    return daily.groupBy(*KEYS).agg(F.sum("wsum").alias("wsum"), F.sum("rated").alias("rated"))


def incremental_weighted_ratings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Weighted preferences built by merging one log day at a time."""
    root = root or scratch_path(spark, "incremental-weighted")
    sums = merge_log_days(read_table(spark, data_dir, "access_lines"), f"{root}/daily")
    return sums.select("user_id", "item_id",
                       finish_weighted_rating(F.col("wsum"), weight_scale()).alias("weighted_rating"))


def _similarity_from(multiplicity_pairs: DataFrame, sums: DataFrame) -> DataFrame:
    weighted = sums.select("user_id", "item_id",
                           finish_weighted_rating(F.col("wsum"), weight_scale()).alias("weighted_rating"))
    return S.score_pairs(multiplicity_pairs, S.weighted_item_stats(weighted))


def refresh_similarity(before: FolderStore, after: FolderStore, new_ratings: DataFrame, new_lines: DataFrame,
                       min_score: float, min_pairs: int, k: int) -> None:
    """Fold new ratings and log lines into the tables of ``before`` and write the result to ``after``.

    ``before`` stays as it is and the neighbours are written last, so a run
    that was stopped is repeated from the same start; a finished one is kept.
    """
    if after.exists("neighbours"):
        return
    old_k = before.read("rating_multiplicity")
    delta_k = S.rating_multiplicity(new_ratings)
    after.replace("rating_multiplicity", _null_safe_merge(old_k, delta_k, KEYS, ["k"]))
    affected = delta_k.select("user_id").distinct()
    earlier = S.pair_counts_from_multiplicity(old_k.join(affected, "user_id", "left_semi"))
    now = S.pair_counts_from_multiplicity(after.read("rating_multiplicity").join(affected, "user_id", "left_semi"))
    delta_pairs = now.select("item1", "item2", "pair_rows").unionByName(
        earlier.select("item1", "item2", (-F.col("pair_rows")).alias("pair_rows")))
    after.replace("pair_counts", before.read("pair_counts").unionByName(delta_pairs)
                  .groupBy("item1", "item2").agg(F.sum("pair_rows").alias("pair_rows")).filter(F.col("pair_rows") > 0))
    day_sums, _ = weighted_rating_sums(parse_access_lines(new_lines))
    after.replace("weighted_sums", _merge_weighted(before.read("weighted_sums"), day_sums))
    _derive_neighbours(after, min_score, min_pairs, k)


def _derive_neighbours(store: FolderStore, min_score: float, min_pairs: int, k: int) -> None:
    store.replace("similarity", _similarity_from(store.read("pair_counts"), store.read("weighted_sums")))
    store.replace("neighbours", N.top_k_neighbors(store.read("similarity"), min_score, min_pairs, k))


def build_similarity(store: FolderStore, ratings: DataFrame, lines: DataFrame,
                     min_score: float, min_pairs: int, k: int) -> None:
    """Store the tables of a first, full computation."""
    store.replace("rating_multiplicity", S.rating_multiplicity(ratings))
    store.replace("pair_counts", S.pair_counts_from_multiplicity(store.read("rating_multiplicity"))
                  .select("item1", "item2", "pair_rows"))
    sums, _ = weighted_rating_sums(parse_access_lines(lines))
    store.replace("weighted_sums", sums)
    _derive_neighbours(store, min_score, min_pairs, k)


def incremental_similarity_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                                   first_days: int = 14, min_score: float = N.DEFAULT_MIN_SCORE,
                                   min_pairs: int = N.DEFAULT_MIN_PAIRS, k: int = N.DEFAULT_K) -> DataFrame:
    """Similarity and neighbours from the first days, then refreshed with the rest (without dated lines, all at once)."""
    root = root or scratch_path(spark, "incremental-similarity")
    first, second = FolderStore(spark, f"{root}/first"), FolderStore(spark, f"{root}/second")
    lines = _lines_with_day(spark, data_dir)
    ratings = read_table(spark, data_dir, "ratings")
    start = lines.agg(F.min("_day")).first()[0]
    cutoff = F.lit(start + timedelta(days=first_days) if start else None).cast("date")
    early = lambda day: F.coalesce(F.col(day) < cutoff, F.lit(True))
    if not first.exists("neighbours"):
        build_similarity(first, ratings.filter(early("rated_on")), lines.filter(early("_day")).drop("_day"), min_score, min_pairs, k)
    refresh_similarity(first, second, ratings.filter(~early("rated_on")), lines.filter(~early("_day")).drop("_day"),
                       min_score, min_pairs, k)
    return second.read("neighbours").select("item_id", "rec1", "rec2", "rec3", "rec4")


def _sql():
    from shoprec.plans import recommend as R
    return R.WEIGHTED_RATINGS_SQL, R.TOP_K_NEIGHBORS_SQL


INCREMENTAL_WEIGHTED_RATINGS_SQL, INCREMENTAL_SIMILARITY_REFRESH_SQL = _sql()
