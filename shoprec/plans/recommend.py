"""The recommender: weighted preferences, item similarity, neighbours, recommendations.

Flagship: for each logged interaction, recommend up to four products most
similar, by the action-weighted item score, to the product it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators import neighbors as N
from shoprec.operators import similarity as S
from shoprec.operators.parsing import parse_access_lines
from shoprec.operators.preferences import finish_weighted_rating, weighted_rating_sums
from shoprec.operators.preferences import weighted_ratings as _weighted_ratings
from shoprec.operators.reports import file_day
from shoprec.plans import sql_common as Q
from shoprec.session import materialize
from shoprec.sources.tables import read_table

DEFAULT_MIN_SCORE = N.DEFAULT_MIN_SCORE
DEFAULT_MIN_PAIRS = N.DEFAULT_MIN_PAIRS
DEFAULT_K = N.DEFAULT_K


def access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed access-log rows (line_id, user_id, action, rating, item_id)."""
    return parse_access_lines(read_table(spark, data_dir, "access_lines"))


def action_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV action-log rows as recommender logs, values exactly as stored."""
    return read_table(spark, data_dir, "action_log").select("user_id", "action", "rating", "item_id")


def recommend(logs: DataFrame, ratings: DataFrame, min_score: float = DEFAULT_MIN_SCORE,
              min_pairs: int = DEFAULT_MIN_PAIRS, k: int = DEFAULT_K) -> DataFrame:
    """Recommendations for log rows from the action-weighted similarity.

    Products that cannot reach ``min_score`` are pruned from the ratings
    before the quadratic pairing step; the result is the same as thresholding
    the full similarity table.
    """
    weighted = _weighted_ratings(logs)
    sim = S.item_similarity(ratings, weighted, min_score=min_score)
    top = N.top_k_neighbors(sim, min_score, min_pairs, k)
    return N.recommend_for_logs(logs, top).select("user_id", "rec1", "rec2", "rec3", "rec4")


def neighbour_table(logs: DataFrame, ratings: DataFrame, min_score: float = DEFAULT_MIN_SCORE,
                    min_pairs: int = DEFAULT_MIN_PAIRS, k: int = DEFAULT_K) -> DataFrame:
    sim = S.item_similarity(ratings, _weighted_ratings(logs), min_score=min_score)
    return N.top_k_neighbors(sim, min_score, min_pairs, k)


# ---------------------------------------------------------------- queries

def parsed_logs_once(logs: DataFrame) -> DataFrame:
    """Write the narrow parsed log rows once; both uses then read them, not the raw text.

    Parsed rows are a few integer columns, a small fraction of the raw lines,
    so one write replaces a second scan and tokenisation of the largest table.
    """
    return materialize(logs.select("user_id", "action", "rating", "item_id"), "parsed-logs")


def recommend_for_log_rows(spark: SparkSession, data_dir: str, min_score: float = DEFAULT_MIN_SCORE,
                           min_pairs: int = DEFAULT_MIN_PAIRS, k: int = DEFAULT_K) -> DataFrame:
    """Flagship: per access-log row, up to four similar higher-id products."""
    return recommend(parsed_logs_once(access_logs(spark, data_dir)), read_table(spark, data_dir, "ratings"),
                     min_score, min_pairs, k)


def recommend_from_action_log(spark: SparkSession, data_dir: str,
                              min_score: float = DEFAULT_MIN_SCORE,
                              min_pairs: int = DEFAULT_MIN_PAIRS, k: int = DEFAULT_K) -> DataFrame:
    """The flagship on the CSV action log, where searches carry their 0.6 weight."""
    return recommend(action_logs(spark, data_dir), read_table(spark, data_dir, "ratings"),
                     min_score, min_pairs, k)


def weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One action-weighted preference per (shopper, product) from the access log."""
    return _weighted_ratings(access_logs(spark, data_dir))


def weighted_ratings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action-weighted preference per arrival day, shopper and product; the days add up to the whole."""
    lines = read_table(spark, data_dir, "access_lines").withColumn("arrival_day", file_day(F.col("log_file")))
    sums, scale = weighted_rating_sums(parse_access_lines(lines, keep=("arrival_day",)), group_extra=("arrival_day",))
    return sums.select("arrival_day", "user_id", "item_id",
                       finish_weighted_rating(F.col("wsum"), scale).alias("weighted_rating"))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action-weighted cosine per co-rated product pair, with its pair count."""
    return S.item_similarity(read_table(spark, data_dir, "ratings"),
                             _weighted_ratings(access_logs(spark, data_dir)))


def top_k_neighbors(spark: SparkSession, data_dir: str, min_score: float = DEFAULT_MIN_SCORE,
                    min_pairs: int = DEFAULT_MIN_PAIRS, k: int = DEFAULT_K) -> DataFrame:
    """Best higher-id neighbours per product above the thresholds, as rec1..rec4."""
    return neighbour_table(access_logs(spark, data_dir), read_table(spark, data_dir, "ratings"),
                           min_score, min_pairs, k)


def ranked_neighbors(spark: SparkSession, data_dir: str, min_score: float = DEFAULT_MIN_SCORE,
                     min_pairs: int = DEFAULT_MIN_PAIRS) -> DataFrame:
    """Full ordered list of each product's kept higher-id neighbours."""
    sim = S.item_similarity(read_table(spark, data_dir, "ratings"),
                            _weighted_ratings(access_logs(spark, data_dir)), min_score=min_score)
    return N.ranked_neighbors(sim, min_score, min_pairs)


def co_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of one shopper's ratings on two products, lower product first."""
    return S.co_rated_pairs(read_table(spark, data_dir, "ratings"))


def co_rated_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product pair: co-rating pair rows and distinct shoppers behind them."""
    return S.co_rated_counts(read_table(spark, data_dir, "ratings"))


def attach_weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each co-rated pair crossed with all weighted preferences of its products."""
    return S.attach_weighted_ratings(read_table(spark, data_dir, "ratings"),
                                     _weighted_ratings(access_logs(spark, data_dir)))


def textbook_item_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-aligned item-item cosine over explicit ratings."""
    return S.textbook_item_cosine(read_table(spark, data_dir, "ratings"))


def approx_item_similarity(spark: SparkSession, data_dir: str, max_products_per_shopper: int = 200,
                           seed: int = 42) -> DataFrame:
    """User-aligned item cosine estimated on a seeded per-shopper sample of co-ratings."""
    return S.sampled_item_cosine(read_table(spark, data_dir, "ratings"), max_products_per_shopper, seed)


def recommend_by_cosine(logs: DataFrame, ratings: DataFrame, min_score: float = 0.5, min_pairs: int = 5,
                        k: int = DEFAULT_K) -> DataFrame:
    """Recommendations for log rows from user-aligned cosine, both directions."""
    sim = S.textbook_item_cosine(ratings)
    edges = N.directed_edges(N.filter_similar(sim, min_score, min_pairs), both_directions=True)
    return N.recommend_for_logs(logs, N.top_k_from_edges(edges, k)).select("user_id", "rec1", "rec2", "rec3", "rec4")


def recommend_textbook_cosine(spark: SparkSession, data_dir: str, min_score: float = 0.5,
                              min_pairs: int = 5, k: int = DEFAULT_K) -> DataFrame:
    """Per access-log row, the products most similar by user-aligned cosine, both directions."""
    return recommend_by_cosine(access_logs(spark, data_dir), read_table(spark, data_dir, "ratings"), min_score, min_pairs, k)


def recommendation_coverage(spark: SparkSession, data_dir: str, min_score: float = DEFAULT_MIN_SCORE,
                            min_pairs: int = DEFAULT_MIN_PAIRS, k: int = DEFAULT_K) -> DataFrame:
    """Per parsed action: log rows, rows served a recommendation, filled slots, share."""
    logs = parsed_logs_once(access_logs(spark, data_dir))
    top = neighbour_table(logs, read_table(spark, data_dir, "ratings"), min_score, min_pairs, k)
    slots = sum(F.when(F.col(f"rec{n}").isNotNull(), 1).otherwise(0) for n in range(1, 5))
    served = top.select("item_id", F.lit(1).alias("_served"), slots.alias("_slots"))
    joined = logs.join(served, "item_id", "left")
    agg = joined.groupBy("action").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count("_served").alias("served"),
        F.coalesce(F.sum("_slots"), F.lit(0)).cast("bigint").alias("slots"))
    return agg.select("action", "log_rows", "served", "slots",
                      (F.col("served") / F.col("log_rows")).alias("served_share"))


# ---------------------------------------------------------------- equivalent SQL

WEIGHTED_RATINGS_SQL = Q.weighted_ratings_sql(Q.PARSED_LOGS_SQL)
ITEM_SIMILARITY_SQL = Q.item_similarity_sql(WEIGHTED_RATINGS_SQL)
TOP_K_NEIGHBORS_SQL = Q.top_k_sql(ITEM_SIMILARITY_SQL, DEFAULT_MIN_SCORE, DEFAULT_MIN_PAIRS)
RECOMMEND_FOR_LOG_ROWS_SQL = Q.recommend_sql(Q.PARSED_LOGS_SQL, TOP_K_NEIGHBORS_SQL)

ACTION_LOG_LOGS_SQL = "SELECT user_id, action, rating, item_id FROM action_log"
RECOMMEND_FROM_ACTION_LOG_SQL = Q.recommend_sql(
    ACTION_LOG_LOGS_SQL,
    Q.top_k_sql(Q.item_similarity_sql(Q.weighted_ratings_sql(ACTION_LOG_LOGS_SQL)),
                DEFAULT_MIN_SCORE, DEFAULT_MIN_PAIRS))

RANKED_NEIGHBORS_SQL = f"""
WITH kept AS (SELECT item1, item2, round(score, 6) AS rs FROM ({ITEM_SIMILARITY_SQL})
              WHERE round(score, 6) > {DEFAULT_MIN_SCORE} AND num_pairs > {DEFAULT_MIN_PAIRS})
SELECT item1 AS item_id, list(item2 ORDER BY rs DESC, item2) AS neighbors FROM kept GROUP BY item1
"""

CO_RATED_PAIRS_SQL = """
SELECT a.item_id AS item1, b.item_id AS item2, a.rating AS rating1, b.rating AS rating2
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.item_id < b.item_id
"""

CO_RATED_PAIR_COUNTS_SQL = f"""
SELECT a.item_id AS item1, b.item_id AS item2, count(*) AS pair_rows,
       count(DISTINCT a.user_id) AS shoppers
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY ALL
"""

ATTACH_WEIGHTED_RATINGS_SQL = f"""
WITH w AS ({WEIGHTED_RATINGS_SQL})
SELECT p.item1, p.item2, x.weighted_rating AS rating1, y.weighted_rating AS rating2
FROM ({CO_RATED_PAIRS_SQL}) p JOIN w x ON x.item_id = p.item1 JOIN w y ON y.item_id = p.item2
"""

TEXTBOOK_ITEM_COSINE_SQL = f"""
SELECT item1, item2,
       CASE WHEN sqrt(sum(rating1 * rating1)) * sqrt(sum(rating2 * rating2)) <> 0
            THEN sum(rating1 * rating2) / (sqrt(sum(rating1 * rating1)) * sqrt(sum(rating2 * rating2)))
       END AS score,
       count(*) AS num_pairs
FROM ({CO_RATED_PAIRS_SQL}) WHERE rating1 IS NOT NULL AND rating2 IS NOT NULL
GROUP BY item1, item2
"""

RECOMMEND_TEXTBOOK_COSINE_SQL = Q.recommend_sql(
    Q.PARSED_LOGS_SQL, Q.top_k_sql(TEXTBOOK_ITEM_COSINE_SQL, 0.5, 5, both_directions=True))

RECOMMENDATION_COVERAGE_SQL = f"""
WITH l AS ({Q.PARSED_LOGS_SQL}), t AS ({TOP_K_NEIGHBORS_SQL})
SELECT l.action, count(*) AS log_rows, count(t.item_id) AS served,
       CAST(coalesce(sum((t.rec1 IS NOT NULL)::INT + (t.rec2 IS NOT NULL)::INT
                + (t.rec3 IS NOT NULL)::INT + (t.rec4 IS NOT NULL)::INT), 0) AS BIGINT) AS slots,
       count(t.item_id) / count(*) AS served_share
FROM l LEFT JOIN t ON l.item_id = t.item_id GROUP BY l.action
"""

WEIGHTED_RATINGS_BY_DAY_SQL = f"""
SELECT TRY_CAST(NULLIF(regexp_extract(log_file, 'access-([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.log', 1), '') AS DATE) AS arrival_day,
       user_id, item_id, CAST(round(sum(rating * {Q.WEIGHT_TENTHS_SQL}) / 10.0, 2) AS DOUBLE) AS weighted_rating
FROM ({Q.PARSED_LOGS_SQL}) JOIN access_lines USING (line_id) GROUP BY 1, 2, 3
"""
