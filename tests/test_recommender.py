"""The recommender on a small hand-built case, and against SQL on the data folders."""

import pytest

from shoprec.operators import neighbors as N
from shoprec.operators import similarity as S
from shoprec.operators.preferences import weighted_ratings
from shoprec.plans import recommend as R
from shoprec.plans import sql_common as Q

from conftest import assert_same, data_dir, duck, rows_of

RATINGS = [(1, 10, 5), (1, 20, 3), (1, 30, 4), (2, 10, 4), (2, 20, 2), (2, 20, 5),
           (3, 20, 1), (3, 40, 2), (3, 50, 3), (4, 10, 2), (4, 60, 2), (4, 70, 1)]
LOGS = [(1, "Buy", 5, 10), (1, "View", 5, 10), (2, "AddtoCart", 5, 10), (3, "Buy", 3, 20),
        (4, "View", 5, 30), (5, "Buy", 1, 30), (6, "Buy", 0, 40), (7, "Buy", 2, 60),
        (8, "Buy", None, 60), (9, "search", 4, None), (None, "Buy", 2, 70)]


@pytest.fixture()
def golden(spark):
    ratings = spark.createDataFrame([(u, i, r, None) for u, i, r in RATINGS],
                                    "user_id bigint, item_id bigint, rating int, rated_on date")
    logs = spark.createDataFrame(LOGS, "user_id bigint, action string, rating int, item_id bigint")
    return ratings, logs


def test_weighted_ratings_golden(spark, golden):
    _, logs = golden
    got = {(r.user_id, r.item_id): r.weighted_rating for r in weighted_ratings(logs).collect()}
    assert got == {(1, 10): 6.0, (2, 10): 4.0, (3, 20): 3.0, (4, 30): 1.0, (5, 30): 1.0,
                   (6, 40): 0.0, (7, 60): 2.0, (8, 60): None, (9, None): 0.8, (None, 70): 2.0}


def test_similarity_golden(spark, golden):
    ratings, logs = golden
    sim = {(r.item1, r.item2): (None if r.score is None else round(r.score, 6), r.num_pairs)
           for r in S.item_similarity(ratings, weighted_ratings(logs)).collect()}
    assert sim == {(10, 20): (0.980581, 6), (10, 30): (0.980581, 4), (10, 60): (0.693375, 2),
                   (10, 70): (0.980581, 2), (20, 30): (1.0, 2), (20, 40): (None, 1),
                   (60, 70): (0.707107, 1)}


def test_similarity_equals_cosine_over_attached_cross(spark, golden):
    ratings, logs = golden
    w = weighted_ratings(logs)
    direct = S.cosine_scores(S.attach_weighted_ratings(ratings, w))
    closed = S.item_similarity(ratings, w)
    a = sorted((r.item1, r.item2, None if r.score is None else round(r.score, 9), r.num_pairs)
               for r in direct.collect())
    b = sorted((r.item1, r.item2, None if r.score is None else round(r.score, 9), r.num_pairs)
               for r in closed.collect())
    assert a == b


@pytest.mark.parametrize("min_pairs,k,expected", [
    (1, 4, [(1, 20, 30, 70, None), (1, 20, 30, 70, None), (2, 20, 30, 70, None), (3, 30, None, None, None)]),
    (2, 4, [(1, 20, 30, None, None), (1, 20, 30, None, None), (2, 20, 30, None, None)]),
    (1, 2, [(1, 20, 30, None, None), (1, 20, 30, None, None), (2, 20, 30, None, None),
            (3, 30, None, None, None)]),
    (1000, 4, []),
])
def test_recommend_golden(spark, golden, min_pairs, k, expected):
    ratings, logs = golden
    got = sorted(tuple(r) for r in R.recommend(logs, ratings, 0.96, min_pairs, k).collect())
    assert got == sorted(expected)


def test_salting_does_not_change_pairs(spark):
    folder = data_dir("sf0.001")
    ratings = spark.read.parquet(f"{folder}/ratings.parquet")
    plain = S.co_rated_counts(ratings, rows_per_bucket=1_000_000)
    salted = S.co_rated_counts(ratings, rows_per_bucket=3)
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0
    pairs_a = S.co_rated_pairs(ratings, rows_per_bucket=1_000_000)
    pairs_b = S.co_rated_pairs(ratings, rows_per_bucket=2)
    assert pairs_a.exceptAll(pairs_b).count() == 0 and pairs_b.exceptAll(pairs_a).count() == 0


def test_pruning_does_not_change_kept_pairs(spark):
    folder = data_dir("sf0.01")
    ratings = spark.read.parquet(f"{folder}/ratings.parquet")
    w = weighted_ratings(R.access_logs(spark, folder))
    full = N.filter_similar(S.item_similarity(ratings, w), 0.5, 3)
    pruned = N.filter_similar(S.item_similarity(ratings, w, min_score=0.5), 0.5, 3)
    assert full.count() > 0
    assert full.exceptAll(pruned).count() == 0 and pruned.exceptAll(full).count() == 0


def test_expand_multiplicity_chunks(spark):
    from shoprec.operators.pairs import expand_multiplicity
    df = spark.createDataFrame([(1, 5), (2, 23), (3, 1)], "x int, m bigint")
    got = expand_multiplicity(df, "m", chunk=4).groupBy("x").count().collect()
    assert sorted((r.x, r["count"]) for r in got) == [(1, 5), (2, 23), (3, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("min_score,min_pairs,k", [(0.5, 3, 4), (0.9, 3, 2), (0.96, 1000, 4)])
def test_flagship_matches_sql(spark, folder, min_score, min_pairs, k):
    d = data_dir(folder)
    con = duck(d)
    top_sql = Q.top_k_sql(R.ITEM_SIMILARITY_SQL, min_score, min_pairs, k)
    assert_same(R.recommend_for_log_rows(spark, d, min_score, min_pairs, k), con,
                Q.recommend_sql(Q.PARSED_LOGS_SQL, top_sql))
    assert_same(R.top_k_neighbors(spark, d, min_score, min_pairs, k), con, top_sql)


def test_action_log_flagship_matches_sql(spark):
    d = data_dir("odd")
    con = duck(d)
    top_sql = Q.top_k_sql(Q.item_similarity_sql(Q.weighted_ratings_sql(R.ACTION_LOG_LOGS_SQL)), 0.5, 3)
    assert_same(R.recommend_from_action_log(spark, d, 0.5, 3), con,
                Q.recommend_sql(R.ACTION_LOG_LOGS_SQL, top_sql))


def test_ranked_neighbors_matches_sql(spark):
    d = data_dir("sf0.001")
    sql = R.RANKED_NEIGHBORS_SQL.replace("> 0.96", "> 0.5").replace("> 1000", "> 3")
    assert_same(R.ranked_neighbors(spark, d, 0.5, 3), duck(d), sql)


@pytest.mark.parametrize("name", ["weighted_ratings", "item_similarity", "co_rated_pair_counts",
                                  "textbook_item_cosine", "recommend_textbook_cosine",
                                  "recommendation_coverage"])
def test_queries_match_sql(spark, name):
    d = data_dir("odd")
    assert_same(getattr(R, name)(spark, d), duck(d), getattr(R, name.upper() + "_SQL"))


def test_flagship_plan_has_no_python_or_cartesian(spark):
    d = data_dir("sf0.001")
    plan = R.recommend_for_log_rows(spark, d, 0.5, 3)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_uses_group_limit(spark):
    d = data_dir("sf0.001")
    df = R.top_k_neighbors(spark, d, 0.5, 3)
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_sampled_cosine_exact_without_sampling_and_close_with_it(spark):
    d = data_dir("sf0.01")
    ratings = spark.read.parquet(f"{d}/ratings.parquet")
    exact = {(r.item1, r.item2): (r.score, r.num_pairs) for r in S.textbook_item_cosine(ratings).collect()}
    full = {(r.item1, r.item2): (r.score, r.num_pairs)
            for r in S.sampled_item_cosine(ratings, max_products_per_shopper=10_000).collect()}
    assert full.keys() == exact.keys()
    assert all(abs(full[k][0] - exact[k][0]) < 1e-9 and full[k][1] == exact[k][1]
               for k in exact if exact[k][0] is not None)
    sampled = {(r.item1, r.item2): r.score
               for r in S.sampled_item_cosine(ratings, max_products_per_shopper=30).collect()}
    strong = [k for k, (sc, n) in exact.items() if n >= 20 and sc is not None and k in sampled]
    assert strong
    assert sum(abs(sampled[k] - exact[k][0]) for k in strong) / len(strong) < 0.05


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(R.recommend_for_log_rows(spark, d, 0.5, 3).collect())
        b = rows_of(R.co_rated_pairs(spark, d).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        assert rows_of(R.recommend_for_log_rows(spark, d, 0.5, 3).collect()) == a
        assert rows_of(R.co_rated_pairs(spark, d).collect()) == b
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
