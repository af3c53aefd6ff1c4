"""Quarantines against SQL; sketches within their stated error; components by brute force."""

import pytest

from shoprec.operators.graph import connected_components
from shoprec.plans import quality as P
from shoprec.plans import reports as R
from shoprec.plans import sql_common as Q

from conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("name", ["quarantine_access_lines", "quarantine_ratings"])
def test_quarantine_matches_sql(spark, name):
    d = data_dir("odd")
    assert_same(getattr(P, name)(spark, d), duck(d), getattr(P, name.upper() + "_SQL"))


def test_distinct_estimates_within_bounds(spark):
    d = data_dir("sf0.01")
    con = duck(d)
    exact = dict(con.sql(f"SELECT item_id, count(DISTINCT user_id) FROM ({Q.PARSED_LOGS_SQL}) "
                         "WHERE item_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.item_id: r.shoppers_est for r in P.approx_distinct_shoppers_per_item(spark, d).collect()}
    assert got.keys() == exact.keys()
    errs = [abs(got[k] - c) <= 0.05 * c + 2 for k, c in exact.items()]
    assert sum(errs) >= 0.95 * len(errs)
    assert all(abs(got[k] - c) <= 0.15 * c + 2 for k, c in exact.items())
    daily = con.sql(f"SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE), count(DISTINCT host), count(DISTINCT user_id) "
                    f"FROM ({R.EVENTS_SQL}) WHERE ts IS NOT NULL GROUP BY 1").fetchall()
    est = {r.day: (r.hosts_est, r.shoppers_est) for r in P.approx_daily_visitors(spark, d).collect()}
    for day, hosts, shoppers in daily:
        assert abs(est[day][0] - hosts) <= 0.05 * hosts + 2
        assert abs(est[day][1] - shoppers) <= 0.05 * shoppers + 2


def test_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    con = duck(d)
    for r in P.approx_bytes_quantiles(spark, d).collect():
        vals = [v for (v,) in con.sql(f"SELECT bytes FROM ({R.EVENTS_SQL}) WHERE server = '{r.server}' "
                                      "AND bytes IS NOT NULL").fetchall()]
        assert len(vals) == r.lines
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert sum(x < v for x in vals) <= (q + 0.01) * len(vals)
            assert sum(x <= v for x in vals) >= (q - 0.01) * len(vals)


def test_heavy_hitters(spark):
    d = data_dir("sf0.01")
    rows = duck(d).sql(f"SELECT item_id, count(*) FROM ({Q.PARSED_LOGS_SQL}) WHERE item_id IS NOT NULL "
                       "GROUP BY 1").fetchall()
    n = sum(c for _, c in rows)
    got = {r.item_id: r.lines_est for r in P.heavy_hitter_items(spark, d).collect()}
    assert {i for i, c in rows if c / n >= 0.01} <= got.keys()
    assert all(dict(rows)[i] / n >= 0.009 and abs(got[i] - dict(rows)[i]) <= 0.001 * n for i in got)


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_brute_force(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 7), (200, 201), (203, 201), (500, 500)]
    df = spark.createDataFrame(chain, "src bigint, dst bigint")
    got = {r.node: r.group_id for r in connected_components(df).collect()}
    want = brute_components([(a, b) for a, b in chain if a != b])
    assert got == want


def test_similar_item_groups_lower_thresholds(spark):
    d = data_dir("sf0.001")
    groups = P.similar_item_groups(spark, d, min_score=0.5, min_pairs=3)
    from shoprec.plans.recommend import ITEM_SIMILARITY_SQL
    edges = duck(d).sql(f"SELECT item1, item2 FROM ({ITEM_SIMILARITY_SQL}) "
                        "WHERE round(score, 6) > 0.5 AND num_pairs > 3").fetchall()
    want = brute_components(edges)
    got = {r.item_id: (r.group_id, r.group_size) for r in groups.collect()}
    assert {k: g for k, (g, _) in got.items()} == want
    sizes = {}
    for g in want.values():
        sizes[g] = sizes.get(g, 0) + 1
    assert all(s == sizes[g] for g, s in got.values())
