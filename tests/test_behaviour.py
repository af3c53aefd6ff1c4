"""Reports on what shoppers do and servers suffer: against SQL, brute force and small made-up cases."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoprec.operators.parsing import parse_access_events
from shoprec.plans import backtest, history, journeys, operations, sales
from shoprec.plans.reports import EVENTS_SQL
from shoprec.sources.tables import read_table

from conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_reports_match_sql(spark, folder):
    d = data_dir(folder)
    assert_same(sales.bought_together(spark, d), duck(d), sales.BOUGHT_TOGETHER_SQL)
    assert_same(journeys.last_rating_before_event(spark, d), duck(d), journeys.LAST_RATING_BEFORE_EVENT_SQL)


def levels(rows, weight, threshold):
    """Bursts found hour by hour, as the definition says."""
    found = []
    by_server = defaultdict(list)
    for server, hour, lines, errors in sorted(rows):
        by_server[server].append((hour, lines, errors))
    for server, hours in by_server.items():
        level, burst = 0, None
        for hour, lines, errors in [*hours, (None, 1 << 40, 0)]:
            level = max(0, level + weight * errors - lines)
            if level == 0:
                if burst and burst["peak"] >= threshold:
                    found.append((server, burst["start"], *burst["best"]))
                burst = None
                continue
            burst = burst or {"start": hour, "peak": 0, "lines": 0, "errors": 0}
            burst["lines"] += lines
            burst["errors"] += errors
            if level > burst["peak"]:
                burst |= {"peak": level, "best": (hour, level, burst["lines"], burst["errors"])}
    return sorted(found)


def test_error_bursts_are_the_same_day_by_day(spark, tmp_path):
    lines = read_table(spark, data_dir("odd"), "access_lines")
    events = parse_access_events(lines).filter("ts is not null and server is not null")
    hours = events.groupBy("server", F.date_trunc("hour", "ts").alias("h")).agg(F.count("*"), F.count_if(F.col("status") == 500))
    want = levels([tuple(r) for r in hours.collect()], 25, 50)
    for last in ("2026-03-05", "2026-03-06", "2026-04-30"):
        got = operations.server_hours(lines.filter(F.substring("log_file", -14, 10) <= last), str(tmp_path / "hours"))
    assert len(want) > 3 and sorted(tuple(r) for r in operations.error_bursts(got).collect()) == want


def test_visitor_estimates_are_close(spark):
    d = data_dir("odd")
    con = duck(d)
    con.sql(f"""CREATE TABLE v AS SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, user_id, server,
                coalesce(lower(trim(e.category, ' ')), lower(trim(p.category, ' '))) AS category
                FROM ({EVENTS_SQL}) e LEFT JOIN products p ON item_id = product_id WHERE ts IS NOT NULL AND user_id IS NOT NULL""")
    exact = con.sql("""
        SELECT period, start, grouping(server) = 0, grouping(category) = 0, server, category, count(*), count(DISTINCT user_id)
        FROM (SELECT 'day' AS period, day AS start, * FROM v UNION ALL SELECT 'week', CAST(date_trunc('week', day) AS DATE), * FROM v
              UNION ALL SELECT 'all', (SELECT min(day) FROM v), * FROM v)
        GROUP BY GROUPING SETS ((period, start, server, category), (period, start, server), (period, start, category), (period, start))
    """).fetchall()
    got = {tuple(r)[:6]: (r.lines, r.shoppers_est) for r in operations.visitor_cube(spark, d).collect()}
    assert set(got) == {r[:6] for r in exact}
    assert all(got[r[:6]][0] == r[6] for r in exact)
    assert all(abs(got[r[:6]][1] - r[7]) <= max(2, 0.05 * r[7]) for r in exact)


def test_credit_of_access_paths(spark, tmp_path):
    """Made-up actions, walked one by one; the chain is then followed step by step instead of solved."""
    day = lambda n, hour: f"{n:02d}/Mar/2026:{hour:02d}:00:00"
    rows = [(1, "View", "ads", day(2, 9)), (1, "Buy", "mail", day(2, 9)), (1, "View", None, day(4, 1)), (1, "Buy", "ads", day(5, 1)),
            (2, "View", "ads", day(2, 9)), (2, "View", "ads", day(2, 10)), (3, "Buy", "mail", day(3, 1)), (3, "View", "etc", day(3, 2)),
            (3, "View", "etc", day(3, 2)), (4, "buy", "etc", day(3, 2)), (None, "Buy", "etc", day(3, 2)), (5, "Buy", "etc", "N/A")]
    spark.createDataFrame([(u, a, p, t, 1, 7) for u, a, p, t in rows],
                          "user_id long, action string, access_path string, ts_text string, rating int, item_id long") \
        .write.parquet(str(tmp_path / "action_log.parquet"))
    walks = [["ads", "mail", "bought"], [None, "ads", "bought"], ["ads", "ads", "lost"], ["mail", "bought"], ["etc", "lost"], ["etc", "lost"]]
    moves = defaultdict(Counter)
    for walk in walks:
        for a, b in zip(["start", *walk], walk, strict=False):
            moves[a][b] += 1

    def reached(without="nothing"):
        at, won = {"start": 1.0}, 0.0
        for _ in range(200):
            after = Counter()
            for a, p in at.items():
                for b, n in moves[a].items():
                    after[b] += p * n / moves[a].total() if b != without else 0.0
            won += after.pop("bought", 0)
            after.pop("lost", None)
            at = after
        return won

    got = {r.access_path: r for r in journeys.access_path_credit(spark, str(tmp_path)).collect()}
    effects = {p: 1 - reached(p) / reached() for p in got}
    assert {p: (r.journeys, r.purchases) for p, r in got.items()} == {"ads": (3, 2), "mail": (2, 2), "etc": (2, 0), None: (1, 1)}
    for p, r in got.items():
        assert r.removal_effect == pytest.approx(effects[p], abs=1e-5)
        assert r.credit == pytest.approx(3 * effects[p] / sum(effects.values()), abs=1e-5)


def test_no_purchase_gives_no_credit(spark, tmp_path):
    schema = "user_id long, action string, access_path string, ts_text string, rating int, item_id long"
    spark.createDataFrame([(1, "View", "ads", "2026-03-02", 1, 7)], schema).write.parquet(str(tmp_path / "action_log.parquet"))
    assert [tuple(r) for r in journeys.access_path_credit(spark, str(tmp_path)).collect()] == [("ads", 1, 0, None, None)]


def test_catalogue_history(spark, tmp_path):
    """A made-up catalogue: one product changes price, one is missing for a while, one stays."""
    root, monday = str(tmp_path), dt.date(2026, 3, 2)
    days = [monday + dt.timedelta(days=n) for n in range(3)]
    schema = "product_id long, name string, price double, category string"
    stocks = [[(1, "a", 10.0, None), (2, "b", 5.0, "x"), (3, "c", None, "x")], [(1, "a", 20.0, None), (3, "c", None, "x")],
              [(1, "a", 20.0, None), (2, "b", 5.0, "x"), (3, "c", None, "x")]]
    for day, stock in zip(days, stocks, strict=True):
        history.add_delivery(spark.createDataFrame(stock, schema), root, day)
        history.add_delivery(spark.createDataFrame(stock[:1], schema), root, day)  # again: changes nothing
    with pytest.raises(ValueError, match="already reaches"):
        history.add_delivery(spark.createDataFrame(stocks[0], schema), root, monday - dt.timedelta(days=1))
    noon = [dt.datetime.combine(d, dt.time(12), dt.timezone.utc) for d in days]
    sold = spark.createDataFrame([(noon[0], 1, 2), (noon[2], 1, 3), (noon[1], 2, 9), (noon[2], 2, None), (noon[0], 3, 1), (noon[0], 8, 1)],
                                 "ts timestamp, item_id long, quantity long")
    got = history.version_sales(history.versions(spark, root), sold).collect()
    assert sorted((r.product_id, r.valid_from, r.valid_to, r.price, r.units, r.revenue) for r in got) == [
        (1, days[0], days[1], 10.0, 2, 20.0), (1, days[1], None, 20.0, 3, 60.0),
        (2, days[0], days[1], 5.0, None, None), (2, days[2], None, 5.0, None, None), (3, days[0], None, None, 1, None)]


def test_backtest_counts_foreseen_purchases(spark, tmp_path):
    """A made-up shop: everyone buys 1 and 2 together early on; later one shopper who knows 1 buys 2, another buys 9."""
    def line(user, action, item):
        return f"h - - [02/Mar/2026:10:00:00 +0000] 5 {user} GET {action}?item_id={item}&quantity=1 HTTP/1.0 200 1 - s / a"
    early = [line(u, "Buy", i) for u in range(1, 5) for i in (1, 2)] + [line(8, "View", 1), line(9, "View", 3)]
    late = [line(8, "Buy", 2), line(8, "Buy", 2), line(9, "Buy", 9)]
    rows = [(i, f"web001/access-2026-03-{d}.log", v) for i, (d, v) in enumerate([("10", v) for v in early] + [("25", v) for v in late])]
    spark.createDataFrame(rows, "line_id long, log_file string, value string").write.parquet(str(tmp_path / "access_lines.parquet"))
    ratings = [(u, i, 5, dt.date(2026, 3, d)) for u in range(1, 5) for i, d in ((1, 3), (2, 3), (3, 28))]
    spark.createDataFrame(ratings, "user_id long, item_id long, rating int, rated_on date").write.parquet(str(tmp_path / "ratings.parquet"))
    low = {"min_score": 0.1, "min_pairs": 1}
    got = {r.method: tuple(r)[1:] for r in backtest.recommendation_backtest(spark, str(tmp_path), weighted=low, textbook=low).collect()}
    assert got == {"weighted": (2, 1, 1, 2, 1, 1.0, 0.5), "textbook": (2, 1, 1, 2, 1, 1.0, 0.5), "popular": (2, 2, 4, 2, 1, 0.25, 0.5)}
