"""Cart reminders and search outcomes: against SQL, on known lines, and over stops between deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoprec.sources.tables import read_table
from shoprec.streaming import follow_ups as S
from shoprec.streaming.access_log import read_lines_stream

from conftest import assert_same, data_dir, duck

LINES = "line_id long, log_file string, value string"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["stream_cart_reminders", "stream_search_outcomes"])
def test_stream_matches_sql(spark, folder, name):
    d = data_dir(folder)
    assert_same(getattr(S, name)(spark, d), duck(d), getattr(S, name.upper() + "_SQL"))


def line(day, hour, user, request):
    return f"host - - [{day:02d}/Mar/2026:{hour:02d}:00:00 +0000] 5 {user} GET {request} HTTP/1.0 200 10 - server / agent"


def at(day, hour):
    return dt.datetime(2026, 3, day, hour)


def land(spark, path, start, values):
    rows = [(start + i, "web001/access-2026-03-02.log", v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(path)


def test_each_reminder_is_sent_once_over_stops(spark, tmp_path):
    """Made-up carts: one bought at the last moment, one carted again, one left; a purchase arrives three days late."""
    path, out = str(tmp_path / "lines"), str(tmp_path / "out")
    follow = lambda: S.remind_carts(read_lines_stream(spark, path, max_files=1), out, str(tmp_path / "ck"))
    now = lambda: sorted((r.user_id, r.item_id, r.carted_at, r.remind_at)
                         for r in S.cart_reminders(spark, out, str(tmp_path / "ck")).collect())
    cart, buy = "AddtoCart?item_id=7&quantity=1", "Buy?item_id=7&quantity=1"
    land(spark, path, 0, [line(2, 10, 1, cart), line(3, 10, 1, buy), line(2, 10, 2, cart), line(3, 9, 2, cart),
                          line(2, 10, 3, cart), line(2, 10, 3, cart), line(2, 10, 4, cart)])
    follow()
    waits = [(u, 7, at(d, h), at(d + 1, h)) for u, d, h in ((2, 3, 9), (3, 2, 10), (4, 2, 10))]
    assert now() == waits
    land(spark, path, 10, [line(6, 8, 9, "View?item_id=1&quantity=1"), line(2, 20, 4, buy)])
    follow()
    assert now() == [waits[0], waits[1]]
    land(spark, path, 20, [line(20, 8, 5, cart)])
    follow()
    land(spark, path, 30, [line(28, 8, 5, cart)])
    follow()
    assert now() == [*waits[:2], (5, 7, at(20, 8), at(21, 8)), (5, 7, at(28, 8), at(29, 8))]
    sent = spark.read.parquet(out).filter(F.col("answered_at").isNull())
    assert sent.count() == sent.distinct().count() >= 2


def test_each_line_is_split_once(spark):
    lines = read_table(spark, data_dir("odd"), "access_lines")
    carts = S.timed_events(lines, (F.col("action") == "AddtoCart") & F.col("item_id").isNotNull(), "item_id")
    plan = carts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_searches_in_two_deliveries_match_one(spark, tmp_path):
    lines, products = read_table(spark, data_dir("odd"), "access_lines"), read_table(spark, data_dir("odd"), "products")
    path, out, state = (str(tmp_path / n) for n in ("lines", "out", "ck"))
    half = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    for part in (F.col("line_id") <= half, F.col("line_id") > half):
        lines.filter(part).coalesce(1).write.mode("append").parquet(path)
        S.follow_searches(read_lines_stream(spark, path), products, out, state)
    got = {(r.user_id, r.category, r.searched_at): (r.bought_at, r.item_id) for r in S.search_outcomes(spark, out, state).collect()}
    whole = S.stream_search_outcomes(spark, data_dir("odd")).collect()
    want = {(r.user_id, r.category, r.searched_at): (r.bought_at, r.item_id) for r in whole}
    assert set(got) <= set(want) and len(got) >= 0.99 * len(want)  # only lines over four days late may be missing
    assert sum(got[k] != want[k] for k in got) <= 0.01 * len(got)
