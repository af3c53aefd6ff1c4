"""Reports compared with their SQL statements on the odd-rows tables."""

import pytest

from shoprec.plans import reports as P

from conftest import assert_same, data_dir, duck

NAMES = ["parse_access_events", "actions_by_access_path", "searched_categories", "category_interest",
         "item_action_funnel", "hourly_traffic", "status_by_server", "browser_share",
         "daily_active_shoppers", "item_rating_summary", "top_items_per_category",
         "activity_by_demographics", "shopper_sessions", "repeated_lines_report", "late_lines_report",
         "render_access_log", "lookup_category", "logs_to_ratings", "dangling_key_report"]


@pytest.fixture(scope="module")
def odd():
    d = data_dir("odd")
    return d, duck(d)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, odd, name):
    d, con = odd
    assert_same(getattr(P, name)(spark, d), con, getattr(P, name.upper() + "_SQL"))


def test_sessions_split_only_beyond_gap(spark):
    from datetime import datetime, timedelta
    from shoprec.operators.reports import sessions
    base = datetime(2024, 1, 1, 10, 0, 0)
    rows = [(1, base, 5, "View"), (1, base + timedelta(minutes=30), 6, "Buy"),
            (1, base + timedelta(minutes=60, seconds=1), 5, "View"), (2, base, None, None)]
    df = spark.createDataFrame(rows, "user_id bigint, ts timestamp, item_id bigint, action string")
    got = sorted((r.user_id, r.lines, r.items, r.bought) for r in sessions(df).collect())
    assert got == [(1, 1, 1, False), (1, 2, 2, True), (2, 1, 0, False)]


def test_sessions_across_buckets(spark):
    from datetime import datetime, timedelta
    from shoprec.operators.reports import sessions
    base = datetime(2024, 1, 1, 9, 50, 0)
    # one session spanning several hour buckets, then a gap, then a late-night session over midnight
    times = [base + timedelta(minutes=20 * i) for i in range(10)]
    times += [times[-1] + timedelta(minutes=31)]
    times += [datetime(2024, 1, 1, 23, 45), datetime(2024, 1, 2, 0, 10), datetime(2024, 1, 2, 0, 10)]
    rows = [(7, t, i % 3, "View") for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "user_id bigint, ts timestamp, item_id bigint, action string")
    got = sorted((r.session_start, r.lines) for r in sessions(df, bucket_seconds=3600).collect())
    assert got == [(times[0], 10), (times[10], 1), (datetime(2024, 1, 1, 23, 45), 3)]
    tiny = sorted((r.session_start, r.lines) for r in sessions(df, bucket_seconds=60).collect())
    assert tiny == got
