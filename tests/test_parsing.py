"""Access-log and action-log parsing on hand-written lines (made up for the test)."""

from datetime import datetime

from shoprec.operators.parsing import parse_access_events, parse_access_lines, parse_action_log
from shoprec.operators.render import render_lines

LINES = [
    (1, "203.0.113.7 - - [05/Mar/2024:19:14:22 +0900] 4 100007 GET AddtoCart?item_id=100042&quantity=3 "
        "HTTP/1.0 200 5012 https://example.com/Item?id=100042 alpha /a/b.txt Mozilla/5.0 (X11; Linux x86_64)"),
    (2, "203.0.113.8 - - [06/Mar/2024:08:00:00 +0000] 3 100008 GET search?q=Toys HTTP/1.0 200 4987 "
        "https://example.com/Item?id=100043 beta /c.csv Opera/9.80 (X11)"),
    (3, "203.0.113.9 - - [07/Mar/2024:05:08:24 +0000] 1 ID POST Buy?item_id=ID&quantity=1 HTTP/1.0 404 5040 "
        "https://example.com/Item?id=ID gamma /d.js Mozilla/5.0"),
    (4, "truncated line"),
    (5, ""),
    (6, "203.0.113.10 - - [08/Mar/2024:10:00:00 +0000] 5 100009 GET /Buy?item_id=100044 HTTP/1.0 200 5000 "
        "https://example.com/ alpha /e.txt Mozilla/5.0"),
    (7, "10.0.0.1 - - [31/Feb/2024:10:00:00 +0000] 5 100010 GET View?item_id=&item_id=77&page=2 HTTP/1.0 "
        "500 50 r s p agent\r"),
    (8, "10.0.0.1 - - [01/Mar/2024:10:00:00 -0500] -2 99999999999999999999 GET Buy?item_id=5 HTTP/1.0 200 1 r s p"),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "line_id bigint, value string")


def test_parse_access_lines(spark):
    got = {r.line_id: (r.user_id, r.action, r.rating, r.item_id)
           for r in parse_access_lines(lines_df(spark)).collect()}
    assert got[1] == (100007, "AddtoCart", 4, 100042)
    assert got[2] == (100008, "search", 3, None)
    assert got[3] == (None, "Buy", 1, None)
    assert got[4] == (None, None, None, None)
    assert got[5] == (None, None, None, None)
    assert got[6] == (100009, "", 5, 100044)
    assert got[7] == (100010, "View", 5, 77)
    assert got[8] == (None, "Buy", -2, 5)


def test_parse_access_events(spark):
    ev = {r.line_id: r for r in parse_access_events(lines_df(spark)).collect()}
    one = ev[1]
    assert one.host == "203.0.113.7" and one.method == "GET" and one.quantity == 3
    assert one.local_ts == datetime(2024, 3, 5, 19, 14, 22)
    assert one.utc_offset == "+0900"
    assert one.status == 200 and one.bytes == 5012 and one.server == "alpha"
    assert one.user_agent == "Mozilla/5.0 (X11; Linux x86_64)"
    assert ev[2].category == "Toys" and ev[2].item_id is None
    assert ev[7].ts is None and ev[7].local_ts is None and ev[7].utc_offset is None
    assert ev[7].user_agent == "agent"
    assert ev[8].user_agent is None and ev[8].utc_offset == "-0500"
    assert ev[4].host == "truncated" and ev[4].ts is None


def test_event_time_is_zone_independent(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = parse_access_events(lines_df(spark)).filter("line_id = 1").select(
            "local_ts", __import__("pyspark.sql.functions", fromlist=["x"]).unix_seconds("ts").alias("e")).first()
        assert row.e == int(datetime(2024, 3, 5, 10, 14, 22).timestamp() - datetime(1970, 1, 1).timestamp())
        assert row.local_ts == datetime(2024, 3, 5, 19, 14, 22)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_render_round_trip(spark):
    ev = parse_access_events(lines_df(spark))
    rendered = {r.line_id: r.value for r in render_lines(ev).collect()}
    assert rendered[1] == LINES[0][1]
    assert rendered[2] == LINES[1][1]
    assert 3 not in rendered and 7 not in rendered


def test_action_log_times(spark):
    rows = [(1, "Buy", "web", t, 3, 5) for t in
            ["05/Mar/2024:19:14:22", "2024-03-05", "31/Feb/2024:10:00:00", "2024-13-01", "N/A", "", None]]
    df = spark.createDataFrame(rows, "user_id bigint, action string, access_path string, ts_text string, "
                                     "rating int, item_id bigint")
    got = [r.ts for r in parse_action_log(df).collect()]
    assert got == [datetime(2024, 3, 5, 19, 14, 22), datetime(2024, 3, 5), None, None, None, None, None]
