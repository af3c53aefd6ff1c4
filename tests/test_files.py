"""Readers of the shop's file formats, with both line endings (rows made up for the test)."""

import datetime as dt

import pytest

from shoprec.operators.parsing import parse_access_lines
from shoprec.sources import files


@pytest.mark.parametrize("eol", ["\n", "\r\n"])
def test_shoppers_multiline_address_is_one_row(spark, tmp_path, eol):
    text = ('ID,username,name,sex,address,mail,birthdate' + eol
            + '100001,jdoe,Jo Doe,F,"1 Main St\nSpringfield, IL 62701",jo@example.com,1980-02-03' + eol
            + '100002,amy,"Amy ""A"" Lee",,"2 Side Rd\nTown, QB 1",,' + eol)
    path = tmp_path / "users.csv"
    path.write_bytes(text.encode())
    rows = files.read_shoppers(spark, str(path)).orderBy("shopper_id").collect()
    assert len(rows) == 2
    assert rows[0].address == "1 Main St\nSpringfield, IL 62701"
    assert rows[0].birthdate == dt.date(1980, 2, 3) and rows[0].sex == "F"
    assert rows[1].name == 'Amy "A" Lee' and rows[1].sex is None and rows[1].birthdate is None


@pytest.mark.parametrize("eol", ["\n", "\r\n"])
def test_ratings_tsv_keeps_date(spark, tmp_path, eol):
    path = tmp_path / "ratings.tsv"
    path.write_bytes(("100001\t100002\t5\t1999-04-03" + eol + "100003\tx\t\t" + eol).encode())
    rows = files.read_ratings(spark, str(path)).collect()
    assert (rows[0].user_id, rows[0].item_id, rows[0].rating, rows[0].rated_on) == \
        (100001, 100002, 5, dt.date(1999, 4, 3))
    assert rows[1].item_id is None and rows[1].rating is None


@pytest.mark.parametrize("eol", ["\n", "\r\n"])
def test_text_log_line_endings(spark, tmp_path, eol):
    line = ("203.0.113.7 - - [05/Mar/2024:19:14:22 +0900] 4 100007 GET AddtoCart?item_id=100042&quantity=3 "
            "HTTP/1.0 200 5012 https://example.com/Item?id=100042 alpha /a/b.txt Mozilla/5.0 (X11)")
    path = tmp_path / "access.log"
    path.write_bytes((line + eol + eol + line + eol).encode())
    raw = files.read_access_log(spark, str(path))
    assert raw.count() == 3
    from pyspark.sql import functions as F
    parsed = parse_access_lines(raw.withColumn("line_id", F.monotonically_increasing_id()))
    assert sorted((r.item_id or 0) for r in parsed.collect()) == [0, 100042, 100042]


def test_action_log_csv_round_trip(spark, tmp_path):
    rows = [(1, "Buy", "naver", dt.datetime(2026, 3, 5, 7, 8, 9), 3, 100042),
            (2, "View ", None, None, None, None)]
    df = spark.createDataFrame(rows, "user_id bigint, action string, access_path string, "
                                     "ts timestamp_ntz, rating int, item_id bigint")
    files.write_action_log_csv(df, str(tmp_path / "log"))
    back = files.read_action_log_csv(spark, str(tmp_path / "log")).orderBy("user_id").collect()
    assert back[0].ts_text == "05/Mar/2026:07:08:09" and back[0].action == "Buy"
    assert back[1].action == "View " and back[1].ts_text is None
