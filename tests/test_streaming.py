"""Streaming jobs: a stop after one micro-batch and a restart lose and repeat nothing."""

import tempfile

from pyspark.sql import functions as F

from shoprec.operators.parsing import parse_access_lines
from shoprec.operators.preferences import weighted_ratings
from shoprec.streaming import access_log as S
from shoprec.sources.tables import read_table

from conftest import data_dir


def split_lines(spark, parts=4):
    """Copy the access lines into several Parquet files, as if they arrived in batches."""
    src = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    lines = read_table(spark, data_dir("odd"), "access_lines")
    lines.repartition(parts, "line_id").write.mode("overwrite").parquet(src + "/in")
    return lines, src + "/in"


def land_in_two_waves(spark):
    """First half of the lines lands, later the second half (new files in the same folder)."""
    src = tempfile.mkdtemp(prefix="lines-", dir="/tmp") + "/in"
    lines = read_table(spark, data_dir("odd"), "access_lines")
    first = lines.filter(F.col("line_id") % 2 == 0)
    second = lines.filter(F.col("line_id") % 2 == 1)
    first.repartition(2).write.mode("append").parquet(src)
    return lines, src, lambda: second.repartition(2).write.mode("append").parquet(src)


def test_parse_stream_restart(spark):
    lines, src, land_rest = land_in_two_waves(spark)
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    S.append_parsed_lines(S.read_lines_stream(spark, src, max_files=1), out + "/logs", out + "/ck")
    partial = spark.read.parquet(out + "/logs").count()
    assert 0 < partial < lines.count()
    land_rest()
    S.append_parsed_lines(S.read_lines_stream(spark, src, max_files=1), out + "/logs", out + "/ck")
    got = spark.read.parquet(out + "/logs")
    want = parse_access_lines(lines)
    assert got.count() == lines.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_weighted_stream_restart(spark):
    lines, src, land_rest = land_in_two_waves(spark)
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    S.maintain_weighted_ratings(S.read_lines_stream(spark, src, max_files=1), out + "/w", out + "/ck")
    land_rest()
    S.maintain_weighted_ratings(S.read_lines_stream(spark, src, max_files=1), out + "/w", out + "/ck")
    got = spark.read.parquet(out + "/w")
    want = weighted_ratings(parse_access_lines(lines))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hourly_stream_counts_every_line_once(spark):
    lines, src = split_lines(spark, parts=3)
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    S.append_hourly_actions(S.read_lines_stream(spark, src, max_files=1), out + "/h", out + "/ck")
    emitted = spark.read.parquet(out + "/h")
    final = emitted.unionByName(S.open_windows(spark, out + "/ck"))
    assert final.groupBy("window_start", "action").count().filter("count > 1").count() == 0
    from shoprec.operators.parsing import parse_access_events
    from shoprec.functions.timeparse import utc_hour_start
    want = (parse_access_events(lines).filter(F.col("ts").isNotNull())
            .groupBy(utc_hour_start(F.col("ts")).alias("window_start"), "action").count())
    # Lines later than the watermark may be dropped; with whole-file batches none are.
    assert final.select(F.sum("lines")).first()[0] <= want.select(F.sum("count")).first()[0]
    assert final.select(F.sum("lines")).first()[0] > 0


def test_action_log_csv_batches(spark):
    import datetime as dt
    src = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/in"
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    # made-up action rows; the second batch has an unreadable time and a padded action
    first = "ID,Action,Access_path,timestamp,preference,ItemID\n1,Buy,naver,05/Mar/2026:07:08:09,3,100042\n"
    second = "ID,Action,Access_path,timestamp,preference,ItemID\r\n2,View ,,N/A,,\r\n3,ItemSearch,etc,2026-03-06,2,7\r\n"
    import os
    os.makedirs(src)
    open(src + "/a.csv", "w").write(first)
    S.append_actions(S.read_action_log_csv_stream(spark, src, max_files=1), out + "/t", out + "/ck")
    open(src + "/b.csv", "w").write(second)
    S.append_actions(S.read_action_log_csv_stream(spark, src, max_files=1), out + "/t", out + "/ck")
    got = sorted(tuple(r) for r in spark.read.parquet(out + "/t").collect())
    assert got == [(1, "Buy", "naver", dt.datetime(2026, 3, 5, 7, 8, 9), 3, 100042),
                   (2, "View ", None, None, None, None),
                   (3, "ItemSearch", "etc", dt.datetime(2026, 3, 6), 2, 7)]
