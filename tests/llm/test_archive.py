"""The page archive: records come back as they went in, each payload is stored once, damage is noticed."""

import gzip
import hashlib
import os

import pytest

from shoprec.llm import warc

LONG = "é" * 60  # 120 bytes
# Invented pages; one address tries to smuggle in a header line.
PAGES = [(3, "http://a.example/3", LONG), (1, "http://a.example/1\r\nWARC-Type: revisit", LONG), (7, None, LONG), (2, "u", "short"),
         (4, "u", "short"), (5, "u", None), (6, "u", ""), (8, "u", "WARC/1.1\r\n\r\nWARC-Type: revisit\r\n" * 9)]
SCHEMA = "page_id long, url string, html string"


def records(spark, path):
    return {r.key: r for r in warc.read_archive(spark, str(path)).collect()}


def test_records_round_trip(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(PAGES, SCHEMA), path, date="2026-03-02T00:00:00Z")
    got = records(spark, path)
    for page, _, html in PAGES:
        body = (html or "").encode()
        assert bytes(got[page].payload) == body and got[page].payload_bytes == len(body)
        assert got[page].payload_digest == hashlib.sha256(body).hexdigest()
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {3: 1, 7: 1}
    assert spark.read.parquet(f"{path}/payloads").count() == 4


def test_exported_files_hold_the_records(spark, tmp_path):
    path, out = str(tmp_path / "archive"), str(tmp_path / "warc")
    warc.write_archive(spark.createDataFrame(PAGES, SCHEMA), path)
    warc.export_warc(warc.read_archive(spark, path), out, records_per_file=3)
    found = {}
    for name in os.listdir(out):
        data = gzip.open(f"{out}/{name}").read() if name.endswith(".gz") else b""
        while data:
            head, data = data.split(b"\r\n\r\n", 1)
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            size = int(fields["Content-Length"])
            found[fields["WARC-Record-ID"]] = fields["WARC-Type"], data[:size].split(b"\r\n\r\n", 1)[1]
            assert data[size:size + 4] == b"\r\n\r\n"
            data = data[size + 4:]
    assert len(found) == len(PAGES)
    assert found["<urn:page:8>"] == ("response", PAGES[-1][2].encode())
    assert found["<urn:page:3>"] == ("revisit", b"")


def test_damaged_payload_is_noticed(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(PAGES[:1], SCHEMA), path)
    kept = spark.read.parquet(f"{path}/payloads").selectExpr("digest", "cast('other' as binary) payload", "first").toPandas()
    spark.createDataFrame(kept).write.mode("overwrite").parquet(f"{path}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, path).collect()


def test_odd_tables(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert not records(spark, tmp_path / "none")
    odd = spark.createDataFrame([(None, "u", LONG, 1), (None, "u", LONG, 2), (2, "u", LONG, 3), (2, "u", LONG, 4)],
                                f"{SCHEMA}, digest int")
    warc.write_archive(odd, str(tmp_path / "odd"))
    got = warc.read_archive(spark, str(tmp_path / "odd")).collect()
    assert sorted((r.key or 0, r.record_type, r.refers_to) for r in got) == [
        (0, "revisit", 2), (0, "revisit", 2), (2, "response", None), (2, "response", None)]
