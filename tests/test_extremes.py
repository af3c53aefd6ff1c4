"""Very large numbers, session time zones, empty strings and interrupted loads."""

import tempfile

import pytest

from shoprec import schemas
from shoprec.operators import similarity as S
from shoprec.operators.render import clock_text
from shoprec.plans import jobs
from shoprec.sources import files
from shoprec.sources.store import FolderStore
from shoprec.sources.tables import read_table

from conftest import data_dir


def test_largest_ratings_do_not_overflow(spark):
    top = 2_147_483_647
    ratings = spark.createDataFrame([(u, i, top, None) for u in (1, 2, 3) for i in (10, 11)],
                                    "user_id long, item_id long, rating int, rated_on date")
    row, = S.textbook_item_cosine(ratings).collect()
    assert row.score == pytest.approx(1.0) and row.num_pairs == 3
    weighted = spark.createDataFrame([(u, i, float(top)) for u in (1, 2, 3) for i in (10, 11)],
                                     "user_id long, item_id long, weighted_rating double")
    row, = S.item_similarity(ratings, weighted).collect()
    assert row.score == pytest.approx(1.0) and row.num_pairs == 27


def test_pair_count_beyond_bigint_is_published_as_the_largest(spark):
    counts = spark.createDataFrame([(10, 11, 10 ** 6, 1)], "item1 long, item2 long, pair_rows long, shoppers long")
    stats = spark.createDataFrame([(10, 0.5, 10 ** 7), (11, 0.5, 10 ** 7)], "item_id long, h double, m long")
    assert S.score_pairs(counts, stats).first()["num_pairs"] == (1 << 63) - 1


def test_clock_text_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        row = spark.sql("select timestamp_ntz'2026-03-29 02:30:05' as t").select(clock_text("t").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.t == "29/Mar/2026:02:30:05"


def test_csv_keeps_empty_strings_apart_from_null(spark):
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/shoppers"
    given = spark.createDataFrame([(1, "", None, "M", "a\n\"b\", c", "", None)], schemas.SHOPPERS)
    files.write_shoppers(given, path)
    assert files.read_shoppers(spark, path).collect() == given.collect()


class StoppingStore(FolderStore):
    """A store whose write of one table fails, as if the job was stopped there."""

    def replace(self, table, df):
        if table == "products":
            raise RuntimeError("stopped")
        super().replace(table, df)


def test_reload_stopped_midway_is_redone_in_full(spark):
    inputs = [read_table(spark, data_dir("sf0.001"), t) for t in ("access_lines", "ratings", "products", "shoppers")]
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    jobs.run_load(*inputs, FolderStore(spark, root))
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.run_load(*inputs, StoppingStore(spark, root))
    result = jobs.run_load_or_refresh(spark, *inputs, FolderStore(spark, root)).collect()
    assert all(r.written for r in result)
