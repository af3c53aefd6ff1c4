"""Scheduled jobs against a folder store; ingest and export round trips."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shoprec.plans import ingest, jobs, synth
from shoprec.plans.recommend import recommend_for_log_rows
from shoprec.sources import files
from shoprec.sources.store import FolderStore
from shoprec.sources.tables import read_table

from conftest import data_dir, rows_of


def new_store(spark):
    return FolderStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


def counts(df):
    return {r.table_name: (r.written, r.row_count) for r in df.collect()}


def test_load_then_refresh(spark):
    d = data_dir("sf0.001")
    store = new_store(spark)
    first = counts(jobs.load_or_refresh(spark, d, store, min_score=0.5, min_pairs=3))
    assert all(w for w, _ in first.values())
    n_ratings = read_table(spark, d, "ratings").count()
    assert first["ratings"][1] == n_ratings
    assert first["logs"][1] == read_table(spark, d, "access_lines").count()
    assert first["recommendations"][1] == recommend_for_log_rows(spark, d, 0.5, 3).count() > 0
    second = counts(jobs.load_or_refresh(spark, d, store, min_score=0.5, min_pairs=3))
    assert {t for t, (w, _) in second.items() if w} == {"recommendations", "ratings"}
    assert {t: n for t, (_, n) in second.items()} == {t: n for t, (_, n) in first.items()}


def test_interrupted_load_is_redone(spark):
    d = data_dir("sf0.001")
    store = new_store(spark)
    lines, ratings, products, _ = jobs._inputs(spark, d)
    jobs.run_refresh(lines, ratings, store)
    store.replace("products", products)
    assert not store.exists("shoppers")
    result = counts(jobs.load_or_refresh(spark, d, store))
    assert all(w for w, _ in result.values())
    assert result["shoppers"][1] == read_table(spark, d, "shoppers").count()


def test_jobs_run_from_generated_files(spark):
    d = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="shop-files-", dir="/tmp")
    sizes = {"products": 30, "shoppers": 40, "action_log": 300, "ratings": 2000, "access_log": 200}
    synth.generate_first_run_inputs(spark, d, f"{folder}/first", sizes)
    synth.generate_daily_inputs(spark, d, f"{folder}/daily", sizes | {"ratings": 1500})
    store = new_store(spark)
    got = {r.table_name: (r.row_count, r.times_written) for r in jobs.load_then_refresh(
        spark, f"{folder}/first", f"{folder}/daily", store, min_score=0.1, min_pairs=1).collect()}
    assert got.pop("recommendations")[1] == 2
    assert got == {"ratings": (1500, 2), "products": (30, 1), "shoppers": (40, 1), "logs": (300, 1)}
    assert jobs.has_finished_load(store)


def test_jobs_give_the_same_from_files_and_tables(spark):
    d = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="shop-files-", dir="/tmp")
    lines, ratings, products, shoppers = jobs._inputs(spark, d)
    files.write_access_log(lines, f"{folder}/access_log")
    files.write_ratings(ratings, f"{folder}/ratings")
    files.write_csv(products, f"{folder}/products")
    files.write_shoppers(shoppers, f"{folder}/shoppers")
    from_files, from_tables = new_store(spark), new_store(spark)
    jobs.load_then_refresh(spark, folder, folder, from_files, min_score=0.5, min_pairs=3)
    jobs.run_load(lines, ratings, products, shoppers, from_tables, min_score=0.5, min_pairs=3)
    for name in jobs.TABLES:
        want = from_tables.read(name).drop("line_id")
        assert rows_of(from_files.read(name).select(*want.columns).collect()) == rows_of(want.collect()), name


def test_daily_refresh_replaces_not_appends(spark):
    d = data_dir("sf0.001")
    store = new_store(spark)
    a = rows_of(jobs.daily_refresh(spark, d, store, min_score=0.5, min_pairs=3).collect())
    b = rows_of(jobs.daily_refresh(spark, d, store, min_score=0.5, min_pairs=3).collect())
    assert a == b and len(a) > 0
    assert store.read("ratings").count() == read_table(spark, d, "ratings").count()


@pytest.mark.parametrize("name,table", [("export_shoppers_csv", "shoppers"),
                                        ("export_ratings_tsv", "ratings"),
                                        ("ingest_products", "products")])
def test_round_trips_equal_input(spark, name, table):
    d = data_dir("odd")
    back = getattr(ingest, name)(spark, d)
    original = read_table(spark, d, table)
    assert back.schema == original.schema or [f.dataType for f in back.schema] == \
        [f.dataType for f in original.schema]
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_access_log_text_round_trip(spark):
    d = data_dir("odd")
    back = ingest.export_access_log_text(spark, d)
    want = read_table(spark, d, "access_lines").select(
        F.regexp_replace("value", r"\r\z", "").alias("value"))
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0
