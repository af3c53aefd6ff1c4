"""Incremental refreshes equal a full recomputation."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shoprec.operators import neighbors as N
from shoprec.operators import similarity as S
from shoprec.operators.parsing import parse_access_lines
from shoprec.operators.preferences import weighted_ratings
from shoprec.plans import incremental as I
from shoprec.plans import latent
from shoprec.sources.store import FolderStore
from shoprec.sources.tables import SCHEMAS, read_table

from conftest import data_dir, rows_of


def test_incremental_weighted_equals_full_and_rerun_is_noop(spark):
    d = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="inc-", dir="/tmp")
    got = I.incremental_weighted_ratings(spark, d, root)
    want = weighted_ratings(parse_access_lines(read_table(spark, d, "access_lines")))
    assert rows_of(got.collect()) == rows_of(want.collect())
    again = I.incremental_weighted_ratings(spark, d, root)
    assert rows_of(again.collect()) == rows_of(want.collect())


def test_incremental_similarity_equals_full(spark):
    d = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="inc-", dir="/tmp")
    top = I.incremental_similarity_refresh(spark, d, root, min_score=0.5, min_pairs=3)
    ratings = read_table(spark, d, "ratings")
    w = weighted_ratings(parse_access_lines(read_table(spark, d, "access_lines")))
    full = S.item_similarity(ratings, w)
    stored = FolderStore(spark, f"{root}/second").read("similarity")
    a = rows_of(full.collect())
    b = rows_of(stored.select("item1", "item2", "score", "num_pairs").collect())
    assert a == b
    assert rows_of(top.collect()) == rows_of(N.top_k_neighbors(full, 0.5, 3).collect())
    assert top.count() > 0


def test_a_new_day_is_merged_into_the_stored_sums(spark):
    lines = I._lines_with_day(spark, data_dir("sf0.001"))
    days = sorted(r[0] for r in lines.select("_day").distinct().collect())
    root = tempfile.mkdtemp(prefix="inc-", dir="/tmp")
    for upto in (days[0], days[3], days[3]):
        seen = lines.filter(F.col("_day") <= F.lit(upto))
        got = I.merge_log_days(seen, root).select("user_id", "item_id", "rated")
        fresh = I.merge_log_days(seen, tempfile.mkdtemp(prefix="inc-", dir="/tmp"))
        assert rows_of(got.collect()) == rows_of(fresh.select("user_id", "item_id", "rated").collect())
    assert got.agg(F.sum("rated")).first()[0] > 0


def test_a_stopped_refresh_is_repeated_from_the_same_start(spark, tmp_path, monkeypatch):
    d, root = data_dir("sf0.001"), str(tmp_path)
    want = rows_of(I.incremental_similarity_refresh(spark, d, min_score=0.5, min_pairs=3).collect())
    write = FolderStore.replace

    def stops(store, table, df):
        if store.root.endswith("second") and table == "weighted_sums":
            raise KeyboardInterrupt
        write(store, table, df)

    monkeypatch.setattr(FolderStore, "replace", stops)
    with pytest.raises(KeyboardInterrupt):
        I.incremental_similarity_refresh(spark, d, root, min_score=0.5, min_pairs=3)
    monkeypatch.undo()
    for _ in range(2):
        assert rows_of(I.incremental_similarity_refresh(spark, d, root, min_score=0.5, min_pairs=3).collect()) == want


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (I.incremental_weighted_ratings, I.incremental_similarity_refresh, latent.als_recommendations, latent.als_item_factors):
        assert not job(spark, str(tmp_path)).collect()
