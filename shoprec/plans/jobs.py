"""The scheduled jobs: daily refresh, initial load, and the load-or-refresh entry point.

Jobs write to a store (``FolderStore`` or ``JdbcStore``).  Each write
replaces the whole table, so rerunning a job on the same input leaves the
same tables.  The initial load notes in a state table that it has begun and,
after the shoppers table, that it has finished; a load stopped in between is
redone in full next time, also if an earlier one had finished.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators.parsing import parse_access_lines
from shoprec.plans.recommend import (DEFAULT_K, DEFAULT_MIN_PAIRS, DEFAULT_MIN_SCORE, parsed_logs_once,
                                     recommend)
from shoprec.session import scratch_path
from shoprec.sources import files
from shoprec.sources.store import FolderStore, path_exists
from shoprec.sources.tables import read_table

TABLES = ["recommendations", "ratings", "products", "shoppers", "logs"]
LOAD_STATE = "load_state"


def _logs(lines: DataFrame) -> DataFrame:
    """Parsed log rows from access-log lines (with or without ``line_id``); typed action rows pass as they are."""
    if "value" not in lines.columns:
        return lines.select("user_id", "action", "rating", "item_id")
    return parse_access_lines(lines, keep=tuple(c for c in ("line_id",) if c in lines.columns))


def run_refresh(lines: DataFrame, ratings: DataFrame, store, min_score: float = DEFAULT_MIN_SCORE,
                min_pairs: int = DEFAULT_MIN_PAIRS, k: int = DEFAULT_K) -> DataFrame:
    """Recompute recommendations; replace the recommendations and ratings tables."""
    return _publish(parsed_logs_once(_logs(lines)), ratings, store, min_score, min_pairs, k)


def _publish(logs: DataFrame, ratings: DataFrame, store, min_score: float, min_pairs: int, k: int) -> DataFrame:
    store.replace("recommendations", recommend(logs, ratings, min_score, min_pairs, k))
    store.replace("ratings", ratings.select("user_id", "item_id", "rating", "rated_on"))
    return store.read("recommendations")


def _note_load(spark: SparkSession, store, finished: bool) -> None:
    store.replace(LOAD_STATE, spark.range(1).select(F.lit(finished).alias("finished")))


def has_finished_load(store) -> bool:
    return store.exists("shoppers") and store.exists(LOAD_STATE) and store.read(LOAD_STATE).first()["finished"]


def run_load(lines: DataFrame, ratings: DataFrame, products: DataFrame, shoppers: DataFrame, store,
             min_score: float = DEFAULT_MIN_SCORE, min_pairs: int = DEFAULT_MIN_PAIRS,
             k: int = DEFAULT_K) -> list[str]:
    """Initial load: the refresh plus products and parsed logs, then shoppers last."""
    spark = lines.sparkSession
    _note_load(spark, store, False)
    store.replace("logs", _logs(lines))
    _publish(store.read("logs"), ratings, store, min_score, min_pairs, k)
    store.replace("products", products.select("product_id", "name", "price", "category"))
    store.replace("shoppers", shoppers.select("shopper_id", "username", "name", "sex", "address",
                                              "mail", "birthdate"))
    _note_load(spark, store, True)
    return list(TABLES)


def table_counts(spark: SparkSession, store, written: list[str] | None = None) -> DataFrame:
    """Row count per store table (NULL when absent), and whether this run wrote it."""
    parts = []
    for name in TABLES:
        flag = F.lit(None if written is None else name in written).cast("boolean").alias("written")
        if store.exists(name):
            counted = store.read(name).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            counted = spark.range(1).select(F.lit(None).cast("bigint").alias("row_count"))
        parts.append(counted.select(F.lit(name).alias("table_name"), flag, "row_count"))
    return reduce(DataFrame.unionByName, parts)


def run_load_or_refresh(spark: SparkSession, lines: DataFrame, ratings: DataFrame, products: DataFrame,
                        shoppers: DataFrame, store, min_score: float = DEFAULT_MIN_SCORE,
                        min_pairs: int = DEFAULT_MIN_PAIRS, k: int = DEFAULT_K) -> DataFrame:
    """Initial load when the store has no finished load, else the daily refresh."""
    if has_finished_load(store):
        run_refresh(lines, ratings, store, min_score, min_pairs, k)
        written = ["recommendations", "ratings"]
    else:
        written = run_load(lines, ratings, products, shoppers, store, min_score, min_pairs, k)
    return table_counts(spark, store, written)


def read_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(log rows, ratings) from the files of one delivery.

    ``folder`` holds ``ratings`` (tab-separated) and either ``access_log``
    (text lines) or, as in a first delivery, ``action_log`` (CSV).
    """
    root = folder.rstrip("/")
    if path_exists(spark, f"{root}/access_log"):
        return files.read_access_log(spark, f"{root}/access_log"), files.read_ratings(spark, f"{root}/ratings")
    return files.read_action_log_csv(spark, f"{root}/action_log"), files.read_ratings(spark, f"{root}/ratings")


def load_then_refresh(spark: SparkSession, first: str, daily: str, store, min_score: float = DEFAULT_MIN_SCORE,
                      min_pairs: int = DEFAULT_MIN_PAIRS, k: int = DEFAULT_K) -> DataFrame:
    """Initial load from the files in ``first``, then a refresh from those in ``daily``.

    ``first`` also holds ``products`` and ``shoppers`` (CSV).  Returns
    (table_name, row_count, times_written) for each table of the store.
    """
    root = first.rstrip("/")
    loaded = run_load(*read_feeds(spark, first), files.read_products(spark, f"{root}/products"),
                      files.read_shoppers(spark, f"{root}/shoppers"), store, min_score, min_pairs, k)
    run_refresh(*read_feeds(spark, daily), store, min_score, min_pairs, k)
    again = F.col("table_name").isin("recommendations", "ratings")
    return table_counts(spark, store, loaded).select(
        "table_name", "row_count", F.when(again, F.lit(2)).otherwise(F.lit(1)).alias("times_written"))


# ---------------------------------------------------------------- queries

def _inputs(spark, data_dir):
    return (read_table(spark, data_dir, "access_lines"), read_table(spark, data_dir, "ratings"),
            read_table(spark, data_dir, "products"), read_table(spark, data_dir, "shoppers"))


def daily_refresh(spark: SparkSession, data_dir: str, store=None, min_score: float = DEFAULT_MIN_SCORE,
                  min_pairs: int = DEFAULT_MIN_PAIRS, k: int = DEFAULT_K) -> DataFrame:
    """Daily refresh into ``store`` (a new folder store by default); returns the rows written."""
    store = store or FolderStore(spark, scratch_path(spark, "store"))
    lines, ratings, _, _ = _inputs(spark, data_dir)
    return run_refresh(lines, ratings, store, min_score, min_pairs, k)


def initial_load(spark: SparkSession, data_dir: str, store=None, min_score: float = DEFAULT_MIN_SCORE,
                 min_pairs: int = DEFAULT_MIN_PAIRS, k: int = DEFAULT_K) -> DataFrame:
    """First-run load of all five tables; returns (table_name, row_count)."""
    store = store or FolderStore(spark, scratch_path(spark, "store"))
    written = run_load(*_inputs(spark, data_dir), store, min_score, min_pairs, k)
    return table_counts(spark, store, written).select("table_name", "row_count")


def load_or_refresh(spark: SparkSession, data_dir: str, store=None, min_score: float = DEFAULT_MIN_SCORE,
                    min_pairs: int = DEFAULT_MIN_PAIRS, k: int = DEFAULT_K) -> DataFrame:
    """Daily entry point; returns (table_name, written, row_count)."""
    store = store or FolderStore(spark, scratch_path(spark, "store"))
    return run_load_or_refresh(spark, *_inputs(spark, data_dir), store, min_score, min_pairs, k)


# ---------------------------------------------------------------- equivalent SQL

def _count_sql(name: str, source: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({source})"


def _initial_load_sql() -> str:
    from shoprec.plans import recommend as R
    from shoprec.plans.sql_common import PARSED_LOGS_SQL
    return " UNION ALL ".join([
        _count_sql("recommendations", R.RECOMMEND_FOR_LOG_ROWS_SQL),
        _count_sql("ratings", "SELECT * FROM ratings"),
        _count_sql("products", "SELECT * FROM products"),
        _count_sql("shoppers", "SELECT * FROM shoppers"),
        _count_sql("logs", PARSED_LOGS_SQL)])


INITIAL_LOAD_SQL = _initial_load_sql()
LOAD_OR_REFRESH_SQL = f"SELECT table_name, true AS written, row_count FROM ({INITIAL_LOAD_SQL})"


def _daily_refresh_sql() -> str:
    from shoprec.plans import recommend as R
    return R.RECOMMEND_FOR_LOG_ROWS_SQL


DAILY_REFRESH_SQL = _daily_refresh_sql()
