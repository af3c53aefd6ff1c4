"""Ingest and export jobs: read an input with its fixed schema, publish it, read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.functions.logline import strip_one_cr
from shoprec.operators.parsing import parse_access_lines, parse_action_log
from shoprec.session import scratch_path
from shoprec.sources import files
from shoprec.sources.store import FolderStore
from shoprec.sources.tables import read_table


def _store(spark, store):
    return store or FolderStore(spark, scratch_path(spark, "store"))


def ingest_access_log(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Parse every access-log line; replace the parsed logs table; return it."""
    store = _store(spark, store)
    store.replace("logs", parse_access_lines(read_table(spark, data_dir, "access_lines")))
    return store.read("logs")


def ingest_action_log(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Type the CSV action log (both time formats); replace the actions table; return it."""
    store = _store(spark, store)
    store.replace("actions", parse_action_log(read_table(spark, data_dir, "action_log")))
    return store.read("actions")


def ingest_ratings(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Publish the ratings feed unchanged as the ratings table."""
    store = _store(spark, store)
    store.replace("ratings", read_table(spark, data_dir, "ratings"))
    return store.read("ratings")


def ingest_shoppers(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Publish shopper profiles unchanged (multi-line addresses intact)."""
    store = _store(spark, store)
    store.replace("shoppers", read_table(spark, data_dir, "shoppers"))
    return store.read("shoppers")


def ingest_products(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Publish the product catalogue unchanged."""
    store = _store(spark, store)
    store.replace("products", read_table(spark, data_dir, "products"))
    return store.read("products")


def export_shoppers_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write shoppers as headed, quoted CSV and read the folder back."""
    path = path or scratch_path(spark, "shoppers-csv")
    files.write_shoppers(read_table(spark, data_dir, "shoppers"), path)
    return files.read_shoppers(spark, path)


def export_ratings_tsv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write ratings as headerless TSV and read them back with the fixed schema."""
    path = path or scratch_path(spark, "ratings-tsv")
    files.write_ratings(read_table(spark, data_dir, "ratings"), path)
    return files.read_ratings(spark, path)


def export_access_log_text(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write access lines as text (one trailing CR dropped) and read them back.

    Lines are written and read with a bare LF separator, so a carriage
    return left inside a value never splits it.
    """
    path = path or scratch_path(spark, "access-log")
    lines = read_table(spark, data_dir, "access_lines").select(strip_one_cr(F.col("value")).alias("value"))
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)
    return spark.read.option("lineSep", "\n").text(path)


# ---------------------------------------------------------------- equivalent SQL

def _sql():
    from shoprec.plans.reports import ACTIONS_SQL
    from shoprec.plans.sql_common import PARSED_LOGS_SQL
    return PARSED_LOGS_SQL, ACTIONS_SQL


INGEST_ACCESS_LOG_SQL, INGEST_ACTION_LOG_SQL = _sql()
INGEST_RATINGS_SQL = "SELECT user_id, item_id, rating, rated_on FROM ratings"
INGEST_SHOPPERS_SQL = "SELECT shopper_id, username, name, sex, address, mail, birthdate FROM shoppers"
INGEST_PRODUCTS_SQL = "SELECT product_id, name, price, category FROM products"
EXPORT_SHOPPERS_CSV_SQL = INGEST_SHOPPERS_SQL
EXPORT_RATINGS_TSV_SQL = INGEST_RATINGS_SQL
EXPORT_ACCESS_LOG_TEXT_SQL = r"SELECT regexp_replace(value, '\r$', '') AS value FROM access_lines"
