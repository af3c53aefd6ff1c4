"""Reading the input tables of a data folder (one Parquet file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoprec import schemas

SCHEMAS = {
    "products": schemas.PRODUCTS,
    "shoppers": schemas.SHOPPERS,
    "ratings": schemas.RATINGS,
    "action_log": schemas.ACTION_LOG,
    "access_lines": schemas.ACCESS_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table with its fixed schema (no inference).

    Column pruning and filters applied later reach the Parquet scan.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
