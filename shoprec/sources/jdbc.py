"""Publishing tables to a relational serving database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               max_connections: int | None = None, batch_size: int = 10_000) -> None:
    """Replace ``table`` with the rows of ``df`` (drop and recreate; nothing merges).

    Each partition writes over its own connection in batches; pass
    ``max_connections`` to cap how many write at once, since a serving
    database rarely takes one connection per executor core.  Connection
    address and credentials always come from the caller.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out = df.coalesce(max_connections) if max_connections else df
    out.write.jdbc(url, table, mode="overwrite", properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def publish_products(spark: SparkSession, products: DataFrame, url: str, table: str,
                     properties: dict | None = None) -> DataFrame:
    """Replace a database table with the catalogue and return it as read back."""
    write_jdbc(products, url, table, properties)
    return read_jdbc(spark, url, table, properties).select("product_id", "name", "price", "category")
