"""Serving stores: where the jobs publish their tables.

Two interchangeable stores with the same small interface:

* ``FolderStore``: one Parquet folder per table under a root folder
  (a shared file system or object store path);
* ``JdbcStore``: tables in a relational database reached over JDBC.

``replace`` drops any earlier table of that name and writes the new rows;
nothing accumulates between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, name: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


class FolderStore:
    """Tables as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def replace(self, table: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table) + "/_SUCCESS")


class JdbcStore:
    """Tables in a JDBC database; connection details come from the caller."""

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def replace(self, table: str, df: DataFrame) -> None:
        df.write.jdbc(self.url, table, mode="overwrite", properties=self.properties)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.properties)

    def exists(self, table: str) -> bool:
        """True when the table can be queried (a catalog probe, no rows read)."""
        try:
            (self.spark.read.format("jdbc").option("url", self.url)
             .option("query", f"SELECT * FROM {table} WHERE 1 = 0")
             .options(**self.properties).load().schema)
            return True
        except Exception as exc:  # a missing table surfaces as an SQL error from the JDBC driver
            if "does not exist" in str(exc) or "not found" in str(exc).lower() or "SQLSyntaxError" in str(exc):
                return False
            raise


def finished_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders under ``root`` that hold a completely written table."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().getName() for status in found or [])
