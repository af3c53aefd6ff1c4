"""File formats of the shop's inputs and exports.

* access log: plain text, one line per row;
* ratings feed: headerless UTF-8 tab-separated values;
* products, shoppers and the action log: CSV with a header, fields quoted
  when they hold a comma, quote or line break, inner quotes doubled.

Every writer replaces earlier output at its path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoprec import schemas
from shoprec.operators.render import clock_text


def read_access_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line (``value``); line breaks CR LF or LF."""
    return spark.read.text(path)


def write_access_log(lines: DataFrame, path: str) -> None:
    """Write the ``value`` column as text lines, replacing ``path``."""
    lines.select("value").write.mode("overwrite").text(path)


# Stands for a quoted empty field while a file is read; Spark would make it NULL.
EMPTY = "\x01"


def _csv_options(header: bool, sep: str = ",") -> dict:
    return {"header": str(header).lower(), "sep": sep, "quote": '"', "escape": '"',
            "nullValue": "", "emptyValue": '""', "dateFormat": "yyyy-MM-dd",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss", "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, replacing ``path``; NULL is an empty unquoted field."""
    df.write.mode("overwrite").options(**_csv_options(True)).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Headed CSV with a fixed schema.  ``multi_line`` keeps quoted line breaks
    inside one value (such files are read whole, not split)."""
    rows = (spark.read.schema(schema).options(**_csv_options(True)).option("emptyValue", EMPTY)
            .option("multiLine", str(multi_line).lower()).option("mode", "PERMISSIVE").csv(path))
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY, F.lit("")).otherwise(F.col(c)) for c in texts})


def write_ratings(df: DataFrame, path: str) -> None:
    """Headerless tab-separated ratings (user, item, rating, date), replacing ``path``."""
    (df.select("user_id", "item_id", "rating", "rated_on").write.mode("overwrite")
     .options(**_csv_options(False, "\t")).csv(path))


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Ratings feed with its fixed schema; unparsable fields become NULL."""
    return (spark.read.schema(schemas.RATINGS).options(**_csv_options(False, "\t"))
            .option("mode", "PERMISSIVE").csv(path))


def write_shoppers(df: DataFrame, path: str) -> None:
    write_csv(df.select(*[f.name for f in schemas.SHOPPERS]), path)


def read_shoppers(spark: SparkSession, path: str) -> DataFrame:
    """Shopper profiles: seven columns, multi-line addresses kept in one value."""
    return read_csv(spark, path, schemas.SHOPPERS, multi_line=True)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.PRODUCTS)


# Column names of the CSV action-log file, in file order.
ACTION_LOG_HEADER = ["ID", "Action", "Access_path", "timestamp", "preference", "ItemID"]


def write_action_log_csv(actions: DataFrame, path: str) -> None:
    """Typed action rows as the CSV action log (times as dd/MMM/yyyy:HH:mm:ss)."""
    out = actions.select(
        F.col("user_id").alias("ID"), F.col("action").alias("Action"),
        F.col("access_path").alias("Access_path"),
        clock_text(F.col("ts")).alias("timestamp"),
        F.col("rating").alias("preference"), F.col("item_id").alias("ItemID"))
    write_csv(out, path)


def read_action_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """The CSV action log as raw rows (user_id, action, access_path, ts_text, rating, item_id)."""
    raw = read_csv(spark, path, T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("action", T.StringType()),
        T.StructField("access_path", T.StringType()), T.StructField("ts_text", T.StringType()),
        T.StructField("rating", T.IntegerType()), T.StructField("item_id", T.LongType())]))
    return raw
