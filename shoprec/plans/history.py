"""Every version of the catalogue that daily overwriting would lose, and what each version sold."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.functions import timeparse as TP
from shoprec.sources.store import finished_tables

FACTS = ["name", "price", "category"]
_CURRENT, _CLOSED = "current", "closed"
_VERSION = "product_id long, valid_from date, name string, price double, category string"


def _latest(root_days: list[str], before: str | None = None) -> str | None:
    return max((d for d in root_days if before is None or d < before), default=None)


def add_delivery(catalogue: DataFrame, root: str, day: datetime.date) -> None:
    """Add one delivery of the whole catalogue to the history under ``root``.

    Products that are new or changed start a version on ``day``; versions that
    changed or are missing end on it.  Each delivery writes tables of its own,
    the current versions last, so a stopped run is simply repeated.  A day that
    is already there changes nothing; an earlier one than the latest is refused.
    """
    spark, label = catalogue.sparkSession, day.isoformat()
    days = finished_tables(spark, f"{root}/{_CURRENT}")
    if label in days:
        return
    last = _latest(days)
    if last is not None and last > label:
        raise ValueError(f"the history already reaches {last}; {label} would rewrite it")
    before = spark.read.schema(_VERSION).parquet(f"{root}/{_CURRENT}/{last}") if last else spark.createDataFrame([], _VERSION)
    facts = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in FACTS])
    joined = catalogue.select("product_id", *FACTS).alias("new").join(
        before.alias("old"), F.col("new.product_id") == F.col("old.product_id"), "full_outer")
    kept = F.col("new.product_id").isNotNull() & F.col("old.product_id").isNotNull() & facts("new").eqNullSafe(facts("old"))
    joined.filter(F.col("old.product_id").isNotNull() & ~kept).select("old.*", F.lit(day).alias("valid_to")) \
        .write.mode("overwrite").parquet(f"{root}/{_CLOSED}/{label}")
    joined.filter(F.col("new.product_id").isNotNull()).select(
        "new.product_id", F.when(kept, F.col("old.valid_from")).otherwise(F.lit(day)).alias("valid_from"),
        *[f"new.{c}" for c in FACTS]).write.mode("overwrite").parquet(f"{root}/{_CURRENT}/{label}")


def versions(spark, root: str) -> DataFrame:
    """(product_id, valid_from, valid_to, name, price, category); ``valid_to`` is null for what still holds."""
    days = finished_tables(spark, f"{root}/{_CURRENT}")
    ended = spark.read.schema(f"{_VERSION}, valid_to date").parquet(*[f"{root}/{_CLOSED}/{d}" for d in days])
    current = spark.read.schema(_VERSION).parquet(f"{root}/{_CURRENT}/{_latest(days)}").withColumn("valid_to", F.lit(None).cast("date"))
    return ended.unionByName(current).select("product_id", "valid_from", "valid_to", *FACTS)


def version_sales(history: DataFrame, sales: DataFrame) -> DataFrame:
    """``history`` with the units and revenue that each version made at its own price (null where it sold nothing)."""
    # One row per product and day: a bestseller brings no more rows than any other product.
    daily = sales.groupBy(F.col("item_id").alias("product_id"), TP.utc_date(F.col("ts")).alias("day")).agg(
        F.sum("quantity").alias("quantity"))
    in_time = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    sold = history.join(daily, "product_id").filter(in_time).groupBy("product_id", "valid_from").agg(F.sum("quantity").alias("units"))
    return history.join(sold, ["product_id", "valid_from"], "left").select(
        "product_id", "valid_from", "valid_to", *FACTS, "units", (F.col("units") * F.col("price")).alias("revenue"))
