"""Reports for operations and audience dashboards, answered from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprec.functions import timeparse as TP
from shoprec.operators.parsing import parse_access_events
from shoprec.plans.daily import add_new_days
from shoprec.session import scratch_path
from shoprec.sources.tables import read_table

SKETCH_BITS = 13  # 8,192 registers: a standard error of 1.2 %


def error_bursts(hours: DataFrame, weight: int = 25, threshold: int = 50) -> DataFrame:
    """Stretches in which a server failed more often than one request in ``weight``.

    ``hours`` has one row per (server, hour) with lines and errors.  Every hour
    adds ``weight * errors - lines`` to the server's level, which never falls
    below 0.  A stretch lasts while the level is above 0; those that reach
    ``threshold`` are returned up to their peak.
    """
    by_hour = Window.partitionBy("server").orderBy("hour")
    so_far = by_hour.rowsBetween(Window.unboundedPreceding, 0)
    # The level is the running sum less its lowest point so far (0 at most).
    total = hours.withColumn("total", F.sum(weight * F.col("errors") - F.col("lines")).over(so_far))
    level = total.withColumn("level", F.col("total") - F.least(F.lit(0), F.min("total").over(so_far)))
    stretch = level.withColumn("stretch", F.count_if(F.col("level") == 0).over(so_far)).filter("level > 0")
    peak = Window.partitionBy("server", "stretch")
    reached = stretch.withColumn("peak", F.max("level").over(peak)).withColumn(
        "burst_end", F.min(F.when(F.col("level") == F.col("peak"), F.col("hour"))).over(peak))
    return (reached.filter((F.col("peak") >= threshold) & (F.col("hour") <= F.col("burst_end")))
            .groupBy("server", "stretch", "burst_end", "peak")
            .agg(F.min("hour").alias("burst_start"), F.sum("lines").alias("lines"), F.sum("errors").alias("errors"))
            .select("server", "burst_start", "burst_end", "peak", "lines", "errors"))


def server_hours(lines: DataFrame, path: str) -> DataFrame:
    """Lines and errors per server and UTC hour; days that ``path`` lacks are added first.

    Late lines arrive under a later day but count in their own hour.
    """
    def summarise(new: DataFrame) -> DataFrame:
        events = parse_access_events(new, keep=("arrival",)).filter(F.col("ts").isNotNull() & F.col("server").isNotNull())
        return events.groupBy("arrival", "server", TP.utc_hour_start(F.col("ts")).alias("hour")).agg(
            F.count("*").alias("lines"), F.count_if(F.col("status") == 500).alias("errors"))

    return add_new_days(lines, path, summarise).groupBy("server", "hour").agg(
        F.sum("lines").alias("lines"), F.sum("errors").alias("errors"))


def server_error_bursts(spark: SparkSession, data_dir: str, path: str | None = None, weight: int = 25,
                        threshold: int = 50) -> DataFrame:
    """When each server began to fail more often than usual, when it was worst, and how badly."""
    hours = server_hours(read_table(spark, data_dir, "access_lines"), path or scratch_path(spark, "server-hours"))
    return error_bursts(hours, weight, threshold)


def visitor_days(lines: DataFrame, products: DataFrame, path: str) -> DataFrame:
    """Lines and a sketch of the shoppers per event day, server and category; new arrival days are added first."""
    tidy = lambda c: F.lower(F.trim(c))
    kinds = products.select(F.col("product_id").alias("item_id"), tidy("category").alias("of_product"))

    def summarise(new: DataFrame) -> DataFrame:
        events = parse_access_events(new, keep=("arrival",)).filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
        return (events.select("arrival", "ts", "user_id", "server", "item_id", tidy("category").alias("searched"))
                .join(kinds, "item_id", "left")
                .groupBy("arrival", TP.utc_date(F.col("ts")).alias("day"), "server", F.coalesce("searched", "of_product").alias("category"))
                .agg(F.count("*").alias("lines"), F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("shoppers")))

    return add_new_days(lines, path, summarise)


def visitor_cube(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Lines and estimated distinct shoppers for every mix of server, category and period.

    A column that is not split is null and its ``by_`` flag false.  Weeks and
    the whole time merge the stored daily sketches; no line is read again.
    """
    days = visitor_days(read_table(spark, data_dir, "access_lines"), read_table(spark, data_dir, "products"),
                        path or scratch_path(spark, "visitor-days"))
    first = F.lit(days.agg(F.min("day")).first()[0]).cast("date")
    period = lambda name, start: F.struct(F.lit(name).alias("period"), start.alias("period_start"))
    dated = days.select("server", "category", "lines", "shoppers", F.explode(F.array(
        period("day", F.col("day")), period("week", F.trunc("day", "week")), period("all", first))).alias("p")) \
        .select("p.*", "server", "category", "lines", "shoppers")
    time = [F.col("period"), F.col("period_start")]
    server, category = F.col("server"), F.col("category")
    return dated.groupingSets([[*time, server, category], [*time, server], [*time, category], time], *time, server, category).agg(
        (F.grouping("server") == 0).alias("by_server"), (F.grouping("category") == 0).alias("by_category"),
        F.sum("lines").alias("lines"), F.hll_sketch_estimate(F.hll_union_agg("shoppers")).alias("shoppers_est")) \
        .select("period", "period_start", "by_server", "by_category", "server", "category", "lines", "shoppers_est")
