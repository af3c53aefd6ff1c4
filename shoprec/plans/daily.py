"""Summaries of the access log kept by arrival day, so that each day of files is read once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.operators.reports import file_day
from shoprec.sources.store import path_exists


def add_new_days(lines: DataFrame, path: str, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Summarise arrival days that the table at ``path`` lacks, and return the whole table.

    ``summarise`` gets the lines of new days with their ``arrival`` (a date as
    text; files without one are ``undated``) and keeps that column.  Days are
    partitions: a run that was stopped writes its days again, and a rerun
    changes nothing.
    """
    spark = lines.sparkSession
    held = path_exists(spark, f"{path}/_SUCCESS")
    new = lines.withColumn("arrival", F.coalesce(F.date_format(file_day(F.col("log_file")), "yyyy-MM-dd"), F.lit("undated")))
    schema = summarise(new).schema
    if held:
        new = new.join(spark.read.schema(schema).parquet(path).select("arrival").distinct(), "arrival", "left_anti")
    summarise(new).write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if held else "static") \
        .partitionBy("arrival").parquet(path)
    return spark.read.schema(schema).parquet(path)
