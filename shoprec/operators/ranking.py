"""Ranking helpers that never funnel a whole table through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_desc(df: DataFrame, col: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = dense rank of ``col`` descending over the whole table.

    A global window would put every row in one task.  Only the *distinct*
    values are ranked globally: distinct positive counts summing to N number
    at most sqrt(2N), so that window stays small.  Ranks are joined back on
    the value.
    """
    values = df.select(col).distinct()
    ranked = values.select(col, F.dense_rank().over(Window.orderBy(F.col(col).desc()))
                           .cast("int").alias(rank_col))
    return df.join(ranked, col, "inner")
