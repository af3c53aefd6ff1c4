"""Pairing each shopper's rows on two different products, skew-safe.

Pairing is quadratic per shopper, and one shopper may own a large share of
all rows.  Rows are first reduced to one per (shopper, product[, value])
with a multiplicity, which bounds a shopper's rows by the catalogue size.
Each shopper then gets ``ceil(rows / rows_per_bucket)`` buckets: its left
rows are hashed into one bucket each and its right rows are copied to every
bucket, so a heavy shopper's pairs are produced by many tasks while an
ordinary shopper (one bucket) is not copied at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.session import materialize, spread_tasks

ROWS_PER_BUCKET = 2000


def bucket_rows(rows: DataFrame, columns: list[str], user: str = "user_id", item: str = "item_id",
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Rows with a shopper and product, plus ``_nb``: that shopper's number of pairing buckets.

    Materialised once in the shared checkpoint folder, because the count and
    both sides of the self-join read it.  Rows are counted before the shuffle
    and only shoppers with several buckets are joined back, so no task has to
    hold all rows of one shopper.
    """
    keyed = rows.filter(F.col(user).isNotNull() & F.col(item).isNotNull())
    staged = materialize(keyed.select(F.col(user).alias("_u"), F.col(item).alias("_i"), *columns), "shopper-rows")
    heavy = materialize(staged.groupBy("_u").agg(F.ceil(F.count("*") / rows_per_bucket).cast("int").alias("_many"))
                        .filter("_many > 1"), "heavy-shoppers")
    return staged.join(heavy, "_u", "left").withColumn("_nb", F.coalesce("_many", F.lit(1))).drop("_many")


def shopper_pairs(rows: DataFrame, columns: list[str], user: str = "user_id",
                  item: str = "item_id", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """All pairs (a, b) of rows of the same shopper with a.item < b.item.

    ``rows`` holds ``user``, ``item`` and ``columns``; the result has
    ``item1, item2`` plus ``<col>_a`` and ``<col>_b`` for each column and the
    shopper as ``user_id``.  Rows with a NULL shopper or product never pair.
    """
    staged = bucket_rows(rows, columns, user, item, rows_per_bucket)
    left = staged.select("_u", "_i", *[F.col(c).alias(f"{c}_a") for c in columns],
                         F.pmod(F.xxhash64("_i"), F.col("_nb")).cast("int").alias("_s"))
    # Spread (shopper, bucket) over tasks explicitly, on both sides.  Pair output
    # is far larger than its input, so neither a broadcast of one side (which
    # keeps the other side's rows in the tasks that read them) nor AQE's
    # coalescing of small input partitions may put one shopper's buckets back
    # into one task; a repartition with an explicit count is never coalesced.
    tasks = spread_tasks(rows.sparkSession)
    left = left.repartition(tasks, "_u", "_s")
    right = staged.select(F.col("_u").alias("_u2"), F.col("_i").alias("_j"),
                          *[F.col(c).alias(f"{c}_b") for c in columns],
                          F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_s2")) \
        .repartition(tasks, "_u2", "_s2")
    joined = left.join(right, (F.col("_u") == F.col("_u2")) & (F.col("_s") == F.col("_s2"))
                       & (F.col("_i") < F.col("_j")), "inner")
    return joined.select(
        F.col("_u").alias("user_id"), F.col("_i").alias("item1"), F.col("_j").alias("item2"),
        *[F.col(f"{c}_a") for c in columns], *[F.col(f"{c}_b") for c in columns],
    )


def expand_multiplicity(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times, then drop that column.

    Rows are first cut into chunks of at most ``chunk`` copies that are spread
    over the cluster, so no single task emits a huge run of copies.
    """
    cols = [c for c in df.columns if c != count_col]
    left = F.col("_n") - F.col("_c") * chunk
    return (df.filter(F.col(count_col) > 0)
            .select(*cols, F.col(count_col).alias("_n"),
                    F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / chunk).cast("long"))).alias("_c"))
            .repartition(spread_tasks(df.sparkSession), F.xxhash64(*cols, "_c"))
            .select(*cols, F.explode(F.sequence(F.lit(1), F.least(F.lit(chunk), left).cast("int"))).alias("_rep"))
            .drop("_rep"))
