"""Streams that wait for what a shopper does next: cart reminders and the outcome of searches.

Both join the log with itself: a first action waits in Spark's join state for a
later one of the same shopper, and leaves it unanswered once the watermark has
passed its time limit.  Progress and state live in the checkpoint folder, so a
stopped job goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoprec.operators.parsing import parse_access_events
from shoprec.plans.reports import EVENTS_SQL
from shoprec.session import scratch_path
from shoprec.sources.tables import read_table, table_path
from shoprec.streaming.access_log import read_lines_stream

WAIT_HOURS = 24
LATENESS_DAYS = 4


def timed_events(lines: DataFrame, condition: Column, *columns, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Distinct (user_id, ts, *columns) of the streamed lines that meet ``condition``.

    Rows up to ``lateness_days`` behind the newest one count; the extra second
    keeps those that lie exactly at the limit.
    """
    wanted = F.col("user_id").isNotNull() & F.col("ts").isNotNull() & condition
    # A filter would be pushed below the parser and split each line again for every field it names.
    events = parse_access_events(lines).select(F.inline(F.when(wanted, F.array(F.struct("user_id", "ts", *columns)))))
    return events.withWatermark("ts", f"{lateness_days} days 1 second").dropDuplicates()


def follow_ups(first: DataFrame, later: DataFrame, key: str, answers: Column | None, path: str, checkpoint: str,
               hours: int = WAIT_HOURS, once: bool = False) -> StreamingQuery:
    """Append each row of ``first`` with every row of ``later`` that answers it, or alone once its time is over.

    ``later`` has the columns (answer_user, answer_key, answered_at, ...).  It
    answers rows of the same shopper and ``key`` from their ``ts`` to ``hours``
    later, both included, if ``answers`` holds.
    """
    end = F.col("ts") + F.expr(f"interval {hours} hours")
    same = (F.col("user_id") == F.col("answer_user")) & (F.col(key) == F.col("answer_key"))
    within = (F.col("answered_at") >= F.col("ts")) & (F.col("answered_at") <= end)
    joined = first.join(later, same & within if answers is None else same & within & answers, "left_outer")
    writer = joined.drop("answer_user", "answer_key").writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint).option("path", path)
    query = (writer.trigger(once=True) if once else writer.trigger(availableNow=True)).start()
    query.awaitTermination()
    return query


def outcomes(spark: SparkSession, path: str, checkpoint: str, key: str, answer: str) -> DataFrame:
    """What :func:`follow_ups` has written, plus the rows that still wait for an answer, as unanswered.

    ``answer`` names the columns of an answer with their types.  An answered row stays in the state until its time is over, so only those
    without a written answer are added.
    """
    waiting = spark.read.format("statestore").option("joinSide", "left").load(checkpoint).select("value.*")
    names = ", ".join(f"{name} {kind}" for name, kind in waiting.dtypes)
    written = spark.read.schema(f"{names}, {answer}").parquet(path)
    open_rows = waiting.join(written.select("user_id", key, "ts"), ["user_id", key, "ts"], "left_anti")
    return written.unionByName(open_rows, allowMissingColumns=True)


def remind_carts(lines: DataFrame, path: str, checkpoint: str, hours: int = WAIT_HOURS, once: bool = False) -> StreamingQuery:
    """Follow each cart addition up to the purchase, or the next addition, of the same product by the same shopper."""
    carted = timed_events(lines, (F.col("action") == "AddtoCart") & F.col("item_id").isNotNull(), "item_id")
    later = timed_events(lines, F.col("action").isin("AddtoCart", "Buy") & F.col("item_id").isNotNull(), "item_id", "action")
    later = later.select(F.col("user_id").alias("answer_user"), F.col("item_id").alias("answer_key"),
                         F.col("ts").alias("answered_at"), F.col("action").alias("answer"))
    return follow_ups(carted, later, "item_id", (F.col("answer") == "Buy") | (F.col("answered_at") > F.col("ts")),
                      path, checkpoint, hours, once)


def cart_reminders(spark: SparkSession, path: str, checkpoint: str, hours: int = WAIT_HOURS) -> DataFrame:
    """(user_id, item_id, carted_at, remind_at) of all carts that nothing followed in time."""
    found = outcomes(spark, path, checkpoint, "item_id", "answered_at timestamp, answer string")
    return found.filter(F.col("answered_at").isNull()).select(
        "user_id", "item_id", F.col("ts").alias("carted_at"), (F.col("ts") + F.expr(f"interval {hours} hours")).alias("remind_at"))


def follow_searches(lines: DataFrame, products: DataFrame, path: str, checkpoint: str, hours: int = WAIT_HOURS,
                    once: bool = False) -> StreamingQuery:
    """Follow each category search up to the shopper's purchases from that category."""
    category = F.lower(F.trim("category"))
    searched = timed_events(lines, F.col("category").isNotNull(), category.alias("category"))
    bought = timed_events(lines, (F.col("action") == "Buy") & F.col("item_id").isNotNull(), "item_id")
    kinds = products.select(F.col("product_id").alias("item_id"), category.alias("answer_key"))
    later = bought.join(kinds, "item_id").select(F.col("user_id").alias("answer_user"), "answer_key",
                                                 F.col("ts").alias("answered_at"), "item_id")
    return follow_ups(searched, later, "category", None, path, checkpoint, hours, once)


def search_outcomes(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """(user_id, category, searched_at, bought_at, item_id): each search once, with the first purchase after it."""
    first = F.min(F.struct("answered_at", "item_id"))
    found = outcomes(spark, path, checkpoint, "category", "answered_at timestamp, item_id long")
    return found.groupBy("user_id", "category", F.col("ts").alias("searched_at")).agg(first.alias("first")).select(
        "user_id", "category", "searched_at", F.col("first.answered_at").alias("bought_at"), F.col("first.item_id").alias("item_id"))


# ---------------------------------------------------------------- queries over a data folder

def stream_cart_reminders(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the access lines and list one reminder per product left in the cart for a day."""
    out = out or scratch_path(spark, "stream-carts")
    remind_carts(read_lines_stream(spark, table_path(data_dir, "access_lines")), f"{out}/carts", f"{out}/_checkpoint")
    return cart_reminders(spark, f"{out}/carts", f"{out}/_checkpoint")


def stream_search_outcomes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the access lines and tell for each category search what the shopper bought from it within a day."""
    out = out or scratch_path(spark, "stream-searches")
    follow_searches(read_lines_stream(spark, table_path(data_dir, "access_lines")), read_table(spark, data_dir, "products"),
                    f"{out}/searches", f"{out}/_checkpoint")
    return search_outcomes(spark, f"{out}/searches", f"{out}/_checkpoint")


# ---------------------------------------------------------------- equivalent SQL over all lines at once

STREAM_CART_REMINDERS_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, item_id, ts, action FROM ({EVENTS_SQL})
           WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND action IN ('AddtoCart', 'Buy'))
SELECT user_id, item_id, ts AS carted_at, ts + INTERVAL 24 HOUR AS remind_at FROM e c
WHERE action = 'AddtoCart' AND NOT EXISTS (
  SELECT 1 FROM e n WHERE n.user_id = c.user_id AND n.item_id = c.item_id AND n.ts >= c.ts
                      AND n.ts <= c.ts + INTERVAL 24 HOUR AND (n.action = 'Buy' OR n.ts > c.ts))
"""

STREAM_SEARCH_OUTCOMES_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT DISTINCT user_id, lower(trim(category, ' ')) AS category, ts AS searched_at FROM e WHERE category IS NOT NULL),
b AS (SELECT e.user_id, lower(trim(p.category, ' ')) AS category, e.ts, e.item_id
      FROM e JOIN products p ON e.item_id = p.product_id WHERE e.action = 'Buy'),
r AS (SELECT s.*, b.ts AS bought_at, b.item_id,
             row_number() OVER (PARTITION BY s.user_id, s.category, s.searched_at ORDER BY b.ts, b.item_id) AS n
      FROM s LEFT JOIN b ON s.user_id = b.user_id AND s.category = b.category
                        AND b.ts >= s.searched_at AND b.ts <= s.searched_at + INTERVAL 24 HOUR)
SELECT user_id, category, searched_at, bought_at, item_id FROM r WHERE n = 1
"""
