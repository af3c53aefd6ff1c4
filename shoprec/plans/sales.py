"""Sales, cart and retention reports over the access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprec.functions import timeparse as TP
from shoprec.operators.pairs import shopper_pairs
from shoprec.operators.parsing import parse_access_events
from shoprec.plans.reports import EVENTS_SQL
from shoprec.session import materialize
from shoprec.sources.tables import read_table


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ts, item_id, user_id, quantity) of successful purchases; a line that was delivered again counts once."""
    bought = parse_access_events(read_table(spark, data_dir, "access_lines"), keep=("value",)).filter(
        (F.col("action") == "Buy") & (F.col("status") == 200) & F.col("ts").isNotNull() & F.col("item_id").isNotNull())
    return (bought.select(F.regexp_replace("value", r"\r\z", "").alias("line"), "ts", "item_id", "user_id", "quantity")
            .dropDuplicates(["line"]).select("ts", "item_id", "user_id", "quantity"))


def daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, buyers, units and revenue per UTC day and product category; only catalogue products count."""
    products = read_table(spark, data_dir, "products").select(
        F.col("product_id").alias("item_id"), "price", F.lower(F.trim("category")).alias("category"))
    return (purchases(spark, data_dir).join(products, "item_id").drop("item_id")
            .groupBy(TP.utc_date(F.col("ts")).alias("day"), "category")
            .agg(F.count(F.lit(1)).alias("purchases"), F.countDistinct("user_id").alias("buyers"),
                 F.sum("quantity").alias("units"), F.sum(F.col("price") * F.col("quantity")).alias("revenue")))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products put in the cart and not bought at that time or later, with the shopper's mail address.

    The latest cart addition counts; late lines take their place by event time.
    """
    cart = F.col("action") == "AddtoCart"
    events = parse_access_events(read_table(spark, data_dir, "access_lines")).filter(
        F.col("action").isin("AddtoCart", "Buy") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
        & F.col("ts").isNotNull())
    pairs = events.groupBy("user_id", "item_id").agg(
        F.max(F.when(cart, F.col("ts"))).alias("carted_at"), F.max(F.when(~cart, F.col("ts"))).alias("bought_at"),
        F.max_by("quantity", F.when(cart, F.struct("ts", "line_id"))).alias("quantity"))
    left = pairs.filter(F.col("carted_at").isNotNull()
                        & (F.col("bought_at").isNull() | (F.col("bought_at") < F.col("carted_at"))))
    products = read_table(spark, data_dir, "products").select(F.col("product_id").alias("item_id"),
                                                              F.col("name").alias("product"))
    shoppers = read_table(spark, data_dir, "shoppers").select(F.col("shopper_id").alias("user_id"),
                                                              F.trim("mail").alias("mail"))
    return left.join(products, "item_id").join(shoppers, "user_id").select(
        "user_id", "item_id", "carted_at", "quantity", "product", "mail")


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shoppers of each starting week are active in each later week (weeks start on Monday, UTC)."""
    events = parse_access_events(read_table(spark, data_dir, "access_lines")).filter(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    weeks = events.groupBy("user_id").agg(F.collect_set(F.trunc(TP.utc_date(F.col("ts")), "week")).alias("weeks"))
    active = (weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("active_week"))
              .groupBy("cohort_week", "active_week").agg(F.count(F.lit(1)).alias("shoppers")))
    # One row per pair of weeks is left, so this window is small.
    size = F.max(F.when(F.col("active_week") == F.col("cohort_week"), F.col("shoppers"))).over(
        Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week", "active_week", "cohort_size", "shoppers",
        (F.col("shoppers") / F.col("cohort_size")).alias("share"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs found in one basket, with support, confidence both ways and lift.

    A basket holds what one shopper bought on one UTC day.  Large baskets are
    paired in parts, as shoppers are for item similarity.
    """
    bought = parse_access_events(read_table(spark, data_dir, "access_lines")).filter(
        (F.col("action") == "Buy") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("ts").isNotNull())
    rows = materialize(bought.select(F.struct("user_id", TP.utc_date(F.col("ts")).alias("day")).alias("basket"), "item_id")
                       .distinct(), "basket-items")
    baskets = F.lit(rows.select("basket").distinct().count())
    held = rows.groupBy("item_id").agg(F.count("*").alias("n"))
    pairs = shopper_pairs(rows, [], user="basket").groupBy("item1", "item2").agg(F.count("*").alias("baskets"))
    return pairs.join(held.toDF("item1", "n1"), "item1").join(held.toDF("item2", "n2"), "item2").select(
        "item1", "item2", "baskets", (F.col("baskets") / baskets).alias("support"),
        (F.col("baskets") / F.col("n1")).alias("confidence_1to2"), (F.col("baskets") / F.col("n2")).alias("confidence_2to1"),
        (F.col("baskets") * baskets / (F.col("n1") * F.col("n2"))).alias("lift"))


# ---------------------------------------------------------------- equivalent SQL

DAILY_CATEGORY_SALES_SQL = f"""
WITH sales AS (
  SELECT DISTINCT ON (regexp_replace(l.value, '\\r$', '')) e.ts, e.item_id, e.user_id, e.quantity
  FROM ({EVENTS_SQL}) e JOIN access_lines l USING (line_id)
  WHERE e.action = 'Buy' AND e.status = 200 AND e.ts IS NOT NULL)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, lower(trim(p.category, ' ')) AS category, count(*) AS purchases,
       count(DISTINCT user_id) AS buyers, CAST(sum(quantity) AS BIGINT) AS units, sum(price * quantity) AS revenue
FROM sales JOIN products p ON item_id = p.product_id GROUP BY 1, 2
"""

ABANDONED_CARTS_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL),
carts AS (SELECT user_id, item_id, ts AS carted_at, quantity,
                 row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, line_id DESC) AS rn
          FROM e WHERE action = 'AddtoCart')
SELECT c.user_id, c.item_id, c.carted_at, c.quantity, p.name AS product, trim(s.mail, ' ') AS mail
FROM carts c JOIN products p ON c.item_id = p.product_id JOIN shoppers s ON c.user_id = s.shopper_id
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM e b WHERE b.action = 'Buy' AND b.user_id = c.user_id
                             AND b.item_id = c.item_id AND b.ts >= c.carted_at)
"""

WEEKLY_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS DATE) AS week
           FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, week AS active_week, cohort_size, count(*) AS shoppers, count(*) / cohort_size AS share
FROM w JOIN c USING (user_id) JOIN n USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""

BOUGHT_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, item_id FROM ({EVENTS_SQL})
           WHERE action = 'Buy' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT item_id, count(*) AS n FROM i GROUP BY item_id),
b AS (SELECT count(*) AS all_baskets FROM (SELECT DISTINCT user_id, day FROM i)),
p AS (SELECT x.item_id AS item1, y.item_id AS item2, count(*) AS baskets
      FROM i x JOIN i y ON x.user_id = y.user_id AND x.day = y.day AND x.item_id < y.item_id GROUP BY ALL)
SELECT item1, item2, baskets, baskets / all_baskets AS support, baskets / n1.n AS confidence_1to2,
       baskets / n2.n AS confidence_2to1, baskets * all_baskets / (n1.n * n2.n) AS lift
FROM p JOIN n n1 ON item1 = n1.item_id JOIN n n2 ON item2 = n2.item_id CROSS JOIN b
"""
