"""How well recommendations from earlier data foresee later purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators.parsing import parse_access_lines
from shoprec.operators.reports import file_day
from shoprec.plans.recommend import recommend, recommend_by_cosine
from shoprec.session import materialize
from shoprec.sources.tables import read_table

BESTSELLERS = 4


def recommendation_backtest(spark: SparkSession, data_dir: str, split_day: str = "2026-03-23", weighted: dict | None = None,
                            textbook: dict | None = None) -> DataFrame:
    """Hits among the purchases from ``split_day`` on, per method, against offering everyone the bestsellers.

    Everything offered comes from earlier log files and ratings.  ``weighted``
    and ``textbook`` pass other thresholds to the two recommenders.
    """
    day = F.lit(split_day).cast("date")
    lines = read_table(spark, data_dir, "access_lines").withColumn("early", file_day(F.col("log_file")) < day).filter("early is not null")
    logs = materialize(parse_access_lines(lines, keep=("early",)), "dated-logs")
    known, later = logs.filter("early"), logs.filter("not early")
    ratings = read_table(spark, data_dir, "ratings").filter(F.col("rated_on") < day)
    bought = materialize(later.filter((F.col("action") == "Buy") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
                         .select("user_id", "item_id").distinct(), "later-purchases")
    shoppers = bought.select("user_id").distinct()

    def offers(recommended: DataFrame) -> DataFrame:
        items = F.explode(F.array_compact(F.array("rec1", "rec2", "rec3", "rec4")))
        return recommended.join(shoppers, "user_id", "left_semi").select("user_id", items.alias("item_id")).distinct()

    best = known.filter((F.col("action") == "Buy") & F.col("item_id").isNotNull()).groupBy("item_id").count() \
        .orderBy(F.desc("count"), "item_id").limit(BESTSELLERS).collect()
    popular = F.array(*[F.lit(r["item_id"]) for r in best]).cast("array<long>")
    found = {"weighted": offers(recommend(known, ratings, **(weighted or {}))),
             "textbook": offers(recommend_by_cosine(known, ratings, **(textbook or {}))),
             "popular": shoppers.select("user_id", F.explode(popular).alias("item_id"))}
    tests = bought.select("user_id", "item_id", F.lit(1).alias("hit"))
    counts = [df.join(tests, ["user_id", "item_id"], "left").agg(
        F.lit(name).alias("method"), F.countDistinct("user_id").alias("served"), F.count("*").alias("offers"), F.count("hit").alias("hits"))
        for name, df in found.items()]
    totals = bought.agg(F.countDistinct("user_id").alias("shoppers"), F.count("*").alias("purchases")).first()
    return counts[0].unionByName(counts[1]).unionByName(counts[2]).select(
        "method", F.lit(totals["shoppers"]).alias("shoppers"), "served", "offers", F.lit(totals["purchases"]).alias("purchases"), "hits",
        F.try_divide("hits", "offers").alias("precision"), F.try_divide("hits", F.lit(totals["purchases"])).alias("recall"))
