"""What led to an action: the shopper's last rating before it, and the ways that brought buyers to the shop."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprec.functions import timeparse as TP
from shoprec.operators.parsing import parse_access_events, parse_action_log
from shoprec.plans.reports import EVENTS_SQL
from shoprec.session import materialize
from shoprec.sources.tables import read_table


def latest_before(days: DataFrame, facts: DataFrame, key: str, day: str) -> DataFrame:
    """For each (key, day) of ``days``, the latest row of ``facts`` of an earlier day, as struct ``latest``.

    Both tables have one row per key and day, so no key has more rows than
    there are days, however many actions lie behind them.
    """
    values = [c for c in facts.columns if c != key]
    both = days.select(key, day, F.lit(None).cast(facts.select(F.struct(*values)).schema[0].dataType).alias("fact")) \
        .unionByName(facts.select(key, day, F.struct(*values).alias("fact")))
    earlier = Window.partitionBy(key).orderBy(F.unix_date(day)).rangeBetween(Window.unboundedPreceding, -1)
    return both.withColumn("latest", F.last("fact", ignorenulls=True).over(earlier)).filter("fact is null").select(key, day, "latest")


def last_rating_before_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed log line of a shopper with the day and average of the shopper's latest earlier ratings.

    Ratings of the same UTC day do not count, as they may have come later.
    """
    events = parse_access_events(read_table(spark, data_dir, "access_lines")).filter(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    events = materialize(events.select("line_id", "user_id", "item_id", "action", "ts", TP.utc_date(F.col("ts")).alias("day")),
                         "timed-events")
    rated = read_table(spark, data_dir, "ratings").filter(F.col("rated_on").isNotNull() & F.col("rating").between(1, 5))
    by_day = rated.groupBy("user_id", F.col("rated_on").alias("day")).agg(F.avg("rating").alias("rating"))
    latest = latest_before(events.select("user_id", "day").distinct(), by_day, "user_id", "day")
    # Joined on shopper and day: a shopper with very many lines is spread over days.
    return events.join(latest, ["user_id", "day"]).select(
        "line_id", "user_id", "item_id", "action", "ts", F.col("latest.day").alias("last_rated_on"),
        F.col("latest.rating").alias("last_rating"), F.datediff("day", "latest.day").alias("days_since"))


def journey_steps(actions: DataFrame) -> DataFrame:
    """Rows of timed actions with their shopper's journey number and the step before (null at the start of one).

    A purchase ends a journey.  Rows are ordered by time, purchases last, then
    access path.  They are ordered within (shopper, day); what a day takes over
    from earlier ones comes from a table with one row per shopper and day.
    """
    rows = materialize(actions.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).distinct().select(
        "user_id", TP.ntz_date(F.col("ts")).alias("day"), "ts", F.coalesce(F.col("action") == "Buy", F.lit(False)).alias("buy"),
        F.struct(F.col("access_path").alias("path")).alias("step")), "journey-rows")
    place = F.struct("ts", "buy", "step")
    days = Window.partitionBy("user_id").orderBy("day")
    carried = rows.groupBy("user_id", "day").agg(F.count_if("buy").alias("buys"), F.max(place).alias("last")).select(
        "user_id", "day", F.coalesce(F.sum("buys").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lag("last").over(days).alias("last"), F.lead("day").over(days).isNull().alias("last_day"))
    order = Window.partitionBy("user_id", "day").orderBy("ts", "buy", "step")
    linked = rows.join(carried, ["user_id", "day"]).withColumns({
        "before": F.coalesce(F.lag(place).over(order), F.col("last")),
        "journey": F.col("earlier") + F.count_if("buy").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("buy").cast("int"),
        "end": F.col("last_day") & F.lead("ts").over(order).isNull()})
    return linked.select("user_id", "journey", "step", "buy", "end", F.when(~F.col("before.buy"), F.col("before.step")).alias("previous"))


def removal_effects(moves: dict, paths: list) -> list[float] | None:
    """Share of purchases lost if moves into a path led nowhere, for each of ``paths`` (null if nothing is bought).

    ``moves`` counts steps (from, to): ``None`` as origin is the start, and the
    targets "bought" and "lost" end a journey.  Paths are numbered from 0.
    """
    n = len(paths)
    counts = np.zeros((n + 1, n + 2))
    for (a, b), times in moves.items():
        counts[n if a is None else a, {"bought": n, "lost": n + 1}.get(b, b)] += times
    chances = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def bought(without: int | None = None) -> float:
        steps = chances[:, :n].copy()
        if without is not None:
            steps[:, without] = 0
        return float(chances[n, n] + steps[n] @ np.linalg.solve(np.eye(n) - steps[:n], chances[:n, n]))

    whole = bought() if n else 0.0
    return [1 - bought(k) / whole for k in range(n)] if whole > 0 else None


def access_path_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases credited to the ways shoppers reach the shop, by what would be lost without each.

    Journeys form a Markov chain over access paths.  Only its counts, one per
    pair of paths, reach the driver.
    """
    steps = materialize(journey_steps(parse_action_log(read_table(spark, data_dir, "action_log"))), "journey-steps")
    per_journey = steps.groupBy("user_id", "journey", "step").agg(F.lit(1).alias("one"))
    won = steps.filter("buy").select("user_id", "journey", F.lit(1).alias("won"))
    totals = per_journey.join(won, ["user_id", "journey"], "left").groupBy("step.path").agg(
        F.count("*").alias("journeys"), F.count("won").alias("purchases")).collect()
    paths = [r["path"] for r in totals]
    at = {p: i for i, p in enumerate(paths)}
    moves: dict = {}
    for r in steps.groupBy("previous", "step").agg(F.count("*").alias("n"), F.count_if("buy").alias("bought"),
                                                   F.count_if(F.col("end") & ~F.col("buy")).alias("lost")).collect():
        origin, here = None if r["previous"] is None else at[r["previous"]["path"]], at[r["step"]["path"]]
        for move, n in (((origin, here), r["n"]), ((here, "bought"), r["bought"]), ((here, "lost"), r["lost"])):
            moves[move] = moves.get(move, 0) + n
    bought = sum(n for (_, to), n in moves.items() if to == "bought")
    effects = removal_effects(moves, paths)
    share = lambda i: round(bought * effects[i] / sum(effects), 6)
    return spark.createDataFrame(
        [(r["path"], r["journeys"], r["purchases"], effects and round(effects[i], 6), effects and share(i)) for i, r in enumerate(totals)],
        "access_path string, journeys long, purchases long, removal_effect double, credit double")


# ---------------------------------------------------------------- equivalent SQL

LAST_RATING_BEFORE_EVENT_SQL = f"""
WITH e AS (SELECT line_id, user_id, item_id, action, ts, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
           FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND ts IS NOT NULL),
r AS (SELECT user_id, rated_on, avg(rating) AS rating FROM ratings
      WHERE rated_on IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY ALL)
SELECT e.line_id, e.user_id, e.item_id, e.action, e.ts, r.rated_on AS last_rated_on, r.rating AS last_rating,
       CAST(e.day - r.rated_on AS INTEGER) AS days_since
FROM e ASOF LEFT JOIN r ON e.user_id = r.user_id AND e.day > r.rated_on
"""
