"""Dashboards and data-quality reports over the shop's logs, ratings and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.functions import timeparse as TP
from shoprec.functions.weights import scaled_action_weight
from shoprec.operators import reports as R
from shoprec.operators.parsing import logs_to_ratings as _logs_to_ratings
from shoprec.operators.parsing import parse_access_events as _parse_events
from shoprec.operators.parsing import parse_access_lines, parse_action_log
from shoprec.operators.preferences import weighted_ratings as _weighted_ratings
from shoprec.operators.ranking import dense_rank_desc
from shoprec.plans import sql_common as Q
from shoprec.sources.tables import read_table


def _events(spark, data_dir):
    return _parse_events(read_table(spark, data_dir, "access_lines"))


def _logs(spark, data_dir):
    return parse_access_lines(read_table(spark, data_dir, "access_lines"))


def _actions(spark, data_dir):
    return parse_action_log(read_table(spark, data_dir, "action_log"))


def parse_access_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every access-log line as a typed event."""
    return _events(spark, data_dir)


def actions_by_access_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions, distinct shoppers and weighted preference per (access_path, action)."""
    log = read_table(spark, data_dir, "action_log")
    w, scale = scaled_action_weight(F.col("action"))
    return (log.groupBy("access_path", "action")
            .agg(F.count(F.lit(1)).alias("actions"),
                 F.countDistinct("user_id").alias("shoppers"),
                 F.sum(F.col("rating").cast("bigint") * w).alias("_w"))
            .select("access_path", "action", "actions", "shoppers",
                    F.round(F.col("_w") / F.lit(float(scale)), 2).alias("weighted")))


def searched_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched categories (trimmed, lower-case) ranked by number of searches."""
    ev = _events(spark, data_dir)
    cat = F.lower(F.trim(F.col("category")))
    searches = (ev.filter(F.col("category").isNotNull() & (F.col("category") != ""))
                .select(cat.alias("category"), "user_id")
                .groupBy("category").agg(F.count(F.lit(1)).alias("searches"),
                                         F.countDistinct("user_id").alias("shoppers")))
    return dense_rank_desc(searches, "searches").select("category", "searches", "shoppers", "rank")


def category_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total weighted interest per catalogue category (trimmed, lower-case)."""
    weighted = _weighted_ratings(_logs(spark, data_dir)).filter(F.col("item_id").isNotNull())
    products = read_table(spark, data_dir, "products").select(
        F.col("product_id").alias("item_id"), F.lower(F.trim("category")).alias("category"))
    cents = F.round(F.col("weighted_rating") * 100).cast("bigint")
    return (weighted.join(products, "item_id", "inner")
            .groupBy("category")
            .agg((F.sum(cents) / 100.0).alias("interest"), F.count(F.lit(1)).alias("pairs"),
                 F.countDistinct("user_id").alias("shoppers"),
                 F.countDistinct("item_id").alias("products")))


def item_action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, cart additions, purchases and conversion rates per product."""
    logs = _logs(spark, data_dir).filter(F.col("item_id").isNotNull())
    a = F.col("action")
    agg = logs.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_all"),
        F.count(F.when(a == "View", 1)).alias("views"),
        F.count(F.when(a == "AddtoCart", 1)).alias("carts"),
        F.count(F.when(a == "Buy", 1)).alias("buys"))
    views = F.col("views")
    return agg.select(
        "item_id", "views", "carts", "buys",
        (F.col("_all") - views - F.col("carts") - F.col("buys")).alias("other"),
        F.when(views > 0, F.col("carts") / views).alias("cart_rate"),
        F.when(views > 0, F.col("buys") / views).alias("buy_rate"))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, shoppers, errors and bytes per UTC hour of the event time."""
    ev = _events(spark, data_dir).filter(F.col("ts").isNotNull())
    return (ev.groupBy(TP.utc_hour_start(F.col("ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("user_id").alias("shoppers"),
                 F.count(F.when(F.col("status") >= 400, 1)).alias("errors"),
                 F.sum("bytes").alias("bytes")))


def status_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and share of each response status per server."""
    ev = _events(spark, data_dir).filter(F.col("server").isNotNull() & F.col("status").isNotNull())
    counts = ev.groupBy("server", "status").agg(F.count(F.lit(1)).alias("lines"))
    return R.share_within(counts, "lines", ["server"])


def browser_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic share by browser family read from the user agent."""
    ev = _events(spark, data_dir).filter(F.col("user_agent").isNotNull())
    counts = (ev.groupBy(R.browser_family(F.col("user_agent")).alias("family"))
              .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("user_id").alias("shoppers")))
    return R.share_within(counts, "lines", [])


def daily_active_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions, distinct shoppers and distinct buyers per calendar day."""
    acts = _actions(spark, data_dir).filter(F.col("ts").isNotNull())
    return (acts.groupBy(TP.ntz_date(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("actions"), F.countDistinct("user_id").alias("shoppers"),
                 F.countDistinct(F.when(F.col("action") == "Buy", F.col("user_id"))).alias("buyers")))


def _rating_summary(ratings: DataFrame) -> DataFrame:
    r = F.col("rating")
    valid = ratings.filter(F.col("item_id").isNotNull() & r.between(1, 5))
    return valid.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.countDistinct("user_id").alias("raters"),
        F.avg(r).alias("avg_rating"),
        *[F.count(F.when(r == n, 1)).alias(f"r{n}") for n in range(1, 6)])


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct raters, average and 1-5 distribution of each product's ratings."""
    return _rating_summary(read_table(spark, data_dir, "ratings"))


def top_items_per_category(spark: SparkSession, data_dir: str, k: int = 5,
                           min_ratings: int = 20) -> DataFrame:
    """The k best-rated products per category among those with enough ratings."""
    from pyspark.sql import Window
    summary = _rating_summary(read_table(spark, data_dir, "ratings")).filter(
        F.col("ratings") >= min_ratings)
    products = (read_table(spark, data_dir, "products").filter(F.col("category").isNotNull())
                .select(F.col("product_id").alias("item_id"),
                        F.lower(F.trim("category")).alias("category")))
    w = Window.partitionBy("category").orderBy(F.col("avg_rating").desc(), F.col("ratings").desc(),
                                               F.col("item_id").asc())
    return (summary.join(products, "item_id", "inner")
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int").alias("rank"), "item_id",
                    "avg_rating", "ratings"))


def activity_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions and shoppers by sex, age band and action.

    Actions are first counted per (shopper, action, day), so a very active
    shopper reaches the profile join as a few rows per day, not raw actions.
    """
    acts = (_actions(spark, data_dir).filter(F.col("ts").isNotNull())
            .groupBy("user_id", "action", TP.ntz_date(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n")))
    shoppers = read_table(spark, data_dir, "shoppers").select(
        F.col("shopper_id").alias("user_id"), "sex", "birthdate")
    joined = acts.join(shoppers, "user_id", "inner")
    band = R.age_band(R.age_years(F.col("birthdate"), F.col("day")))
    return (joined.groupBy("sex", band.alias("band"), "action")
            .agg(F.sum("n").alias("actions"), F.countDistinct("user_id").alias("shoppers")))


def shopper_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions per shopper: lines split by more than 30 minutes of inactivity."""
    return R.sessions(_events(spark, data_dir), gap_minutes)


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log lines delivered more than once, with first/last line and file count."""
    return R.repeated_values(read_table(spark, data_dir, "access_lines"))


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: lines, unparsed lines, late lines and the largest lag in days."""
    lines = read_table(spark, data_dir, "access_lines")
    staged = _parse_events(lines, keep=("log_file",)).select(
        R.file_day(F.col("log_file")).alias("file_day"), TP.utc_date(F.col("ts")).alias("event_day"), "ts")
    late = F.col("event_day") < F.col("file_day")
    return staged.groupBy("file_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("unparsed"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.max(F.when(late, F.datediff("file_day", "event_day"))).cast("int").alias("max_lag_days"))


def render_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events formatted back into access-log lines."""
    from shoprec.operators.render import render_lines
    return render_lines(_events(spark, data_dir))


def lookup_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action-log rows with their product's category as stored in the catalogue."""
    return R.lookup_category(read_table(spark, data_dir, "action_log"),
                             read_table(spark, data_dir, "products")).select(
        "user_id", "action", "access_path", "ts_text", "rating", "item_id", "category")


def logs_to_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed action-log rows recast as dated rating rows."""
    return _logs_to_ratings(_actions(spark, data_dir))


def dangling_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to unknown shoppers and products, per source column."""
    from shoprec.operators.quality import dangling_keys
    ratings = read_table(spark, data_dir, "ratings")
    log = read_table(spark, data_dir, "action_log")
    parsed = _logs(spark, data_dir)
    sources = {
        "ratings.user_id": (ratings, "user_id", "user"),
        "ratings.item_id": (ratings, "item_id", "item"),
        "action_log.user_id": (log, "user_id", "user"),
        "action_log.item_id": (log, "item_id", "item"),
        "access_lines.user_id": (parsed, "user_id", "user"),
        "access_lines.item_id": (parsed, "item_id", "item"),
    }
    return dangling_keys(spark, sources,
                         read_table(spark, data_dir, "shoppers").select(F.col("shopper_id").alias("key")),
                         read_table(spark, data_dir, "products").select(F.col("product_id").alias("key")))


# ---------------------------------------------------------------- equivalent SQL

# Typed access events; ts is the UTC instant of the written clock and offset.
EVENTS_SQL = r"""
SELECT line_id, t[1] AS host,
       CASE WHEN tok THEN try_strptime(t[4] || ' ' || t[5], '[%d/%b/%Y:%H:%M:%S %z]') END AS ts,
       CASE WHEN tok AND try_strptime(t[4] || ' ' || t[5], '[%d/%b/%Y:%H:%M:%S %z]') IS NOT NULL
            THEN try_strptime(t[4], '[%d/%b/%Y:%H:%M:%S') END AS local_ts,
       CASE WHEN tok AND try_strptime(t[4] || ' ' || t[5], '[%d/%b/%Y:%H:%M:%S %z]') IS NOT NULL
            THEN rtrim(t[5], ']') END AS utc_offset,
       CASE WHEN regexp_full_match(t[6], '-?[0-9]+') THEN TRY_CAST(t[6] AS INTEGER) END AS rating,
       CASE WHEN regexp_full_match(t[7], '-?[0-9]+') THEN TRY_CAST(t[7] AS BIGINT) END AS user_id,
       t[8] AS method,
       regexp_extract(t[9], '^(\w*)', 1) AS action,
       TRY_CAST(NULLIF(regexp_extract(t[9], 'item_id=([0-9]+)', 1), '') AS BIGINT) AS item_id,
       TRY_CAST(NULLIF(regexp_extract(t[9], 'quantity=([0-9]+)', 1), '') AS INTEGER) AS quantity,
       CASE WHEN starts_with(t[9], 'search?') AND strpos(t[9], 'q=') > 0
            THEN regexp_extract(t[9], 'q=([^&]*)', 1) END AS category,
       CASE WHEN regexp_full_match(t[11], '-?[0-9]+') THEN TRY_CAST(t[11] AS INTEGER) END AS status,
       CASE WHEN regexp_full_match(t[12], '-?[0-9]+') THEN TRY_CAST(t[12] AS BIGINT) END AS bytes,
       t[13] AS referrer, t[14] AS server, t[15] AS path,
       CASE WHEN len(t) > 15 THEN array_to_string(t[16:], ' ') END AS user_agent
FROM (SELECT line_id, t,
             regexp_full_match(coalesce(t[4], ''), '\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             AND regexp_full_match(coalesce(t[5], ''), '[+-](0[0-9]|1[0-8])[0-5][0-9]\]') AS tok
      FROM (SELECT line_id, string_split(regexp_replace(value, '\r$', ''), ' ') AS t FROM access_lines))
"""

# CSV action-log rows with the written time parsed (either format).
ACTIONS_SQL = r"""
SELECT user_id, action, access_path,
       CASE WHEN regexp_full_match(ts_text, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN try_strptime(ts_text, '%d/%b/%Y:%H:%M:%S')
            WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(ts_text, '%Y-%m-%d') END AS ts,
       rating, item_id
FROM action_log
"""

PARSE_ACCESS_EVENTS_SQL = EVENTS_SQL

ACTIONS_BY_ACCESS_PATH_SQL = f"""
SELECT access_path, action, count(*) AS actions, count(DISTINCT user_id) AS shoppers,
       CAST(round(sum(rating * {Q.WEIGHT_TENTHS_SQL}) / 10.0, 2) AS DOUBLE) AS weighted
FROM action_log GROUP BY access_path, action
"""

SEARCHED_CATEGORIES_SQL = f"""
WITH s AS (SELECT lower(trim(category)) AS category, count(*) AS searches,
                  count(DISTINCT user_id) AS shoppers
           FROM ({EVENTS_SQL}) WHERE category IS NOT NULL AND category <> '' GROUP BY 1)
SELECT category, searches, shoppers, CAST(dense_rank() OVER (ORDER BY searches DESC) AS INTEGER) AS rank FROM s
"""

CATEGORY_INTEREST_SQL = f"""
WITH w AS ({Q.weighted_ratings_sql(Q.PARSED_LOGS_SQL)})
SELECT lower(trim(p.category)) AS category, CAST(sum(w.weighted_rating) AS DOUBLE) AS interest,
       count(*) AS pairs, count(DISTINCT w.user_id) AS shoppers, count(DISTINCT w.item_id) AS products
FROM w JOIN products p ON w.item_id = p.product_id GROUP BY 1
"""

ITEM_ACTION_FUNNEL_SQL = f"""
SELECT item_id, count(*) FILTER (WHERE action = 'View') AS views,
       count(*) FILTER (WHERE action = 'AddtoCart') AS carts,
       count(*) FILTER (WHERE action = 'Buy') AS buys,
       count(*) FILTER (WHERE action IS NULL OR action NOT IN ('View', 'AddtoCart', 'Buy')) AS other,
       CASE WHEN count(*) FILTER (WHERE action = 'View') > 0 THEN
            count(*) FILTER (WHERE action = 'AddtoCart') / count(*) FILTER (WHERE action = 'View') END AS cart_rate,
       CASE WHEN count(*) FILTER (WHERE action = 'View') > 0 THEN
            count(*) FILTER (WHERE action = 'Buy') / count(*) FILTER (WHERE action = 'View') END AS buy_rate
FROM ({Q.PARSED_LOGS_SQL}) WHERE item_id IS NOT NULL GROUP BY item_id
"""

HOURLY_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS lines,
       count(DISTINCT user_id) AS shoppers, count(*) FILTER (WHERE status >= 400) AS errors,
       CAST(sum(bytes) AS BIGINT) AS bytes
FROM ({EVENTS_SQL}) WHERE ts IS NOT NULL GROUP BY 1
"""

STATUS_BY_SERVER_SQL = f"""
SELECT server, status, count(*) AS lines, count(*) / sum(count(*)) OVER (PARTITION BY server) AS share
FROM ({EVENTS_SQL}) WHERE server IS NOT NULL AND status IS NOT NULL GROUP BY server, status
"""

BROWSER_SHARE_SQL = f"""
SELECT family, count(*) AS lines, count(DISTINCT user_id) AS shoppers,
       count(*) / sum(count(*)) OVER () AS share
FROM (SELECT user_id, CASE WHEN starts_with(user_agent, 'Opera') THEN 'Opera'
                           WHEN contains(user_agent, 'MSIE') OR contains(user_agent, 'Trident') THEN 'IE'
                           WHEN contains(user_agent, 'Firefox/') THEN 'Firefox'
                           WHEN contains(user_agent, 'Chrome/') THEN 'Chrome'
                           WHEN contains(user_agent, 'Safari/') THEN 'Safari' ELSE 'Other' END AS family
      FROM ({EVENTS_SQL}) WHERE user_agent IS NOT NULL)
GROUP BY family
"""

DAILY_ACTIVE_SHOPPERS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, count(*) AS actions, count(DISTINCT user_id) AS shoppers,
       count(DISTINCT CASE WHEN action = 'Buy' THEN user_id END) AS buyers
FROM ({ACTIONS_SQL}) WHERE ts IS NOT NULL GROUP BY 1
"""

ITEM_RATING_SUMMARY_SQL = """
SELECT item_id, count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE rating = 1) AS r1, count(*) FILTER (WHERE rating = 2) AS r2,
       count(*) FILTER (WHERE rating = 3) AS r3, count(*) FILTER (WHERE rating = 4) AS r4,
       count(*) FILTER (WHERE rating = 5) AS r5
FROM ratings WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY item_id
"""

TOP_ITEMS_PER_CATEGORY_SQL = f"""
WITH s AS ({ITEM_RATING_SUMMARY_SQL}),
j AS (SELECT lower(trim(p.category)) AS category, s.item_id, s.avg_rating, s.ratings
      FROM s JOIN products p ON s.item_id = p.product_id
      WHERE s.ratings >= 20 AND p.category IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY avg_rating DESC, ratings DESC, item_id) AS rank FROM j)
SELECT category, CAST(rank AS INTEGER) AS rank, item_id, avg_rating, ratings FROM r WHERE rank <= 5
"""

ACTIVITY_BY_DEMOGRAPHICS_SQL = f"""
WITH a AS (SELECT x.user_id, x.action, CAST(x.ts AS DATE) AS d, s.sex, s.birthdate
           FROM ({ACTIONS_SQL}) x JOIN shoppers s ON x.user_id = s.shopper_id WHERE x.ts IS NOT NULL),
b AS (SELECT *, year(d) - year(birthdate)
                - CASE WHEN month(d) < month(birthdate) OR (month(d) = month(birthdate) AND day(d) < day(birthdate))
                       THEN 1 ELSE 0 END AS age FROM a)
SELECT sex, CASE WHEN age IS NULL THEN NULL WHEN age < 20 THEN '<20' WHEN age < 30 THEN '20-29'
                 WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59'
                 ELSE '60+' END AS band,
       action, count(*) AS actions, count(DISTINCT user_id) AS shoppers
FROM b GROUP BY ALL
"""

SHOPPER_SESSIONS_SQL = f"""
WITH e AS (SELECT user_id, ts, item_id, action FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_s FROM e),
g AS (SELECT *, sum(new_s) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS lines,
       count(DISTINCT item_id) AS items, coalesce(bool_or(action = 'Buy'), false) AS bought
FROM g GROUP BY user_id, sid
"""

REPEATED_LINES_REPORT_SQL = """
SELECT value, count(*) AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       count(DISTINCT log_file) AS files
FROM access_lines WHERE value <> '' GROUP BY value HAVING count(*) >= 2
"""

LATE_LINES_REPORT_SQL = f"""
WITH l AS (SELECT a.line_id,
                  CASE WHEN regexp_matches(a.log_file, 'access-[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\.log')
                       THEN TRY_CAST(regexp_extract(a.log_file, 'access-([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.log', 1) AS DATE) END AS file_day,
                  CAST(e.ts AT TIME ZONE 'UTC' AS DATE) AS event_day, e.ts
           FROM access_lines a JOIN ({EVENTS_SQL}) e ON a.line_id = e.line_id)
SELECT file_day, count(*) AS lines, count(*) FILTER (WHERE ts IS NULL) AS unparsed,
       count(*) FILTER (WHERE event_day < file_day) AS late_lines,
       CAST(max(CASE WHEN event_day < file_day THEN file_day - event_day END) AS INTEGER) AS max_lag_days
FROM l GROUP BY file_day
"""

LOOKUP_CATEGORY_SQL = """
SELECT a.user_id, a.action, a.access_path, a.ts_text, a.rating, a.item_id, p.category
FROM action_log a JOIN products p ON a.item_id = p.product_id
"""

LOGS_TO_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, CAST(ts AS DATE) AS rated_on FROM ({ACTIONS_SQL})
"""

DANGLING_KEY_REPORT_SQL = f"""
WITH refs AS (
  SELECT 'ratings.user_id' AS source, user_id AS k, 'u' AS kind FROM ratings
  UNION ALL SELECT 'ratings.item_id', item_id, 'i' FROM ratings
  UNION ALL SELECT 'action_log.user_id', user_id, 'u' FROM action_log
  UNION ALL SELECT 'action_log.item_id', item_id, 'i' FROM action_log
  UNION ALL SELECT 'access_lines.user_id', user_id, 'u' FROM ({Q.PARSED_LOGS_SQL})
  UNION ALL SELECT 'access_lines.item_id', item_id, 'i' FROM ({Q.PARSED_LOGS_SQL})),
known AS (SELECT shopper_id AS k, 'u' AS kind FROM shoppers UNION ALL SELECT product_id, 'i' FROM products),
flag AS (SELECT r.source, r.k, r.k IS NOT NULL AND kn.k IS NULL AS bad
         FROM refs r LEFT JOIN known kn ON r.k = kn.k AND r.kind = kn.kind)
SELECT source, count(*) FILTER (WHERE bad) AS bad_rows, count(DISTINCT CASE WHEN bad THEN k END) AS bad_keys,
       count(*) FILTER (WHERE k IS NULL) AS null_rows
FROM flag GROUP BY source
"""

RENDER_ACCESS_LOG_SQL = f"""
SELECT line_id,
       concat_ws(' ', host, '-', '-', '[' || strftime(local_ts, '%d/%b/%Y:%H:%M:%S'), utc_offset || ']',
                 rating, user_id, method,
                 CASE WHEN action = 'search' THEN 'search?q=' || category
                      ELSE action || '?item_id=' || item_id || '&quantity=' || quantity END,
                 'HTTP/1.0', status, bytes, referrer, server, path, user_agent) AS value
FROM ({EVENTS_SQL})
WHERE host IS NOT NULL AND local_ts IS NOT NULL AND utc_offset IS NOT NULL AND rating IS NOT NULL
  AND user_id IS NOT NULL AND method IS NOT NULL AND action IS NOT NULL AND status IS NOT NULL
  AND bytes IS NOT NULL AND referrer IS NOT NULL AND server IS NOT NULL AND path IS NOT NULL
  AND user_agent IS NOT NULL
  AND CASE WHEN action = 'search' THEN category IS NOT NULL
           ELSE item_id IS NOT NULL AND quantity IS NOT NULL END
"""
