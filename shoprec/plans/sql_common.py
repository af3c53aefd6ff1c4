"""Equivalent SQL (DuckDB dialect) shared by several queries.

Views are named like the input tables: products, shoppers, ratings,
action_log, access_lines.
"""

# Recommender view of each access-log line: split at single spaces after
# dropping one trailing CR; token 5 rating, 6 user, 8 request.
PARSED_LOGS_SQL = r"""
SELECT line_id,
       CASE WHEN regexp_full_match(t[7], '-?[0-9]+') THEN TRY_CAST(t[7] AS BIGINT) END AS user_id,
       regexp_extract(t[9], '^(\w*)', 1) AS action,
       CASE WHEN regexp_full_match(t[6], '-?[0-9]+') THEN TRY_CAST(t[6] AS INTEGER) END AS rating,
       TRY_CAST(NULLIF(regexp_extract(t[9], 'item_id=([0-9]+)', 1), '') AS BIGINT) AS item_id
FROM (SELECT line_id, string_split(regexp_replace(value, '\r$', ''), ' ') AS t FROM access_lines)
"""

# Action weight in tenths: Buy 1.0, AddtoCart 0.8, ItemSearch 0.6, else 0.2.
WEIGHT_TENTHS_SQL = ("CASE action WHEN 'Buy' THEN 10 WHEN 'AddtoCart' THEN 8 "
                     "WHEN 'ItemSearch' THEN 6 ELSE 2 END")


def weighted_ratings_sql(logs_sql: str) -> str:
    """Weighted preference per (user_id, item_id) over a logs query."""
    return f"""
SELECT user_id, item_id,
       CAST(round(sum(rating * {WEIGHT_TENTHS_SQL}) / 10.0, 2) AS DOUBLE) AS weighted_rating
FROM ({logs_sql}) GROUP BY user_id, item_id
"""


def item_similarity_sql(weighted_sql: str) -> str:
    """Action-weighted score per co-rated pair, from a weighted-ratings query."""
    return f"""
WITH r AS (SELECT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
c AS (SELECT a.item_id AS item1, b.item_id AS item2, count(*) AS c
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY ALL),
w AS ({weighted_sql}),
st AS (SELECT item_id, count(*) AS n, count(weighted_rating) AS m, sum(weighted_rating) AS s,
              sum(weighted_rating * weighted_rating) AS q
       FROM w WHERE item_id IS NOT NULL GROUP BY item_id),
h AS (SELECT item_id, m, CASE WHEN q > 0 THEN s / sqrt(n * q) END AS h FROM st)
SELECT c.item1, c.item2, CAST(h1.h * h2.h AS DOUBLE) AS score,
       CAST(c.c * h1.m * h2.m AS BIGINT) AS num_pairs
FROM c JOIN h h1 ON c.item1 = h1.item_id JOIN h h2 ON c.item2 = h2.item_id
"""


def top_k_sql(sim_sql: str, min_score: float, min_pairs: int, k: int = 4,
              both_directions: bool = False) -> str:
    """Neighbour columns rec1..rec4 per item from a similarity query."""
    edges = "SELECT item1 AS item_id, item2 AS nb, round(score, 6) AS rs FROM kept"
    if both_directions:
        edges += " UNION ALL SELECT item2, item1, round(score, 6) FROM kept"
    recs = ", ".join(f"max(CASE WHEN rn = {n} THEN nb END) AS rec{n}" for n in range(1, 5))
    return f"""
WITH kept AS (SELECT * FROM ({sim_sql}) WHERE round(score, 6) > {min_score} AND num_pairs > {min_pairs}),
e AS ({edges}),
ranked AS (SELECT item_id, nb, row_number() OVER (PARTITION BY item_id ORDER BY rs DESC, nb) AS rn FROM e)
SELECT CAST(item_id AS BIGINT) AS item_id, {recs} FROM ranked WHERE rn <= {k} GROUP BY item_id
"""


def recommend_sql(logs_sql: str, top_sql: str) -> str:
    return f"""
SELECT l.user_id, t.rec1, t.rec2, t.rec3, t.rec4
FROM ({logs_sql}) l JOIN ({top_sql}) t ON l.item_id = t.item_id
"""
