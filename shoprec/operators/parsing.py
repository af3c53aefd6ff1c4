"""Parsing raw access-log lines and CSV action-log rows into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.functions import logline as L
from shoprec.functions import timeparse as TP


def parse_access_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The recommender's view of each log line: user, action, rating, item.

    One row per input line; no line is dropped.  Token 5 is the rating,
    token 6 the user and token 8 the request, whose leading word is the
    action and whose first ``item_id=<digits>`` is the item.  Anything
    missing or malformed becomes NULL.
    """
    toks = L.tokens(F.col("value"))
    staged = lines.select(*keep, toks.alias("_t"))
    request = L.token(F.col("_t"), 8)
    return staged.select(
        *keep,
        L.int_token(L.token(F.col("_t"), 6), "bigint").alias("user_id"),
        L.extract_action(request).alias("action"),
        L.int_token(L.token(F.col("_t"), 5), "int").alias("rating"),
        L.extract_item_id(request).alias("item_id"),
    )


def parse_access_events(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every field of each access-log line as a typed event (one row per line).

    ``ts`` is the UTC instant, ``local_ts`` the clock time as written and
    ``utc_offset`` the written offset; all three are NULL unless both the
    clock and the offset read cleanly.
    """
    t = F.col("_t")
    staged = lines.select("line_id", *keep, L.tokens(F.col("value")).alias("_t"))
    clock_tok, offset_tok = L.token(t, 3), L.token(t, 4)
    timed = staged.select("line_id", *keep, "_t", TP.access_time(clock_tok, offset_tok).alias("ts"))
    good = F.col("ts").isNotNull()
    request = L.token(t, 8)
    return timed.select(
        "line_id", *keep,
        L.token(t, 0).alias("host"),
        "ts",
        F.when(good, TP.access_local_time(clock_tok, offset_tok)).alias("local_ts"),
        F.when(good, F.regexp_replace(offset_tok, r"\]\z", "")).alias("utc_offset"),
        L.int_token(L.token(t, 5), "int").alias("rating"),
        L.int_token(L.token(t, 6), "bigint").alias("user_id"),
        L.token(t, 7).alias("method"),
        L.extract_action(request).alias("action"),
        L.extract_item_id(request).alias("item_id"),
        L.extract_quantity(request).alias("quantity"),
        L.extract_search_category(request).alias("category"),
        L.int_token(L.token(t, 10), "int").alias("status"),
        L.int_token(L.token(t, 11), "bigint").alias("bytes"),
        L.token(t, 12).alias("referrer"),
        L.token(t, 13).alias("server"),
        L.token(t, 14).alias("path"),
        L.user_agent(t).alias("user_agent"),
    )


def parse_action_log(action_log: DataFrame) -> DataFrame:
    """CSV action-log rows with the written time read in either format.

    Columns other than the time are copied unchanged (no trimming or case
    change); unreadable or impossible times become NULL.
    """
    return action_log.select(
        "user_id", "action", "access_path",
        TP.action_log_time(F.col("ts_text")).alias("ts"),
        "rating", "item_id",
    )


def logs_to_ratings(actions: DataFrame) -> DataFrame:
    """Timed action rows recast as rating rows dated by their time."""
    return actions.select(
        "user_id", "item_id", "rating", TP.ntz_date(F.col("ts")).alias("rated_on"),
    )


def rating_triples(ratings: DataFrame) -> DataFrame:
    """(user_id, item_id, rating): ratings without their date, the input of pairing."""
    return ratings.select("user_id", "item_id", "rating")
