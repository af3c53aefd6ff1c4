"""Formatting typed access events as access-log text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def clock_text(ts):
    """A zone-free time as dd/MMM/yyyy:HH:mm:ss, built from its parts so that no session zone shifts it."""
    two = lambda part: F.lpad(part.cast("string"), 2, "0")
    month = F.element_at(F.array(*map(F.lit, MONTHS)), F.month(ts))
    return F.concat(two(F.dayofmonth(ts)), F.lit("/"), month, F.lit("/"), F.lpad(F.year(ts).cast("string"), 4, "0"),
                    F.lit(":"), two(F.hour(ts)), F.lit(":"), two(F.minute(ts)), F.lit(":"), two(F.second(ts)))


def request_text(action, item_id, quantity, category):
    """'search?q=<category>' for searches, else '<action>?item_id=<id>&quantity=<n>'."""
    return F.when(action == "search", F.concat(F.lit("search?q="), category)).otherwise(
        F.concat(action, F.lit("?item_id="), item_id.cast("string"),
                 F.lit("&quantity="), quantity.cast("string")))


def render_lines(events: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One text line per event whose fields are all present, in the server's layout."""
    c = F.col
    request = request_text(c("action"), c("item_id"), c("quantity"), c("category"))
    parts = [c("host"), F.lit("-"), F.lit("-"),
             F.concat(F.lit("["), clock_text(c("local_ts"))),
             F.concat(c("utc_offset"), F.lit("]")),
             c("rating").cast("string"), c("user_id").cast("string"), c("method"), request,
             F.lit("HTTP/1.0"), c("status").cast("string"), c("bytes").cast("string"),
             c("referrer"), c("server"), c("path"), c("user_agent")]
    spaced = [parts[0]]
    for p in parts[1:]:
        spaced += [F.lit(" "), p]
    # concat is NULL as soon as any part is NULL.  Incomplete events are dropped by
    # exploding an empty array rather than by a filter: a filter would be pushed
    # below the parsing projection and re-tokenise the line once per field.
    value = F.concat(*spaced)
    rendered = events.select(*keep, value.alias("_v"))
    return rendered.select(*keep, F.explode(F.when(F.col("_v").isNotNull(), F.array("_v"))
                                            .otherwise(F.array().cast("array<string>"))).alias("value"))
