"""Tokenising access-log lines.

A line is split at every single space, so adjacent spaces give empty tokens.
Tokens are numbered from 0:

    0 host, 1-2 '-', 3-4 '[dd/MMM/yyyy:HH:mm:ss' '+hhmm]', 5 rating, 6 user,
    7 method, 8 request, 9 protocol, 10 status, 11 bytes, 12 referrer,
    13 server, 14 path, 15.. user agent (contains spaces).

Missing tokens are NULL (``get`` never throws on a short array).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer token: optional minus sign and ASCII digits, nothing else.
INTEGER_TOKEN = r"^-?[0-9]+\z"


def strip_one_cr(value: Column) -> Column:
    """Remove a single trailing carriage return."""
    return F.regexp_replace(value, r"\r\z", "")


def tokens(value: Column) -> Column:
    """Array of space-separated tokens of a line (one trailing CR removed)."""
    return F.split(strip_one_cr(value), " ", -1)


def token(toks: Column, n: int) -> Column:
    return F.get(toks, n)


def int_token(tok: Column, type_name: str = "int") -> Column:
    """The token as an integer, or NULL unless it is a plain in-range integer."""
    return F.when(tok.rlike(INTEGER_TOKEN), tok.try_cast(type_name))


def extract_action(request: Column) -> Column:
    """Leading run of ASCII word characters; '' when the request starts otherwise."""
    return F.regexp_extract(request, r"^(\w*)", 1)


def _digits_after(request: Column, key: str, type_name: str) -> Column:
    digits = F.regexp_extract(request, key + r"([0-9]+)", 1)
    return F.nullif(digits, F.lit("")).try_cast(type_name)


def extract_item_id(request: Column) -> Column:
    """Digits after the first 'item_id=' that is directly followed by a digit."""
    return _digits_after(request, "item_id=", "bigint")


def extract_quantity(request: Column) -> Column:
    return _digits_after(request, "quantity=", "int")


def extract_search_category(request: Column) -> Column:
    """Text after 'q=' up to '&' or the end, for 'search?' requests."""
    return F.when(
        request.startswith("search?") & (F.instr(request, "q=") > 0),
        F.regexp_extract(request, r"q=([^&]*)", 1),
    )


def user_agent(toks: Column) -> Column:
    """Tokens 15 onward joined by single spaces; NULL when the line has none."""
    n = F.size(toks)
    return F.when(n > 15, F.array_join(F.slice(toks, 16, n - 15), " "))
