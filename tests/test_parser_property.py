"""The line parser against a plain-Python statement of its rules, on generated odd lines."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoprec.operators.parsing import parse_access_lines

INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def as_int(tok, bounds):
    if tok is None or not re.fullmatch(r"-?[0-9]+", tok):
        return None
    v = int(tok)
    return v if bounds[0] <= v <= bounds[1] else None


def expected(value):
    line = value[:-1] if value.endswith("\r") else value
    t = line.split(" ")
    get = (lambda n: t[n] if n < len(t) else None)
    request = get(8)
    action = None if request is None else re.match(r"[A-Za-z0-9_]*", request).group(0)
    m = None if request is None else re.search(r"item_id=([0-9]+)", request)
    item = None if m is None else as_int(m.group(1), INT64)
    return (as_int(get(6), INT64), action, as_int(get(5), INT32), item)


token = st.one_of(
    st.sampled_from(["", "-", "ID", "007", "-3", "+4", "99999999999", "9223372036854775808", "5\r",
                     "Buy?item_id=12&quantity=2", "/View?item_id=5", "search?q=Toys", "item_id=&item_id=44",
                     "AddtoCart?item_id=ID", "x_y9?item_id=1", "été", "GET", "[01/Mar/2026:10:00:00"]),
    st.text(alphabet="abcXYZ019_?=&/-", max_size=8),
    st.integers(min_value=-10, max_value=2 ** 40).map(str),
)
line = st.lists(token, max_size=18).map(" ".join).flatmap(
    lambda s: st.sampled_from([s, s + "\r", s + "\r\r", s + "  "]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=150, max_size=150))
def test_parser_matches_rules(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    got = {r.line_id: (r.user_id, r.action, r.rating, r.item_id) for r in parse_access_lines(df).collect()}
    assert len(got) == len(lines)
    for i, value in enumerate(lines):
        assert got[i] == expected(value), value
