"""The log-line grammar, field typing and the time check."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sessionlens.functions.logformat import FIELD_NAMES, LINE_PATTERN
from sessionlens.functions.periods import timeout_ms
from sessionlens.operators.ingest import classify_lines, ingest_lines, parse_lines, quarantine_lines

# Made up for the test: a load-balancer line in the documented format.
BASE = (
    '2024-01-01T00:00:00.000900Z lb 192.0.2.1:5000 10.0.0.1:80 0.000022 0.026109 0.00002 200 200 0 699 '
    '"GET https://shop.example.com:443/a?x=1 HTTP/1.1" "Agent/1.0 (X; Y)" CIPHER TLSv1.2'
)
REQUEST = '"GET https://shop.example.com:443/a?x=1 HTTP/1.1"'

CASES = {
    "base": BASE,
    "no_tail": BASE.split(' "Agent')[0],
    "dash_request": BASE.replace("200 200", "- -").replace(REQUEST, '"- - - "'),
    "ipv6": BASE.replace("192.0.2.1:5000", "2001:db8::1:5000"),
    "empty_port_bad_numbers": BASE.replace("192.0.2.1:5000", "192.0.2.1:").replace("0.026109", "1.2.3").replace(" 0 699 ", " - 699 "),
    "no_backend": BASE.replace("10.0.0.1:80 0.000022 0.026109 0.00002", "- -1 -1 -1"),
    "space_in_url": BASE.replace("/a?x=1", "/a b"),
    "leading_token": "proxy-hop " + BASE,
    "empty": "",
    "junk_time": BASE.replace("2024-01-01T00:00:00.000900Z", "junk"),
    "impossible_day": BASE.replace("2024-01-01T", "2024-02-30T"),
    "trailing_spaces": BASE + "  ",
    "carriage_return_in_tail": BASE + "\r",
}


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(i, name, line) for i, (name, line) in enumerate(CASES.items())]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line string")
    return {r["file_name"]: r for r in classify_lines(lines).collect()}


def test_base_line_fields_and_time(classified):
    r = classified["base"]
    assert r["reason"] is None
    assert (r["client_ip"], r["client_port"], r["backend_ip"], r["backend_port"]) == ("192.0.2.1", 5000, "10.0.0.1", 80)
    assert r["request_secs"] == pytest.approx(0.000022)
    assert (r["received_bytes"], r["sent_bytes"]) == (0, 699)
    assert (r["method"], r["url"], r["protocol"]) == ("GET", "https://shop.example.com:443/a?x=1", "HTTP/1.1")
    assert r["ts_ms"] == 1704067200000


def test_valid_variants(classified):
    assert classified["no_tail"]["reason"] is None
    dash = classified["dash_request"]
    assert dash["reason"] is None and (dash["method"], dash["url"], dash["protocol"]) == ("-", "-", "- ")
    assert dash["balancer_status"] == "-"
    assert classified["ipv6"]["client_ip"] == "2001:db8::1"
    bad_numbers = classified["empty_port_bad_numbers"]
    assert bad_numbers["reason"] is None
    assert (bad_numbers["client_port"], bad_numbers["backend_secs"], bad_numbers["received_bytes"]) == (None, None, None)
    assert classified["trailing_spaces"]["reason"] is None
    assert classified["carriage_return_in_tail"]["reason"] is None


@pytest.mark.parametrize("name", ["no_backend", "space_in_url", "leading_token", "empty"])
def test_format_rejects(classified, name):
    assert classified[name]["reason"] == "format"
    assert classified[name]["ts_iso"] is None


@pytest.mark.parametrize("name", ["junk_time", "impossible_day"])
def test_time_rejects(classified, name):
    assert classified[name]["reason"] == "time"


def test_hits_plus_quarantine_cover_every_line(spark):
    rows = [(i, "f", line) for i, line in enumerate(CASES.values())]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line string")
    hit_ids = {r[0] for r in ingest_lines(lines).select("line_id").collect()}
    bad = quarantine_lines(lines).collect()
    bad_ids = {r["line_id"] for r in bad}
    assert hit_ids.isdisjoint(bad_ids) and hit_ids | bad_ids == set(range(len(rows)))
    assert {r["line"] for r in bad} >= {"", CASES["leading_token"]}


def test_fraction_digits_and_truncation(spark):
    times = ["2015-07-22T17:42:04.834900Z", "2015-07-22T17:42:04Z", "2015-07-22T17:42:04.1Z", "2015-07-22T17:42:04.123456789Z"]
    rows = [(i, BASE.replace("2024-01-01T00:00:00.000900Z", t)) for i, t in enumerate(times)]
    out = ingest_lines(spark.createDataFrame(rows, "line_id long, line string")).orderBy("line_id")
    got = [(r["ts_ms"], r["ts"].microsecond) for r in out.collect()]
    assert got == [(1437586924834, 834900), (1437586924000, 0), (1437586924100, 100000), (1437586924123, 123456)]


def test_fields_with_odd_characters_and_empty_groups(spark):
    # Made up for the test: control and non-ASCII characters inside fields, and empty groups.
    odd = BASE.replace("/a?x=1", "/a\u0001b\tc\u00e9").replace("HTTP/1.1", "")
    dash = BASE.replace(REQUEST, '"- - - "')
    rows = [(1, odd), (2, dash)]
    out = {r["line_id"]: r for r in parse_lines(spark.createDataFrame(rows, "line_id long, line string")).collect()}
    assert out[1]["url"] == "https://shop.example.com:443/a\u0001b\tc\u00e9" and out[1]["protocol"] == ""
    assert (out[2]["method"], out[2]["url"], out[2]["protocol"]) == ("-", "-", "- ")


def test_timeout_periods():
    assert timeout_ms("15m") == 900_000
    assert timeout_ms("PT15M") == 900_000
    assert timeout_ms("1h30m") == 5_400_000
    assert timeout_ms("90s") == 90_000
    assert timeout_ms("90.7s") == 90_000
    assert timeout_ms(1234) == 1234
    assert timeout_ms("1H30M") == 5_400_000
    assert timeout_ms("pt2h") == 7_200_000
    assert timeout_ms("0.9s") == 0
    for text in ("fifteen", "900000", "30m1h", "1m1m", "1.5m", "", "PT", "15 m", "-5m"):
        with pytest.raises(ValueError):
            timeout_ms(text)


# Pieces that random lines are assembled from, odd ones included: empty
# fields, dashes, colons, quotes, tabs, non-ASCII text and the "- " protocol.
_PIECES = st.sampled_from(
    ["", "-", "0", "12", "1.5", "1.2.3", "-1", "a", "x:1", "::1:80", '"', '"GET', "HTTP/1.1", "HTTP/1.1\"",
     "- ", "\t", "naïve", "%20", "1.2.3.4:5", "10.0.0.1:80", "200", "/a?b=c"]
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.lists(st.lists(_PIECES, min_size=1, max_size=3), min_size=12, max_size=20), quoted=st.integers(0, 19))
def test_parse_matches_a_plain_regex(spark, parts, quoted):
    # Made up for the test: near-log lines built from random pieces.
    tokens = ["".join(p) for p in parts]
    if quoted < len(tokens):
        tokens[quoted] = '"' + tokens[quoted]
    line = " ".join(tokens)
    got = parse_lines(spark.createDataFrame([(1, line)], "line_id long, line string")).first()
    m = re.fullmatch(LINE_PATTERN, line, flags=re.DOTALL)
    want = list(m.groups()) if m else [None] * 16
    assert [got[name] for name in FIELD_NAMES] == want


def test_known_line_matches_a_plain_regex(spark):
    m = re.fullmatch(LINE_PATTERN, BASE, flags=re.DOTALL)
    got = parse_lines(spark.createDataFrame([(1, BASE)], "line_id long, line string")).first()
    assert [got[name] for name in FIELD_NAMES] == list(m.groups())


_FREE = st.text(alphabet=st.sampled_from(list('ab:-."\t/?=é0')), max_size=6)
_DIGITS = st.text(alphabet="0123456789", max_size=4)
_DECIMAL = st.text(alphabet="0123456789.", max_size=5)
_STATUS = st.one_of(st.just("-"), _DIGITS)
_BYTES = st.text(alphabet="0123456789-", max_size=4)


@settings(max_examples=80, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    head=st.tuples(_FREE, _FREE, _FREE, _DIGITS, _FREE, _DIGITS),
    timings=st.tuples(_DECIMAL, _DECIMAL, _DECIMAL),
    codes=st.tuples(_STATUS, _STATUS, _BYTES, _BYTES),
    request=st.tuples(_FREE, _FREE, st.one_of(st.just("- "), _FREE)),
    tail=st.text(alphabet=st.sampled_from(list(' a"\t-é')), max_size=8),
)
def test_parse_of_grammar_lines_matches_a_plain_regex(spark, head, timings, codes, request, tail):
    # Made up for the test: lines built from the grammar with random field text.
    ts, lb, ip, port, backend, bport = head
    line = (
        f"{ts} {lb} {ip}:{port} {backend}:{bport} {' '.join(timings)} {' '.join(codes)} "
        f'"{request[0]} {request[1]} {request[2]}"{tail}'
    )
    got = parse_lines(spark.createDataFrame([(1, line)], "line_id long, line string")).first()
    m = re.fullmatch(LINE_PATTERN, line, flags=re.DOTALL)
    want = list(m.groups()) if m else [None] * 16
    assert [got[name] for name in FIELD_NAMES] == want
