"""Line validation: every edge case of the load rules, on lines built here."""

from __future__ import annotations

import pytest

from lakehold.operators.ingest import classify_lines, validate_lines
from lakehold.sources.feeds import Feed

# A small layout covering the three checked types.
PROBE = Feed(1, "TEST", "probe", "probe.csv", (("n", "int"), ("d", "date"), ("s", "text")))
STAMPS = Feed(2, "TEST", "stamps", "stamps.csv", (("n", "int"), ("t", "datetime")))

EMOJI = "\U0001F600"

CASES = [
    ("1,2024-02-29,a", None, (1, "2024-02-29", "a")),
    (",,", None, (None, None, None)),
    (" 2 ,2024-01-01, b ", None, (2, "2024-01-01", " b ")),
    ('3,2024-01-01,"q"', None, (3, "2024-01-01", '"q"')),
    ("4,2024-01-01,x,y", None, (4, "2024-01-01", "x,y")),
    ("+5,2024-01-01,a\r", None, (5, "2024-01-01", "a")),
    ("-6,2024-01-01,a", None, (-6, "2024-01-01", "a")),
    ("5,2024-01-01", "field_count", None),
    ("x,2024-01-01,a", "bad_int", None),
    ("7.0,2024-01-01,a", "bad_int", None),
    ("2147483648,2024-01-01,a", "bad_int", None),
    ("2147483647,2024-01-01,a", None, (2147483647, "2024-01-01", "a")),
    ("6,2023-02-29,a", "bad_date", None),
    ("7,2024,a", "bad_date", None),
    ("7, 2024-01-01,a", "bad_date", None),
    ("x,2023-02-29," + "z" * 51, "bad_int", None),
    ("8,2024-01-01," + "z" * 50, None, (8, "2024-01-01", "z" * 50)),
    ("9,2024-01-01," + "z" * 51, "too_long", None),
    ("10,2024-01-01," + EMOJI * 25, None, (10, "2024-01-01", EMOJI * 25)),
    ("11,2024-01-01," + EMOJI * 26, "too_long", None),
    ("12,2024-01-01," + "é" * 50, None, (12, "2024-01-01", "é" * 50)),
]


def _lines(spark, file_name, texts):
    rows = [(file_name, 1, "n,d,s")] + [(file_name, i + 2, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_edge_cases(spark):
    lines = _lines(spark, PROBE.file_name, [c[0] for c in CASES] + ["", "\r"])
    got = {r.line_no: r for r in classify_lines(lines, PROBE).collect()}
    assert len(got) == len(CASES), "header and empty lines are not data"
    for i, (text, reason, values) in enumerate(CASES):
        row = got[i + 2]
        assert row.reason == reason, text
        if values is not None:
            n, d, s = values
            assert row.n == n and (str(row.d) if row.d else None) == d and row.s == s, text


def test_datetime_forms(spark):
    lines = _lines(spark, STAMPS.file_name, [
        "1,2024-01-01", "2,2024-01-01 10:11:12", "3,2024-01-01 24:00:00", "4,2024-02-30 00:00:00",
        "5,2024-01-01T10:11:12", "6,"])
    got = {r.n: r for r in classify_lines(lines, STAMPS).collect()}
    assert got[1].reason is None and str(got[1].t) == "2024-01-01 00:00:00"
    assert got[2].reason is None and str(got[2].t) == "2024-01-01 10:11:12"
    assert got[3].reason == got[4].reason == got[5].reason == "bad_date"
    assert got[6].reason is None and got[6].t is None


@pytest.mark.parametrize("feeds", [(PROBE,), (PROBE, STAMPS)])
def test_validate_matches_classify(spark, feeds):
    lines = _lines(spark, PROBE.file_name, [c[0] for c in CASES]).unionByName(
        _lines(spark, STAMPS.file_name, ["1,2024-01-01", "x,2024-01-01"]))
    outcomes = {(r.file_name, r.line_no): r.outcome for r in validate_lines(lines, feeds).collect()}
    for feed in feeds:
        for r in classify_lines(lines, feed).collect():
            assert outcomes[(feed.file_name, r.line_no)] == (r.reason or "loaded")
