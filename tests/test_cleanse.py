"""Cleansing rules checked against plain-Python versions on rows built here."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakehold.functions.dates import completed_years, decode_int_date
from lakehold.functions.text import GENDER_LABELS, clean, country_label, label
from lakehold.operators.cleanse import reconcile_measures, silver_customers, silver_products


# White space as the cleansing rule defines it: ASCII spacing controls, NEL
# and the Unicode space, line and paragraph separators.
_EDGE = re.compile("^[ \t\n\x0b\x0c\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
                   "|[ \t\n\x0b\x0c\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+$")


def python_clean(text):
    if text is None:
        return None
    return _EDGE.sub("", text) or None


def test_clean_and_labels(spark):
    values = [None, "", "  ", " f", "FEMALE ", "\tm\r", " Male　", "x", "Fe male"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(clean("v").alias("c"), label("v", GENDER_LABELS).alias("g")).collect()
    assert [r.c for r in got] == [python_clean(v) for v in values]
    assert [r.g for r in got] == ["Unknown", "Unknown", "Unknown", "Female", "Female", "Male",
                                  "Male", "Unknown", "Unknown"]


def test_country_labels(spark):
    values = [None, " de", "germany", "España", "Narnia ", "", "usa"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.c for r in df.select(country_label("v").alias("c")).collect()]
    assert got == ["Unknown", "Germany", "Germany", "Spain", "Narnia", "Unknown", "United States"]


def test_decode_int_date(spark):
    values = [20240229, 20230229, 0, None, 2023131, 99999999, 19991231, -20240101]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r.d for r in df.select(decode_int_date("v").alias("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, dt.date(1999, 12, 31), None]


def test_completed_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 1),), (dt.date(2000, 1, 2),), (None,)], "b date")
    got = [r.a for r in df.select(completed_years("b", dt.date(2026, 1, 1)).alias("a")).collect()]
    assert got == [26, 25, None]


def python_reconcile(s, q, p):
    has = [v is not None and v > 0 for v in (s, q, p)]
    missing = has.count(False)
    if missing == 0:
        return (s, q, p, "ok" if s == q * p else "mismatch")
    if missing == 1:
        if not has[0]:
            return (q * p, q, p, "derived")
        if not has[1]:
            return (s, s // p, p, "derived") if s % p == 0 else (s, None, p, "incomplete")
        return (s, q, s // q, "derived") if s % q == 0 else (s, q, None, "incomplete")
    return tuple(v if h else None for v, h in zip((s, q, p), has)) + ("incomplete",)


measure = st.one_of(st.none(), st.integers(-5, 5), st.integers(1, 2_000_000_000))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(measure, measure, measure), min_size=1, max_size=40))
def test_reconcile_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "sls_sales int, sls_quantity int, sls_price int")
    got = [tuple(r) for r in reconcile_measures(df).collect()]
    assert got == [python_reconcile(*r) for r in rows]


def test_customers_pick_newest_then_smallest(spark):
    # Made-up customer rows: repeats, ties on the newest date, a NULL id and a NULL date.
    rows = [
        (1, "CU1", "Ann", "Bo", "M", "F", dt.date(2020, 1, 1)),
        (1, " CU1", "Ann", "Ab", "s", "f", dt.date(2021, 1, 1)),
        (1, "CU1", "Ann", "Ac", "S", "F", dt.date(2021, 1, 1)),
        (2, "CU2", None, "Zed", None, None, None),
        (2, "CU2", "Al", "Zed", "M", "M", None),
        (None, "CU3", "X", "Y", "M", "M", dt.date(2022, 1, 1)),
        (3, "CU3", "A", "B", "M", "M", dt.date(2022, 1, 1)),
        (3, "CU3", "A", "B", "M", "M", dt.date(2022, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "cst_id bigint, cst_key string, cst_firstname string, "
                               "cst_lastname string, cst_marital_status string, cst_gndr string, "
                               "cst_create_date date")
    got = {r.cst_id: r for r in silver_customers(df).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].cst_key, got[1].cst_lastname, got[1].cst_marital_status) == ("CU1", "Ab", "Single")
    assert (got[2].cst_firstname, got[2].cst_gndr) == ("Al", "Male")


def test_product_end_dates_repaired(spark):
    ts = dt.datetime
    rows = [
        (1, "AB-CD-P1", "n", 10, "m", ts(2020, 1, 1), ts(2019, 1, 1)),
        (2, "AB-CD-P1", "n", 12, "r", ts(2021, 3, 1, 8, 30), None),
        (3, "ab-cd-p2", "n", None, None, ts(2022, 1, 1), ts(2021, 1, 1)),
        (3, "ab-cd-p2", "n", None, None, ts(2022, 1, 1), ts(2021, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "prd_id bigint, prd_key string, prd_nm string, prd_cost int, "
                               "prd_line string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    got = {r.prd_id: r for r in silver_products(df).collect()}
    assert len(got) == 3 and silver_products(df).count() == 3
    assert got[1].prd_end_dt == ts(2021, 2, 28, 8, 30)
    assert (got[1].cat_id, got[1].prd_key, got[1].prd_line) == ("AB_CD", "P1", "Mainline")
    assert got[3].prd_end_dt is None and got[3].prd_key == "P2"


def test_frame_helpers(spark):
    from lakehold.operators.cleanse import (
        clean_text,
        decode_int_dates,
        latest_per_key,
        normalize_key,
        standardize_codes,
    )
    df = spark.createDataFrame(
        [(" XCU-1 ", " f ", 20240101, dt.date(2020, 1, 1)), ("xcu-1", "M", 0, dt.date(2021, 1, 1)),
         (None, "m", 20231301, None)],
        "cid string, gen string, d int, seen date")
    out = normalize_key(clean_text(df), "cid", "^X|-")
    out = decode_int_dates(standardize_codes(out, "gen", GENDER_LABELS), ["d"])
    rows = out.collect()
    assert [r.cid for r in rows] == ["CU1", "CU1", None]
    assert [r.gen for r in rows] == ["Female", "Male", "Male"]
    assert [r.d for r in rows] == [dt.date(2024, 1, 1), None, None]
    latest = latest_per_key(out, ["cid"], "seen").collect()
    assert [(r.cid, r.gen) for r in latest] == [("CU1", "Male")]
