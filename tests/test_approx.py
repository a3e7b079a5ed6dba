"""Approximate queries stay within their stated error of an exact computation."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from lakehold.plans import quality_jobs as Q
from lakehold.plans import report_jobs as R
from lakehold.plans.layers import Layers


def test_approx_distinct_customers_monthly(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    fact = Layers.from_folder(spark, folder).fact_sales
    exact = {r.month: (r.lines, r.n) for r in fact.groupBy(
        F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(F.col("customer_key") != -1, F.col("customer_key"))).alias("n")
    ).collect()}
    got = R.approx_distinct_customers_monthly(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        lines, n = exact[r.month]
        assert r.lines == lines
        assert abs(r.approx_customers - n) <= 0.05 * n


def test_approx_order_value_quantiles(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    fact = Layers.from_folder(spark, folder).fact_sales
    orders = fact.groupBy("order_number").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("v"),
        F.year(F.min("order_date")).alias("year")).collect()
    by_year = defaultdict(list)
    for o in orders:
        by_year[o.year].append(o.v)
    got = R.approx_order_value_quantiles(spark, folder).collect()
    assert {r.year for r in got} == set(by_year)
    for r in got:
        values = sorted(by_year[r.year])
        n = len(values)
        assert r.orders == n
        for q, est in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = max(1, math.ceil(q * n))
            lo = values[max(0, target - 1 - math.ceil(0.01 * n))]
            hi = values[min(n - 1, target - 1 + math.ceil(0.01 * n))]
            assert lo <= est <= hi, (r.year, q, est, lo, hi)


def test_approx_data_dictionary(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {(r.table_name, r.column_name): r for r in Q.data_dictionary(spark, folder).collect()}
    got = Q.approx_data_dictionary(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.table_name, r.column_name)]
        assert (r.rows, r.null_count) == (e.rows, e.null_count)
        assert abs(r.approx_distinct - e.distinct_count) <= 0.05 * e.distinct_count
