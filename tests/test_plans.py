"""Plan properties the jobs rely on at scale: pruned scans and pushed filters."""

from __future__ import annotations

import re

import pytest

from lakehold.functions.dates import decode_int_date
from lakehold.operators.ingest import classify_lines
from lakehold.operators.reports import sales_trend_daily
from lakehold.plans import quality_jobs, report_jobs
from lakehold.plans.layers import Layers
from lakehold.sources.feeds import feed
from lakehold.sources.landing import read_landing_table


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _read_schemas(plan: str, table: str) -> list[str]:
    blocks = plan.split("Scan parquet")
    return [re.search(r"ReadSchema: (struct<[^\n]*>)", b).group(1)
            for b in blocks[1:] if f"{table}.parquet" in b]


def test_report_reads_only_needed_columns(spark, data_dir, capsys):
    layers = Layers.from_folder(spark, f"{data_dir}/sf0.001")
    plan = _plan(sales_trend_daily(layers.fact_sales), capsys)
    # Only the key is needed to tell known customers from unknown ones.
    assert _read_schemas(plan, "crm_cust_info") == ["struct<cst_id:bigint>"]
    sales = _read_schemas(plan, "crm_sales_details")
    assert sales and all("sls_due_dt" not in s and "sls_ship_dt" not in s for s in sales)


def test_feed_filter_reaches_the_landing_scan(spark, data_dir, capsys):
    lines = read_landing_table(spark, f"{data_dir}/sf0.001/landing_lines.parquet")
    plan = _plan(classify_lines(lines, feed("crm_sales_details")), capsys)
    assert "EqualTo(file_name,source_crm/sales_details.csv)" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("report", [report_jobs.key_metrics_rollup, report_jobs.next_category_purchases,
                                    report_jobs.sales_by_subcategory, report_jobs.customer_report,
                                    quality_jobs.quality_report_sales], ids=lambda report: report.__name__)
def test_steps_that_fill_memory_keep_the_set_number_of_tasks(spark, data_dir, capsys, report):
    assert "REPARTITION_BY_NUM" in _plan(report(spark, f"{data_dir}/sf0.001"), capsys)


def test_dates_are_calculated_and_equal_parsed_ones(spark, capsys):
    years = "array(0, 1, 999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10000)"
    days = spark.range(10000).selectExpr("id", f"explode({years}) AS year").selectExpr("cast(year * 10000 + id AS int) AS day")
    parsed = "CASE WHEN day BETWEEN 10000000 AND 99999999 THEN try_to_date(cast(day AS string), 'yyyyMMdd') END"
    decoded = days.select("day", decode_int_date("day").alias("date"))
    assert "gettimestamp" not in _plan(decoded, capsys)
    assert decoded.where(f"NOT (date <=> {parsed})").count() == 0
    assert decoded.where("date IS NOT NULL").count() == 5 * 365 + 2 * 366


def test_each_field_is_typed_once(spark, data_dir, capsys):
    lines = read_landing_table(spark, f"{data_dir}/sf0.001/landing_lines.parquet")
    sales = feed("crm_sales_details")
    classify_lines(lines, sales).explain()
    assert capsys.readouterr().out.count("try_cast") == sum(kind == "int" for _, kind in sales.columns)
