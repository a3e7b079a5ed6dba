"""Every query with reference SQL equals that SQL run in DuckDB over the same tables.

The SQL states each rule independently of the Spark code. Queries run over
the smallest scale and over the ``odd`` tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from lakehold.plans import bronze_jobs as B
from lakehold.plans import history_jobs as H
from lakehold.plans import quality_jobs as Q
from lakehold.plans import report_jobs as R
from lakehold.plans import warehouse_jobs as W
from lakehold.plans.star_sql import over_star
from lakehold.plans.warehouse_jobs import StarCheckFailed
from tests.conftest import assert_same, duckdb_over

PAIRS = {
    "load_crm_cust_info": (B.load_crm_cust_info, B.LOADED_CRM_CUST_INFO_SQL),
    "load_crm_prd_info": (B.load_crm_prd_info, B.LOADED_CRM_PRD_INFO_SQL),
    "load_crm_sales_details": (B.load_crm_sales_details, B.LOADED_CRM_SALES_DETAILS_SQL),
    "load_erp_cust_az12": (B.load_erp_cust_az12, B.LOADED_ERP_CUST_AZ12_SQL),
    "load_erp_loc_a101": (B.load_erp_loc_a101, B.LOADED_ERP_LOC_A101_SQL),
    "load_erp_px_cat_g1v2": (B.load_erp_px_cat_g1v2, B.LOADED_ERP_PX_CAT_G1V2_SQL),
    "load_rejects": (B.load_rejects, B.REJECTED_LINES_SQL),
    "monthly_sales_entry": (B.monthly_sales_entry, B.MONTHLY_SALES_AS_LOADED_SQL),
    "stream_landing_validation": (B.stream_landing_validation, B.LINE_OUTCOMES_SQL),
    "silver_crm_cust_info": (W.silver_crm_cust_info, W.SILVER_CRM_CUST_INFO_SQL),
    "silver_crm_prd_info": (W.silver_crm_prd_info, W.SILVER_CRM_PRD_INFO_SQL),
    "silver_crm_sales_details": (W.silver_crm_sales_details, W.SILVER_CRM_SALES_DETAILS_SQL),
    "silver_erp_cust_az12": (W.silver_erp_cust_az12, W.SILVER_ERP_CUST_AZ12_SQL),
    "silver_erp_loc_a101": (W.silver_erp_loc_a101, W.SILVER_ERP_LOC_A101_SQL),
    "silver_erp_px_cat_g1v2": (W.silver_erp_px_cat_g1v2, W.SILVER_ERP_PX_CAT_G1V2_SQL),
    "dim_customer": (W.dim_customer, W.GOLD_DIM_CUSTOMER_SQL),
    "dim_product": (W.dim_product, W.GOLD_DIM_PRODUCT_SQL),
    "fact_sales": (W.fact_sales, W.GOLD_FACT_SALES_SQL),
    "build_warehouse": (W.build_warehouse, W.WAREHOUSE_ROW_COUNTS_SQL),
    "rerun_after_stop": (W.rerun_after_stop, W.WAREHOUSE_ROW_COUNTS_SQL),
    "build_gold": (W.build_gold, W.GOLD_ROW_COUNTS_SQL),
    "quality_report_customers": (Q.quality_report_customers, Q.QUALITY_CUSTOMERS_SQL),
    "quality_report_products": (Q.quality_report_products, Q.QUALITY_PRODUCTS_SQL),
    "quality_report_sales": (Q.quality_report_sales, Q.QUALITY_SALES_SQL),
    "measure_repair_summary": (Q.measure_repair_summary, Q.MEASURE_REPAIR_SUMMARY_SQL),
    "quality_report_erp": (Q.quality_report_erp, Q.QUALITY_ERP_SQL),
    "code_value_profile": (Q.code_value_profile, Q.CODE_VALUE_PROFILE_SQL),
    "duplicate_customer_records": (Q.duplicate_customer_records, Q.DUPLICATE_CUSTOMER_RECORDS_SQL),
    "product_cost_history": (Q.product_cost_history, Q.PRODUCT_COST_HISTORY_SQL),
    "customer_source_coverage": (Q.customer_source_coverage, Q.CUSTOMER_SOURCE_COVERAGE_SQL),
    "integrity_report": (Q.integrity_report, Q.INTEGRITY_REPORT_SQL),
    "orphan_sales_lines": (Q.orphan_sales_lines, Q.ORPHAN_SALES_LINES_SQL),
    "data_dictionary": (Q.data_dictionary, Q.GOLD_PROFILE_SQL),
    "bronze_data_dictionary": (Q.bronze_data_dictionary, Q.BRONZE_PROFILE_SQL),
    "key_metrics": (R.key_metrics, R.KEY_METRICS_SQL),
    "key_metrics_rollup": (R.key_metrics_rollup, R.KEY_METRICS_ROLLUP_SQL),
    "customer_report": (R.customer_report, R.CUSTOMER_REPORT_SQL),
    "customer_segments": (R.customer_segments, R.CUSTOMER_SEGMENTS_SQL),
    "product_report": (R.product_report, R.PRODUCT_REPORT_SQL),
    "top_products_by_sales": (R.top_products_by_sales, R.TOP_PRODUCTS_BY_SALES_SQL),
    "bottom_products_by_sales": (R.bottom_products_by_sales, R.BOTTOM_PRODUCTS_BY_SALES_SQL),
    "top_products_per_category": (R.top_products_per_category, R.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "top_customers_by_sales": (R.top_customers_by_sales, R.TOP_CUSTOMERS_BY_SALES_SQL),
    "sales_trend_monthly": (R.sales_trend_monthly, R.SALES_TREND_MONTHLY_SQL),
    "sales_trend_yearly": (R.sales_trend_yearly, R.SALES_TREND_YEARLY_SQL),
    "sales_trend_daily": (R.sales_trend_daily, R.SALES_TREND_DAILY_SQL),
    "sales_growth_monthly": (R.sales_growth_monthly, R.SALES_GROWTH_MONTHLY_SQL),
    "sales_by_country": (R.sales_by_country, R.SALES_BY_COUNTRY_SQL),
    "sales_by_category_year": (R.sales_by_category_year, R.SALES_BY_CATEGORY_YEAR_SQL),
    "sales_by_age_band": (R.sales_by_age_band, R.SALES_BY_AGE_BAND_SQL),
    "sales_by_customer_profile": (R.sales_by_customer_profile, R.SALES_BY_CUSTOMER_PROFILE_SQL),
    "sales_by_product_line": (R.sales_by_product_line, R.SALES_BY_PRODUCT_LINE_SQL),
    "sales_by_subcategory": (R.sales_by_subcategory, R.SALES_BY_SUBCATEGORY_SQL),
    "customer_cohorts": (R.customer_cohorts, R.CUSTOMER_COHORTS_SQL),
    "repeat_purchase_rate": (R.repeat_purchase_rate, R.REPEAT_PURCHASE_RATE_SQL),
    "shipping_delays_monthly": (R.shipping_delays_monthly, R.SHIPPING_DELAYS_MONTHLY_SQL),
    "late_shipments": (R.late_shipments, R.LATE_SHIPMENTS_SQL),
    "rfm_scores": (R.rfm_scores, R.RFM_SCORES_SQL),
    "new_customers_by_month": (R.new_customers_by_month, R.NEW_CUSTOMERS_BY_MONTH_SQL),
    "customer_order_gaps": (R.customer_order_gaps, R.CUSTOMER_ORDER_GAPS_SQL),
    "order_size_distribution": (R.order_size_distribution, R.ORDER_SIZE_DISTRIBUTION_SQL),
    "product_price_spread": (R.product_price_spread, R.PRODUCT_PRICE_SPREAD_SQL),
    "product_abc_classes": (R.product_abc_classes, R.PRODUCT_ABC_CLASSES_SQL),
    "next_category_purchases": (R.next_category_purchases, R.NEXT_CATEGORY_PURCHASES_SQL),
    "margin_at_sale_cost": (R.margin_at_sale_cost, R.MARGIN_AT_SALE_COST_SQL),
    "load_history": (H.load_history, H.FEED_HISTORY_SQL),
    "load_batches": (H.load_batches, H.RUN_OUTCOMES_SQL),
    "load_anomalies": (H.load_anomalies, H.UNUSUAL_LOADS_SQL),
    "sales_change_drivers": (R.sales_change_drivers, R.SALES_CHANGE_DRIVERS_SQL),
    "build_silver": (W.build_silver, W.SILVER_ROW_COUNTS_SQL),
}

FOLDERS = ("sf0.001", "odd")

# Queries also run over the odd tables: every layer, and the reports whose
# rules depend most on NULLs, repeats and duplicate keys.
ODD = {
    "load_crm_cust_info", "load_crm_prd_info", "load_crm_sales_details", "load_erp_cust_az12",
    "load_erp_loc_a101", "load_erp_px_cat_g1v2", "load_rejects", "monthly_sales_entry",
    "silver_crm_cust_info", "silver_crm_prd_info", "silver_crm_sales_details",
    "silver_erp_cust_az12", "silver_erp_loc_a101", "silver_erp_px_cat_g1v2",
    "dim_customer", "dim_product", "fact_sales", "build_warehouse",
    "quality_report_customers", "quality_report_products", "quality_report_sales",
    "quality_report_erp", "code_value_profile",
    "duplicate_customer_records", "product_cost_history", "integrity_report",
    "orphan_sales_lines", "bronze_data_dictionary", "key_metrics", "customer_report",
    "rfm_scores", "customer_order_gaps", "product_price_spread", "sales_growth_monthly",
    "customer_cohorts", "top_products_per_category", "product_report", "top_products_by_sales",
    "bottom_products_by_sales", "key_metrics_rollup", "sales_by_category_year", "sales_by_product_line",
    "sales_by_subcategory", "build_gold", "data_dictionary", "product_abc_classes", "next_category_purchases",
    "margin_at_sale_cost", "load_history", "load_batches", "load_anomalies", "sales_change_drivers", "build_silver",
}

CASES = [(name, folder) for name in sorted(PAIRS) for folder in FOLDERS
         if folder != "odd" or name in ODD]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {name: duckdb_over(f"{data_dir}/{name}") for name in FOLDERS}


# Builds that publish the star refuse to when a dimension key repeats.
BUILDS = {"build_gold", "build_warehouse", "rerun_after_stop"}

DUPLICATE_DIMENSION_KEYS_SQL = over_star("""
SELECT (SELECT count(*) FROM (SELECT customer_key FROM dim_customer GROUP BY 1 HAVING count(*) > 1) a)
     + (SELECT count(*) FROM (SELECT product_key FROM dim_product GROUP BY 1 HAVING count(*) > 1) b)""")


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_matches_reference_sql(spark, data_dir, connections, folder, name):
    query, sql = PAIRS[name]
    con = connections[folder]
    if name in BUILDS and con.execute(DUPLICATE_DIMENSION_KEYS_SQL).fetchone()[0]:
        with pytest.raises(StarCheckFailed):
            query(spark, f"{data_dir}/{folder}")
        return
    assert_same(query(spark, f"{data_dir}/{folder}"), con, sql)
