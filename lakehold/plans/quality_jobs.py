"""Data-quality and documentation jobs over a folder of bronze tables.

Rule reports count defects in the raw bronze tables (what the silver layer
repairs); integrity and dictionary jobs check and describe the gold star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakehold.operators import quality as Q
from lakehold.plans.layers import Layers
from lakehold.functions.text import (
    COUNTRY_LABELS,
    GENDER_LABELS,
    MARITAL_LABELS,
    PRODUCT_LINE_LABELS,
)
from lakehold.plans.star_sql import EDGE_SPACE, over_silver, over_star, silver_sales_sql
from lakehold.plans.star_sql import label_sql as _label_sql

# What each gold column holds, for the data dictionary.
GOLD_DESCRIPTIONS = {
    "dim_customer": {
        "customer_key": "CRM customer id; -1 is the unknown member",
        "customer_number": "CRM business key (CU + 10 digits)",
        "first_name": "First name, trimmed",
        "last_name": "Last name, trimmed",
        "country": "Country from the ERP location feed, standardized; Unknown without one",
        "marital_status": "Married, Single or Unknown",
        "gender": "CRM gender, else ERP gender; Female, Male or Unknown",
        "birthdate": "ERP birth date; dates after the reporting date removed",
        "create_date": "CRM record creation date",
    },
    "dim_product": {
        "product_key": "Id of the product's current version; -1 is the unknown member",
        "product_number": "Product number used by sales lines",
        "product_name": "Product name, trimmed",
        "category_id": "ERP category id derived from the product key",
        "category": "ERP category; Unknown without a match",
        "subcategory": "ERP subcategory; Unknown without a match",
        "maintenance": "Whether the category needs maintenance (Yes/No)",
        "product_line": "Mainline, Regional, Specialty, Trade or Unknown",
        "cost": "Current cost in whole currency units",
        "start_date": "Start of the current version",
    },
    "fact_sales": {
        "order_number": "Sales order number",
        "product_key": "Product dimension key; -1 when the product is unknown",
        "customer_key": "Customer dimension key; -1 when the customer is unknown",
        "order_date": "Order date; NULL when the source date was invalid",
        "ship_date": "Ship date; NULL when the source date was invalid",
        "due_date": "Due date; NULL when the source date was invalid",
        "sales_amount": "Line amount after reconciliation with quantity x price",
        "quantity": "Units",
        "price": "Unit price",
    },
}


def _layers(spark: SparkSession, folder: str) -> Layers:
    return Layers.from_folder(spark, folder)


def quality_report_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Defect counts in bronze CRM customers, one row per rule."""
    return Q.quality_customers(_layers(spark, folder).bronze["crm_cust_info"])


def quality_report_products(spark: SparkSession, folder: str) -> DataFrame:
    """Defect counts in bronze CRM product versions, one row per rule."""
    lay = _layers(spark, folder)
    return Q.quality_products(lay.bronze["crm_prd_info"], lay.silver["erp_px_cat_g1v2"])


def quality_report_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Defect counts in bronze CRM sales lines, one row per rule."""
    return Q.quality_sales(_layers(spark, folder).bronze["crm_sales_details"])


def quality_report_erp(spark: SparkSession, folder: str) -> DataFrame:
    """Defect counts in the three bronze ERP tables, one row per table and rule."""
    b = _layers(spark, folder).bronze
    return Q.quality_erp(b["erp_cust_az12"], b["erp_loc_a101"], b["erp_px_cat_g1v2"])


def measure_repair_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, raw and repaired sales per measure status."""
    return Q.measure_repair_summary(_layers(spark, folder).bronze["crm_sales_details"])


def code_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw code values with their counts and standard labels."""
    return Q.code_value_profile(_layers(spark, folder).bronze)


def duplicate_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """CRM customer ids held by more than one bronze row."""
    return Q.duplicate_customer_records(_layers(spark, folder).bronze["crm_cust_info"])


def product_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    """Product versions in start order with the change in cost."""
    return Q.product_cost_history(_layers(spark, folder).silver["crm_prd_info"])


def customer_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How CRM customers match ERP demographics and locations."""
    s = _layers(spark, folder).silver
    return Q.customer_source_coverage(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Referential checks over the star, one row per check."""
    lay = _layers(spark, folder)
    return Q.integrity_report(lay.fact_sales, lay.dim_customer, lay.dim_product,
                              lay.silver["erp_cust_az12"])


def orphan_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines whose customer or product is unknown, with their source keys."""
    return Q.orphan_sales_lines(_layers(spark, folder).fact_with_source_keys())


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every gold column: type, nulls, distinct values, min, max, description."""
    gold = _layers(spark, folder).gold
    out = None
    for name, df in gold.items():
        part = Q.profile_table(name, df, descriptions=GOLD_DESCRIPTIONS[name])
        out = part if out is None else out.unionByName(part)
    return out


def bronze_data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every raw bronze column, blanks included."""
    out = None
    for name, df in _layers(spark, folder).bronze.items():
        part = Q.profile_table(name, df, blanks=True)
        out = part if out is None else out.unionByName(part)
    return out


def approx_data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap profile of every gold column: exact nulls, approximate distinct count."""
    out = None
    for name, df in _layers(spark, folder).gold.items():
        part = Q.sketch_table(name, df).select(
            "table_name", "column_name", "rows", "null_count", "approx_distinct")
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB) over the bronze tables for the jobs above.
def _pad(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '{EDGE_SPACE}'), false)"


def _clean(x: str) -> str:
    return f"NULLIF(regexp_replace({x}, '{EDGE_SPACE}', '', 'g'), '')"


def _rules(table: str, rules: dict[str, str], extra_from: str = "") -> str:
    cols = ",\n  ".join(f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS {name}"
                        for name, cond in rules.items())
    names = ", ".join(rules)
    return f"""
SELECT rule, rows_checked, violations FROM (
  SELECT CAST(count(*) AS BIGINT) AS rows_checked,
  {cols}
  FROM {table} {extra_from}) w
UNPIVOT (violations FOR rule IN ({names}))"""


QUALITY_CUSTOMERS_SQL = f"""
WITH t AS (SELECT *, count(*) OVER (PARTITION BY cst_id) AS id_rows FROM crm_cust_info)
SELECT * FROM ({_rules('t', {
    'null_id': 'cst_id IS NULL',
    'duplicate_id': 'cst_id IS NOT NULL AND id_rows > 1',
    'padded_text': ' OR '.join(_pad(c) for c in ('cst_key', 'cst_firstname', 'cst_lastname',
                                               'cst_marital_status', 'cst_gndr')),
    'bad_marital': f"coalesce(upper({_clean('cst_marital_status')}) NOT IN ('M', 'S'), true)",
    'bad_gender': f"coalesce(upper({_clean('cst_gndr')}) NOT IN ('F', 'M'), true)",
    'null_create_date': 'cst_create_date IS NULL',
})}) r
UNION ALL
SELECT 'repeated_row', (SELECT count(*) FROM crm_cust_info),
       (SELECT count(*) FROM crm_cust_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_cust_info) d)"""

QUALITY_PRODUCTS_SQL = over_silver(f"""
SELECT * FROM ({_rules('t', {
    'null_cost': 'prd_cost IS NULL',
    'negative_cost': 'prd_cost < 0',
    'end_before_start': 'prd_end_dt < prd_start_dt',
    'padded_text': ' OR '.join(_pad(c) for c in ('prd_key', 'prd_nm', 'prd_line')),
    'bad_line': f"coalesce(upper({_clean('prd_line')}) NOT IN ('M', 'R', 'S', 'T'), true)",
    'lower_case_key': 'prd_key <> upper(prd_key)',
    'unknown_category': 'NOT known',
})}) r
UNION ALL
SELECT 'repeated_row', (SELECT count(*) FROM crm_prd_info),
       (SELECT count(*) FROM crm_prd_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_prd_info) d)""",
    ctes=f"""t AS (SELECT p.*, EXISTS (SELECT 1 FROM silver_erp_px_cat_g1v2 x
               WHERE x.id = replace(substr(upper({_clean('p.prd_key')}), 1, 5), '-', '_')) AS known
           FROM crm_prd_info p)""")

_VALID = ("CASE WHEN {c} BETWEEN 10000000 AND 99999999 "
          "THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")

QUALITY_SALES_SQL = f"""
WITH t AS (SELECT *, {_VALID.format(c='sls_order_dt')} AS o, {_VALID.format(c='sls_ship_dt')} AS s,
                  {_VALID.format(c='sls_due_dt')} AS d FROM crm_sales_details)
SELECT * FROM ({_rules('t', {
    'bad_order_date': 'o IS NULL',
    'bad_ship_date': 's IS NULL',
    'bad_due_date': 'd IS NULL',
    'ship_before_order': 's < o',
    'ship_after_due': 's > d',
    'missing_measure': ('coalesce(sls_sales <= 0, true) OR coalesce(sls_quantity <= 0, true) '
                        'OR coalesce(sls_price <= 0, true)'),
    'measure_mismatch': ('sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0 AND '
                         'CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price'),
    'null_customer': 'sls_cust_id IS NULL',
    'padded_product_key': _pad('sls_prd_key'),
})}) r
UNION ALL
SELECT 'repeated_row', (SELECT count(*) FROM crm_sales_details),
       (SELECT count(*) FROM crm_sales_details)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_sales_details) d)"""

MEASURE_REPAIR_SUMMARY_SQL = f"""
SELECT measure_status, CAST(count(*) AS BIGINT) AS lines, CAST(sum(raw_sales) AS BIGINT) AS raw_sales,
       CAST(sum(sls_sales) AS BIGINT) AS repaired_sales
FROM ({silver_sales_sql(keep_raw_sales=True)}) x
GROUP BY measure_status"""

DUPLICATE_CUSTOMER_RECORDS_SQL = """
SELECT CAST(cst_id AS BIGINT) AS cst_id, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM crm_cust_info d WHERE d.cst_id = c.cst_id) x) AS BIGINT)
         AS distinct_rows,
       max(cst_create_date) AS newest_create_date,
       coalesce((SELECT count(*) FROM (SELECT DISTINCT * FROM crm_cust_info d WHERE d.cst_id = c.cst_id
                  AND d.cst_create_date = (SELECT max(cst_create_date) FROM crm_cust_info e
                                           WHERE e.cst_id = c.cst_id)) y) >= 2, false) AS tied_newest
FROM crm_cust_info c WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) >= 2"""

PRODUCT_COST_HISTORY_SQL = over_silver("""
SELECT prd_key, prd_id, CAST(row_number() OVER w AS INTEGER) AS version_no, prd_start_dt, prd_end_dt,
       prd_cost, lag(prd_cost) OVER w AS prev_cost,
       CAST(prd_cost - lag(prd_cost) OVER w AS INTEGER) AS cost_change,
       lead(prd_id) OVER w IS NULL AND row_number() OVER w = count(*) OVER (PARTITION BY prd_key) AS is_current
FROM silver_crm_prd_info WHERE prd_key IS NOT NULL
WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST)""")

CUSTOMER_SOURCE_COVERAGE_SQL = over_silver("""
SELECT in_demographics, in_location, CAST(count(*) AS BIGINT) AS customers,
       (SELECT CAST(count(*) AS BIGINT) FROM silver_erp_cust_az12 a
        WHERE a.cid NOT IN (SELECT upper(cst_key) FROM silver_crm_cust_info WHERE cst_key IS NOT NULL))
         AS erp_only_demographics,
       (SELECT CAST(count(*) AS BIGINT) FROM silver_erp_loc_a101 l
        WHERE l.cid NOT IN (SELECT upper(cst_key) FROM silver_crm_cust_info WHERE cst_key IS NOT NULL))
         AS erp_only_locations
FROM (SELECT EXISTS (SELECT 1 FROM silver_erp_cust_az12 a WHERE a.cid = upper(c.cst_key)) AS in_demographics,
             EXISTS (SELECT 1 FROM silver_erp_loc_a101 l WHERE l.cid = upper(c.cst_key)) AS in_location
      FROM silver_crm_cust_info c) x
GROUP BY 1, 2""")

INTEGRITY_REPORT_SQL = over_star("""
SELECT check_name, CAST(value AS BIGINT) AS value FROM (
  SELECT
    (SELECT count(*) FROM fact_sales WHERE customer_key = -1) AS lines_unknown_customer,
    (SELECT count(*) FROM fact_sales WHERE product_key = -1) AS lines_unknown_product,
    (SELECT count(*) FROM (SELECT customer_key FROM dim_customer GROUP BY 1 HAVING count(*) > 1) d)
      AS duplicate_customer_keys,
    (SELECT count(*) FROM (SELECT product_key FROM dim_product GROUP BY 1 HAVING count(*) > 1) d)
      AS duplicate_product_keys,
    (SELECT count(*) FROM dim_customer c WHERE customer_key <> -1
       AND NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.customer_key = c.customer_key))
      AS customers_without_sales,
    (SELECT count(*) FROM dim_product p WHERE product_key <> -1
       AND NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.product_key = p.product_key))
      AS products_without_sales,
    (SELECT count(*) FROM dim_product WHERE product_key <> -1 AND category = 'Unknown')
      AS products_without_category,
    (SELECT count(*) FROM dim_customer c WHERE customer_key <> -1
       AND NOT EXISTS (SELECT 1 FROM silver_erp_cust_az12 a WHERE a.cid = upper(c.customer_number)))
      AS customers_without_demographics,
    (SELECT count(*) FROM dim_customer WHERE customer_key <> -1 AND country = 'Unknown')
      AS customers_without_location) w
UNPIVOT (value FOR check_name IN (lines_unknown_customer, lines_unknown_product, duplicate_customer_keys,
  duplicate_product_keys, customers_without_sales, products_without_sales, products_without_category,
  customers_without_demographics, customers_without_location))""")

ORPHAN_SALES_LINES_SQL = over_star("""
SELECT order_number, sls_cust_id, sls_prd_key, order_date, sales_amount,
       CASE WHEN customer_key = -1 AND product_key = -1 THEN 'both'
            WHEN customer_key = -1 THEN 'customer' ELSE 'product' END AS missing
FROM fact_sales_keyed WHERE customer_key = -1 OR product_key = -1""")

# DuckDB type names as Spark SQL names, for the profiles' data_type column.
_SPARK_TYPE = ("CASE any_value(typeof({c})) WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' "
               "WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' "
               "WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' END")


def _text_of(c: str, kind: str) -> str:
    if kind == "date":
        return f"strftime({c}, '%Y-%m-%d')"
    if kind == "timestamp":
        return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({c} AS VARCHAR)"


def profile_sql(table: str, columns: list[tuple[str, str]], blanks: bool = False,
                descriptions: dict[str, str] | None = None) -> str:
    """Reference profile of ``table``: one SELECT per column, in column order.

    ``columns`` pairs each column with ``number``, ``text``, ``date`` or
    ``timestamp``.
    """
    parts = []
    for i, (c, kind) in enumerate(columns):
        blank = ""
        if blanks:
            blank = (f", CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {_clean(c)} IS NULL) AS BIGINT)"
                     if kind == "text" else ", CAST(NULL AS BIGINT)") + " AS blank_count"
        desc = ""
        if descriptions is not None:
            text = (descriptions.get(c) or "").replace("'", "''")
            desc = f", '{text}' AS description"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, {i + 1} AS ordinal, "
            f"{_SPARK_TYPE.format(c=c)} AS data_type, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) - count({c}) AS BIGINT) AS null_count{blank}, "
            f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, "
            f"{_text_of(f'min({c})', kind)} AS min_value, {_text_of(f'max({c})', kind)} AS max_value"
            f"{desc} FROM {table}")
    return "\nUNION ALL\n".join(parts)


_BRONZE_COLUMNS = {
    "crm_cust_info": [("cst_id", "number"), ("cst_key", "text"), ("cst_firstname", "text"),
                      ("cst_lastname", "text"), ("cst_marital_status", "text"),
                      ("cst_gndr", "text"), ("cst_create_date", "date")],
    "crm_prd_info": [("prd_id", "number"), ("prd_key", "text"), ("prd_nm", "text"),
                     ("prd_cost", "number"), ("prd_line", "text"),
                     ("prd_start_dt", "timestamp"), ("prd_end_dt", "timestamp")],
    "crm_sales_details": [("sls_ord_num", "text"), ("sls_prd_key", "text"),
                          ("sls_cust_id", "number"), ("sls_order_dt", "number"),
                          ("sls_ship_dt", "number"), ("sls_due_dt", "number"),
                          ("sls_sales", "number"), ("sls_quantity", "number"),
                          ("sls_price", "number")],
    "erp_cust_az12": [("cid", "text"), ("bdate", "date"), ("gen", "text")],
    "erp_loc_a101": [("cid", "text"), ("cntry", "text")],
    "erp_px_cat_g1v2": [("id", "text"), ("cat", "text"), ("subcat", "text"),
                        ("maintenance", "text")],
}

_GOLD_COLUMNS = {
    "dim_customer": [("customer_key", "number"), ("customer_number", "text"),
                     ("first_name", "text"), ("last_name", "text"), ("country", "text"),
                     ("marital_status", "text"), ("gender", "text"), ("birthdate", "date"),
                     ("create_date", "date")],
    "dim_product": [("product_key", "number"), ("product_number", "text"),
                    ("product_name", "text"), ("category_id", "text"), ("category", "text"),
                    ("subcategory", "text"), ("maintenance", "text"), ("product_line", "text"),
                    ("cost", "number"), ("start_date", "timestamp")],
    "fact_sales": [("order_number", "text"), ("product_key", "number"),
                   ("customer_key", "number"), ("order_date", "date"), ("ship_date", "date"),
                   ("due_date", "date"), ("sales_amount", "number"), ("quantity", "number"),
                   ("price", "number")],
}

BRONZE_PROFILE_SQL = "\nUNION ALL\n".join(
    profile_sql(t, cols, blanks=True) for t, cols in _BRONZE_COLUMNS.items())
GOLD_PROFILE_SQL = over_star("\nUNION ALL\n".join(
    profile_sql(t, cols, descriptions=GOLD_DESCRIPTIONS[t]) for t, cols in _GOLD_COLUMNS.items()))

_COUNTRY = (f"coalesce({_label_sql('{c}', COUNTRY_LABELS, None)}, {_clean('{c}')}, 'Unknown')")
_LABELS = {
    "cst_marital_status": _label_sql("{c}", MARITAL_LABELS),
    "cst_gndr": _label_sql("{c}", GENDER_LABELS),
    "prd_line": _label_sql("{c}", PRODUCT_LINE_LABELS),
    "gen": _label_sql("{c}", GENDER_LABELS),
    "cntry": _COUNTRY,
}

CODE_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS column_name, {c} AS raw_value, {_LABELS[c].replace('{c}', c)} AS label, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {t} GROUP BY {c}"
    for t, c in (("crm_cust_info", "cst_marital_status"), ("crm_cust_info", "cst_gndr"),
                 ("crm_prd_info", "prd_line"), ("erp_cust_az12", "gen"),
                 ("erp_loc_a101", "cntry")))

_KNOWN_COUNTRIES = ", ".join(f"'{v}'" for v in dict.fromkeys(COUNTRY_LABELS.values()))
_DEMO_KEY = f"regexp_replace(upper({_clean('cid')}), '^X', '')"
_LOC_KEY = f"replace(upper({_clean('cid')}), '-', '')"

QUALITY_ERP_SQL = f"""
SELECT 'erp_cust_az12' AS table_name, * FROM ({_rules('d', {
    'future_birthdate': "bdate > DATE '2026-01-01'",
    'null_birthdate': 'bdate IS NULL',
    'prefixed_key': f"upper({_clean('cid')}) LIKE 'X%'",
    'bad_gender': f"{_LABELS['gen'].replace('{c}', 'gen')} NOT IN ('Female', 'Male')",
    'duplicate_key': 'key_rows > 1',
})}) a
UNION ALL
SELECT 'erp_loc_a101', * FROM ({_rules('l', {
    'dashed_key': "cid LIKE '%-%'",
    'unknown_country': f"{_COUNTRY.replace('{c}', 'cntry')} NOT IN ({_KNOWN_COUNTRIES})",
    'duplicate_key': 'key_rows > 1',
})}) b
UNION ALL
SELECT 'erp_px_cat_g1v2', * FROM ({_rules('x', {
    'duplicate_id': 'key_rows > 1',
    'padded_text': ' OR '.join(_pad(c) for c in ('id', 'cat', 'subcat', 'maintenance')),
})}) c"""
QUALITY_ERP_SQL = f"""
WITH d AS (SELECT *, CASE WHEN {_DEMO_KEY} IS NOT NULL
                     THEN count(*) OVER (PARTITION BY {_DEMO_KEY}) END AS key_rows FROM erp_cust_az12),
l AS (SELECT *, CASE WHEN {_LOC_KEY} IS NOT NULL
                THEN count(*) OVER (PARTITION BY {_LOC_KEY}) END AS key_rows FROM erp_loc_a101),
x AS (SELECT *, CASE WHEN {_clean('id')} IS NOT NULL
                THEN count(*) OVER (PARTITION BY {_clean('id')}) END AS key_rows FROM erp_px_cat_g1v2)
{QUALITY_ERP_SQL}"""
