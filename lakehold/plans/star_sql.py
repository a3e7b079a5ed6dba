"""Reference SQL (DuckDB) for the silver layer and the gold star.

The text states the cleansing and integration rules as plain SQL over the
six bronze tables, registered as views under their own names. Reports'
reference SQL is written on top of it with :func:`over_star`. Tests run it
in DuckDB and compare with the Spark jobs; it is not used by them.
"""

from __future__ import annotations

from lakehold.functions.text import (
    COUNTRY_LABELS,
    EDGE_SPACE,
    GENDER_LABELS,
    MARITAL_LABELS,
    PRODUCT_LINE_LABELS,
)


def _clean(x: str) -> str:
    return f"NULLIF(regexp_replace({x}, '{EDGE_SPACE}', '', 'g'), '')"


def _code(x: str) -> str:
    return f"upper({_clean(x)})"


def _label(x: str, mapping: dict, default: str | None = "'Unknown'") -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    tail = f" ELSE {default}" if default else ""
    return f"CASE {_code(x)} {whens}{tail} END"


def label_sql(x: str, mapping: dict, default: str | None = "'Unknown'") -> str:
    """SQL mapping a code column to its label, as the silver step does."""
    return _label(x, mapping, default)


def _date(x: str) -> str:
    return (f"CASE WHEN {x} BETWEEN 10000000 AND 99999999 "
            f"THEN CAST(try_strptime(CAST({x} AS VARCHAR), '%Y%m%d') AS DATE) END")


SILVER_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
    cst_key ASC NULLS LAST, cst_lastname ASC NULLS LAST, cst_firstname ASC NULLS LAST,
    cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
  FROM (
    SELECT CAST(cst_id AS BIGINT) AS cst_id, {_clean('cst_key')} AS cst_key,
           {_clean('cst_firstname')} AS cst_firstname, {_clean('cst_lastname')} AS cst_lastname,
           {_label('cst_marital_status', MARITAL_LABELS)} AS cst_marital_status,
           {_label('cst_gndr', GENDER_LABELS)} AS cst_gndr,
           CAST(cst_create_date AS DATE) AS cst_create_date
    FROM crm_cust_info WHERE cst_id IS NOT NULL) AS c
) AS r WHERE rn = 1"""

_PRODUCT_VERSIONS = f"""
SELECT CAST(prd_id AS BIGINT) AS prd_id, replace(substr(k, 1, 5), '-', '_') AS cat_id,
       substr(k, 7) AS prd_key, {_clean('prd_nm')} AS prd_nm, CAST(prd_cost AS INTEGER) AS prd_cost,
       {_label('prd_line', PRODUCT_LINE_LABELS)} AS prd_line,
       CAST(prd_start_dt AS TIMESTAMP) AS prd_start_dt, CAST(prd_end_dt AS TIMESTAMP) AS prd_end_dt
FROM (SELECT *, upper({_clean('prd_key')}) AS k FROM (SELECT DISTINCT * FROM crm_prd_info) AS d) AS p"""

SILVER_PRODUCTS_SQL = f"""
SELECT a.prd_id, a.cat_id, a.prd_key, a.prd_nm, a.prd_cost, a.prd_line, a.prd_start_dt,
       CASE WHEN a.prd_end_dt < a.prd_start_dt THEN
         (SELECT min(b.prd_start_dt) FROM ({_PRODUCT_VERSIONS}) AS b
          WHERE b.prd_key = a.prd_key AND b.prd_start_dt > a.prd_start_dt) - INTERVAL 1 DAY
       ELSE a.prd_end_dt END AS prd_end_dt
FROM ({_PRODUCT_VERSIONS}) AS a"""

def silver_sales_sql(keep_raw_sales: bool = False) -> str:
    """Silver sales lines; optionally with the bronze amount kept as ``raw_sales``."""
    raw = ", raw_sales" if keep_raw_sales else ""
    return f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
  CASE WHEN hs THEN s WHEN m = 1 THEN q * p END AS sls_sales,
  CAST(CASE WHEN hq THEN q WHEN m = 1 AND s % p = 0 THEN s // p END AS INTEGER) AS sls_quantity,
  CAST(CASE WHEN hp THEN p WHEN m = 1 AND s % q = 0 THEN s // q END AS INTEGER) AS sls_price,
  CASE WHEN m = 0 AND s = q * p THEN 'ok' WHEN m = 0 THEN 'mismatch'
       WHEN m = 1 AND (NOT hs OR (NOT hq AND s % p = 0) OR (NOT hp AND s % q = 0)) THEN 'derived'
       ELSE 'incomplete' END AS measure_status{raw}
FROM (
  SELECT *, CAST(NOT hs AS INTEGER) + CAST(NOT hq AS INTEGER) + CAST(NOT hp AS INTEGER) AS m
  FROM (
    SELECT {_clean('sls_ord_num')} AS sls_ord_num, upper({_clean('sls_prd_key')}) AS sls_prd_key,
           CAST(sls_cust_id AS BIGINT) AS sls_cust_id,
           {_date('sls_order_dt')} AS sls_order_dt, {_date('sls_ship_dt')} AS sls_ship_dt,
           {_date('sls_due_dt')} AS sls_due_dt,
           CAST(sls_sales AS BIGINT) AS s, CAST(sls_quantity AS BIGINT) AS q,
           CAST(sls_price AS BIGINT) AS p, sls_sales AS raw_sales,
           coalesce(sls_sales > 0, false) AS hs, coalesce(sls_quantity > 0, false) AS hq,
           coalesce(sls_price > 0, false) AS hp
    FROM crm_sales_details) AS x) AS y"""


SILVER_SALES_SQL = silver_sales_sql()

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT cid, bdate, gen FROM (
  SELECT *, row_number() OVER (PARTITION BY cid ORDER BY bdate DESC NULLS LAST, gen ASC) AS rn
  FROM (
    SELECT regexp_replace({_code('cid')}, '^X', '') AS cid,
           CASE WHEN bdate <= DATE '2026-01-01' THEN CAST(bdate AS DATE) END AS bdate,
           {_label('gen', GENDER_LABELS)} AS gen
    FROM erp_cust_az12) AS d WHERE cid IS NOT NULL
) AS r WHERE rn = 1"""

SILVER_LOCATIONS_SQL = f"""
SELECT cid, cntry FROM (
  SELECT *, row_number() OVER (PARTITION BY cid ORDER BY (cntry = 'Unknown') ASC, cntry ASC) AS rn
  FROM (
    SELECT replace({_code('cid')}, '-', '') AS cid,
           coalesce({_label('cntry', COUNTRY_LABELS, default=None)}, {_clean('cntry')}, 'Unknown') AS cntry
    FROM erp_loc_a101) AS d WHERE cid IS NOT NULL
) AS r WHERE rn = 1"""

SILVER_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, maintenance FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY cat ASC NULLS LAST, subcat ASC NULLS LAST,
                               maintenance ASC NULLS LAST) AS rn
  FROM (
    SELECT {_clean('id')} AS id, {_clean('cat')} AS cat, {_clean('subcat')} AS subcat,
           CASE {_code('maintenance')} WHEN 'YES' THEN 'Yes' WHEN 'NO' THEN 'No' END AS maintenance
    FROM erp_px_cat_g1v2) AS d WHERE id IS NOT NULL
) AS r WHERE rn = 1"""

DIM_CUSTOMER_SQL = """
SELECT c.cst_id AS customer_key, c.cst_key AS customer_number, c.cst_firstname AS first_name,
       c.cst_lastname AS last_name, coalesce(l.cntry, 'Unknown') AS country,
       c.cst_marital_status AS marital_status,
       CASE WHEN c.cst_gndr <> 'Unknown' THEN c.cst_gndr ELSE coalesce(a.gen, 'Unknown') END AS gender,
       a.bdate AS birthdate, c.cst_create_date AS create_date
FROM silver_crm_cust_info c
LEFT JOIN silver_erp_cust_az12 a ON a.cid = upper(c.cst_key)
LEFT JOIN silver_erp_loc_a101 l ON l.cid = upper(c.cst_key)
UNION ALL
SELECT -1, 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', NULL, NULL"""

DIM_PRODUCT_SQL = """
SELECT CASE WHEN p.odd THEN -1 - row_number() OVER (PARTITION BY p.odd ORDER BY p.prd_key)
            ELSE p.prd_id END AS product_key, p.prd_key AS product_number, p.prd_nm AS product_name,
       p.cat_id AS category_id,
       CASE WHEN x.id IS NOT NULL THEN x.cat ELSE 'Unknown' END AS category,
       CASE WHEN x.id IS NOT NULL THEN x.subcat ELSE 'Unknown' END AS subcategory,
       x.maintenance, p.prd_line AS product_line, p.prd_cost AS cost, p.prd_start_dt AS start_date
FROM (
  SELECT *, coalesce(prd_id < 0, true) OR count(*) OVER (PARTITION BY prd_id) > 1 AS odd FROM (
    SELECT *, row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt DESC NULLS LAST,
                                 prd_id DESC NULLS LAST, cat_id NULLS LAST, prd_nm NULLS LAST,
                                 prd_cost NULLS LAST, prd_line NULLS LAST,
                                 prd_end_dt NULLS FIRST) AS rn
    FROM silver_crm_prd_info WHERE prd_key IS NOT NULL) AS v WHERE rn = 1) AS p
LEFT JOIN silver_erp_px_cat_g1v2 x ON x.id = p.cat_id
UNION ALL
SELECT -1, 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', NULL, 'Unknown', NULL, NULL"""

FACT_SALES_WITH_KEYS_SQL = """
SELECT s.sls_ord_num AS order_number, coalesce(p.product_key, -1) AS product_key,
       coalesce(c.customer_key, -1) AS customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price,
       s.sls_cust_id, s.sls_prd_key
FROM silver_crm_sales_details s
LEFT JOIN (SELECT customer_key FROM dim_customer WHERE customer_key <> -1) c
  ON c.customer_key = s.sls_cust_id
LEFT JOIN (SELECT product_key, product_number FROM dim_product WHERE product_key <> -1) p
  ON p.product_number = s.sls_prd_key"""

FACT_SALES_SQL = """
SELECT order_number, product_key, customer_key, order_date, ship_date, due_date, sales_amount,
       quantity, price
FROM fact_sales_keyed"""

_SILVER_CTES = f"""
silver_crm_cust_info AS ({SILVER_CUSTOMERS_SQL}),
silver_crm_prd_info AS ({SILVER_PRODUCTS_SQL}),
silver_crm_sales_details AS ({SILVER_SALES_SQL}),
silver_erp_cust_az12 AS ({SILVER_DEMOGRAPHICS_SQL}),
silver_erp_loc_a101 AS ({SILVER_LOCATIONS_SQL}),
silver_erp_px_cat_g1v2 AS ({SILVER_CATEGORIES_SQL})"""

_STAR_CTES = f"""{_SILVER_CTES},
dim_customer AS ({DIM_CUSTOMER_SQL}),
dim_product AS ({DIM_PRODUCT_SQL}),
fact_sales_keyed AS ({FACT_SALES_WITH_KEYS_SQL}),
fact_sales AS ({FACT_SALES_SQL})"""


def over_silver(body: str, ctes: str = "") -> str:
    """``body`` with the silver tables in scope as ``silver_<table>``."""
    extra = f",\n{ctes}" if ctes else ""
    return f"WITH {_SILVER_CTES}{extra}\n{body}"


def over_star(body: str, ctes: str = "") -> str:
    """``body`` with silver tables, ``dim_customer``, ``dim_product`` and ``fact_sales`` in scope."""
    extra = f",\n{ctes}" if ctes else ""
    return f"WITH {_STAR_CTES}{extra}\n{body}"
