"""Report jobs over the gold star built from a folder of bronze tables.

Each function takes a Spark session and the bronze folder, builds the star
lazily (see :class:`~lakehold.plans.layers.Layers`) and returns the report
as one Catalyst plan. ``AS_OF`` (2026-01-01) is the reporting date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakehold.operators import forecast
from lakehold.operators import reports as R
from lakehold.plans.layers import Layers
from lakehold.plans.star_sql import over_star


def _star(spark: SparkSession, folder: str) -> Layers:
    return Layers.from_folder(spark, folder)


def key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Headline revenue, units, lines, orders, customers, products and order value."""
    return R.key_metrics(_star(spark, folder).fact_sales)


def key_metrics_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Key metrics by country and category with country subtotals and a grand total."""
    s = _star(spark, folder)
    return R.key_metrics_rollup(s.fact_sales, s.dim_customer, s.dim_product)


def customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer orders, spend, products, first/last order, recency and age."""
    s = _star(spark, folder)
    return R.customer_report(s.fact_sales, s.dim_customer)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and sales by spend band, recency band, country and gender."""
    s = _star(spark, folder)
    return R.customer_segments(R.customer_report(s.fact_sales, s.dim_customer))


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product sales, units, orders, buyers, average price and margin."""
    s = _star(spark, folder)
    return R.product_report(s.fact_sales, s.dim_product)


def top_products_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products with their share of their category."""
    s = _star(spark, folder)
    return R.top_products(R.product_report(s.fact_sales, s.dim_product), 10)


def bottom_products_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The ten worst-selling products, unsold ones included."""
    s = _star(spark, folder)
    return R.bottom_products(R.product_report(s.fact_sales, s.dim_product), 10)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-selling products in each category."""
    s = _star(spark, folder)
    return R.top_products_per_category(R.product_report(s.fact_sales, s.dim_product), 3)


def top_customers_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest sales and their share of all sales."""
    s = _star(spark, folder)
    return R.top_customers(R.customer_report(s.fact_sales, s.dim_customer), s.fact_sales, 10)


def sales_trend_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders, customers, sales and units per order month."""
    return R.sales_trend_monthly(_star(spark, folder).fact_sales)


def sales_trend_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders, customers, sales and units per order year."""
    return R.sales_trend_yearly(_star(spark, folder).fact_sales)


def sales_trend_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders, sales and units per order date."""
    return R.sales_trend_daily(_star(spark, folder).fact_sales)


def sales_growth_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales on a gap-free calendar with running, moving and year-on-year figures."""
    return R.sales_growth_monthly(_star(spark, folder).fact_sales)


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, orders and sales by customer country with shares."""
    s = _star(spark, folder)
    return R.sales_by_country(s.fact_sales, s.dim_customer)


def sales_by_category_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and units per category and year with the category's share of the year."""
    s = _star(spark, folder)
    return R.sales_by_category_year(s.fact_sales, s.dim_product)


def sales_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, orders and sales by age band at the reporting date."""
    s = _star(spark, folder)
    return R.sales_by_age_band(s.fact_sales, s.dim_customer)


def sales_by_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by gender and marital status with average sales per customer."""
    s = _star(spark, folder)
    return R.sales_by_customer_profile(s.fact_sales, s.dim_customer)


def sales_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Products sold, sales, units and margin by product line."""
    s = _star(spark, folder)
    return R.sales_by_product_line(s.fact_sales, s.dim_product)


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's place in the order of sales, its cumulative share and its class A, B or C."""
    s = _star(spark, folder)
    return R.product_abc_classes(R.product_report(s.fact_sales, s.dim_product))


def next_category_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Which categories customers buy on the purchase day after one in each category."""
    s = _star(spark, folder)
    return R.next_category_purchases(s.fact_sales, s.dim_product)


def margin_at_sale_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Margin per product and order year at the cost valid when each line was ordered."""
    silver = _star(spark, folder).silver
    return R.margin_at_sale_cost(silver["crm_sales_details"], silver["crm_prd_info"])


def sales_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What changed each category's sales from year to year: volume, price, new or dropped products."""
    s = _star(spark, folder)
    return R.sales_change_drivers(s.fact_sales, s.dim_product)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units per product expected in the next three months, and in the last three beside what was sold."""
    s = _star(spark, folder)
    return forecast.demand_forecast(s.fact_sales, s.dim_product)


def repurchase_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each customer orders within 90 days, now and three months ago."""
    return forecast.repurchase_forecast(_star(spark, folder).fact_sales)


def sales_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units, margin and category share per category and subcategory."""
    s = _star(spark, folder)
    return R.sales_by_subcategory(s.fact_sales, s.dim_product)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of first-order-month cohorts."""
    return R.customer_cohorts(_star(spark, folder).fact_sales)


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers with more than one order by first-order year."""
    return R.repeat_purchase_rate(_star(spark, folder).fact_sales)


def shipping_delays_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Days to ship and early or late shipments per order month."""
    return R.shipping_delays_monthly(_star(spark, folder).fact_sales)


def late_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Every line shipped after its due date, with the days late."""
    return R.late_shipments(_star(spark, folder).fact_sales)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per customer who ordered."""
    return R.rfm_scores(_star(spark, folder).fact_sales)


def new_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """New customers per first-order month and their sales in that month."""
    s = _star(spark, folder)
    return R.new_customers_by_month(s.fact_sales, s.dim_customer)


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and longest gap between order dates per repeat customer."""
    return R.customer_order_gaps(_star(spark, folder).fact_sales)


def order_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and average value per number of lines in an order."""
    return R.order_size_distribution(_star(spark, folder).fact_sales)


def product_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: price range, modal price and lines sold below it."""
    return R.product_price_spread(_star(spark, folder).fact_sales)


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and an approximate distinct-customer count per month."""
    return R.approx_distinct_customers_monthly(_star(spark, folder).fact_sales)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and approximate 50/90/99th order-value percentiles per year."""
    return R.approx_order_value_quantiles(_star(spark, folder).fact_sales)


# Reference SQL (DuckDB) over the bronze tables for the reports above.
_KNOWN_C = "CASE WHEN customer_key <> -1 THEN customer_key END"
_KNOWN_P = "CASE WHEN product_key <> -1 THEN product_key END"
_AGE = ("(2026 - year(birthdate) - CASE WHEN month(birthdate) * 100 + day(birthdate) > 101 "
        "THEN 1 ELSE 0 END)")

KEY_METRICS_SQL = over_star(f"""
SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count(*) AS BIGINT) AS total_lines, CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT {_KNOWN_C}) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT {_KNOWN_P}) AS BIGINT) AS total_products,
       sum(sales_amount) / nullif(count(DISTINCT order_number), 0) AS avg_order_value
FROM fact_sales""")

KEY_METRICS_ROLLUP_SQL = over_star(f"""
SELECT country, category,
       CAST(CASE grouping(country, category) WHEN 3 THEN 2 ELSE grouping(country, category) END AS INTEGER) AS level,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT {_KNOWN_C}) AS BIGINT) AS total_customers
FROM fact_sales f JOIN dim_customer c USING (customer_key) JOIN dim_product p USING (product_key)
GROUP BY ROLLUP (country, category)""")

_CUSTOMER_REPORT = f"""
SELECT c.customer_key, c.customer_number,
       CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
            ELSE concat_ws(' ', first_name, last_name) END AS name,
       c.country, c.gender, CAST({_AGE} AS INTEGER) AS age,
       CAST(coalesce(a.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(a.total_sales, 0) AS BIGINT) AS total_sales,
       CAST(coalesce(a.total_quantity, 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(a.distinct_products, 0) AS BIGINT) AS distinct_products,
       a.first_order_date, a.last_order_date,
       CAST(DATE '2026-01-01' - a.last_order_date AS INTEGER) AS days_since_last_order,
       a.total_sales / nullif(a.orders, 0) AS avg_order_value
FROM dim_customer c
LEFT JOIN (SELECT customer_key, count(DISTINCT order_number) AS orders,
                  sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity,
                  count(DISTINCT {_KNOWN_P}) AS distinct_products,
                  min(order_date) AS first_order_date, max(order_date) AS last_order_date
           FROM fact_sales GROUP BY customer_key) a USING (customer_key)
WHERE c.customer_key <> -1"""

CUSTOMER_REPORT_SQL = over_star(_CUSTOMER_REPORT)

CUSTOMER_SEGMENTS_SQL = over_star(f"""
SELECT CASE WHEN total_sales >= 100000 THEN 'High' WHEN total_sales >= 10000 THEN 'Mid' ELSE 'Low' END AS spend_band,
       CASE WHEN last_order_date IS NULL THEN 'Never' WHEN days_since_last_order <= 90 THEN 'Active'
            WHEN days_since_last_order <= 365 THEN 'Lapsing' ELSE 'Lapsed' END AS recency_band,
       country, gender, CAST(count(*) AS BIGINT) AS customers, CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM ({_CUSTOMER_REPORT}) r GROUP BY ALL""")

_PRODUCT_REPORT = f"""
SELECT p.product_key, p.product_number, p.product_name, p.category, p.subcategory, p.cost,
       CAST(coalesce(a.total_sales, 0) AS BIGINT) AS total_sales,
       CAST(coalesce(a.total_quantity, 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(a.orders, 0) AS BIGINT) AS orders, CAST(coalesce(a.buyers, 0) AS BIGINT) AS buyers,
       coalesce(a.total_sales, 0) / nullif(coalesce(a.total_quantity, 0), 0) AS avg_selling_price,
       CAST(coalesce(a.total_sales, 0) - coalesce(a.total_quantity, 0) * p.cost AS BIGINT) AS margin,
       a.first_sale_date, a.last_sale_date
FROM dim_product p
LEFT JOIN (SELECT product_key, sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity,
                  count(DISTINCT order_number) AS orders, count(DISTINCT {_KNOWN_C}) AS buyers,
                  min(order_date) AS first_sale_date, max(order_date) AS last_sale_date
           FROM fact_sales GROUP BY product_key) a USING (product_key)
WHERE p.product_key <> -1"""

PRODUCT_REPORT_SQL = over_star(_PRODUCT_REPORT)

TOP_PRODUCTS_BY_SALES_SQL = over_star(f"""
SELECT CAST(rank AS INTEGER) AS rank, product_key, product_name, category, total_sales, category_share FROM (
  SELECT row_number() OVER (ORDER BY total_sales DESC, product_key) AS rank, product_key, product_name,
         category, total_sales,
         total_sales / nullif(sum(total_sales) OVER (PARTITION BY category), 0) AS category_share
  FROM ({_PRODUCT_REPORT}) r) x WHERE rank <= 10""")

BOTTOM_PRODUCTS_BY_SALES_SQL = over_star(f"""
SELECT CAST(rank AS INTEGER) AS rank, product_key, product_name, category, total_sales, orders FROM (
  SELECT row_number() OVER (ORDER BY total_sales, product_key) AS rank, *
  FROM ({_PRODUCT_REPORT}) r) x WHERE rank <= 10""")

TOP_PRODUCTS_PER_CATEGORY_SQL = over_star(f"""
SELECT category, CAST(rank AS INTEGER) AS rank, product_key, product_name, total_sales, category_share FROM (
  SELECT row_number() OVER (PARTITION BY category ORDER BY total_sales DESC, product_key) AS rank, *,
         total_sales / nullif(sum(total_sales) OVER (PARTITION BY category), 0) AS category_share
  FROM ({_PRODUCT_REPORT}) r) x WHERE rank <= 3""")

TOP_CUSTOMERS_BY_SALES_SQL = over_star(f"""
SELECT CAST(rank AS INTEGER) AS rank, customer_key, customer_number, country, orders, total_sales,
       total_sales / nullif((SELECT sum(sales_amount) FROM fact_sales), 0) AS share FROM (
  SELECT row_number() OVER (ORDER BY total_sales DESC, customer_key) AS rank, *
  FROM ({_CUSTOMER_REPORT}) r) x WHERE rank <= 10""")


def _trend_sql(period: str, name: str) -> str:
    return over_star(f"""
SELECT {period} AS {name}, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
       CAST(count(DISTINCT {_KNOWN_C}) AS BIGINT) AS customers,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales GROUP BY 1""")


SALES_TREND_MONTHLY_SQL = _trend_sql("CAST(date_trunc('month', order_date) AS DATE)", "month")
SALES_TREND_YEARLY_SQL = _trend_sql("CAST(year(order_date) AS INTEGER)", "year")

SALES_TREND_DAILY_SQL = over_star("""
SELECT order_date, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY order_date""")

SALES_GROWTH_MONTHLY_SQL = over_star("""
SELECT month, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_sales,
       avg(total_sales) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3,
       CAST(total_sales - lag(total_sales) OVER (ORDER BY month) AS BIGINT) AS change_prev,
       prev_year_sales,
       (total_sales - prev_year_sales) / nullif(prev_year_sales, 0) AS yoy_growth
FROM (
  SELECT c.month, CAST(coalesce(m.s, 0) AS BIGINT) AS total_sales,
         (SELECT CAST(coalesce(m2.s, 0) AS BIGINT) FROM cal c2 LEFT JOIN monthly m2 ON m2.month = c2.month
          WHERE c2.month = CAST(c.month - INTERVAL 12 MONTH AS DATE)) AS prev_year_sales
  FROM cal c LEFT JOIN monthly m ON m.month = c.month) x""", ctes="""
monthly AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales_amount) AS s
            FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
        FROM monthly)""")

SALES_BY_COUNTRY_SQL = over_star(f"""
SELECT country, CAST(count(DISTINCT {_KNOWN_C}) AS BIGINT) AS customers,
       CAST(count(DISTINCT order_number) AS BIGINT) AS orders, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       sum(sales_amount) / nullif((SELECT sum(sales_amount) FROM fact_sales), 0) AS share
FROM fact_sales JOIN dim_customer USING (customer_key) GROUP BY country""")

SALES_BY_CATEGORY_YEAR_SQL = over_star("""
SELECT category, year, lines, total_sales, total_quantity,
       total_sales / nullif(sum(total_sales) OVER (PARTITION BY year), 0) AS year_share
FROM (SELECT category, CAST(year(order_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS lines,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
      FROM fact_sales JOIN dim_product USING (product_key) GROUP BY 1, 2) x""")

SALES_BY_AGE_BAND_SQL = over_star(f"""
SELECT age_band, CAST(count(DISTINCT {_KNOWN_C}) AS BIGINT) AS customers,
       CAST(count(DISTINCT order_number) AS BIGINT) AS orders, CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM (SELECT f.*, CASE WHEN customer_key = -1 OR birthdate IS NULL THEN 'Unknown'
                       WHEN {_AGE} < 25 THEN '<25' WHEN {_AGE} < 35 THEN '25-34'
                       WHEN {_AGE} < 45 THEN '35-44' WHEN {_AGE} < 55 THEN '45-54'
                       WHEN {_AGE} < 65 THEN '55-64' ELSE '65+' END AS age_band
      FROM fact_sales f JOIN dim_customer USING (customer_key)) x GROUP BY age_band""")

SALES_BY_CUSTOMER_PROFILE_SQL = over_star(f"""
SELECT gender, marital_status, CAST(count(DISTINCT {_KNOWN_C}) AS BIGINT) AS customers,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       sum(sales_amount) / nullif(count(DISTINCT {_KNOWN_C}), 0) AS avg_sales_per_customer
FROM fact_sales JOIN dim_customer USING (customer_key) GROUP BY gender, marital_status""")

SALES_BY_PRODUCT_LINE_SQL = over_star(f"""
SELECT product_line, CAST(count(DISTINCT {_KNOWN_P}) AS BIGINT) AS products_sold,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sales_amount - CAST(quantity AS BIGINT) * cost) AS BIGINT) AS margin
FROM fact_sales JOIN dim_product USING (product_key) GROUP BY product_line""")

_FIRST = """first_dated AS (SELECT customer_key, min(order_date) AS first_date FROM fact_sales
                WHERE customer_key <> -1 AND order_date IS NOT NULL GROUP BY customer_key)"""

CUSTOMER_COHORTS_SQL = over_star("""
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_customers, CAST(any_value(cohort_size) AS BIGINT) AS cohort_size,
       count(*) / any_value(cohort_size) AS retention
FROM (SELECT DISTINCT f.customer_key, CAST(date_trunc('month', f.order_date) AS DATE) AS month, c.cohort_month,
             c.cohort_size
      FROM fact_sales f JOIN cohorts c USING (customer_key)
      WHERE f.order_date IS NOT NULL) a
GROUP BY cohort_month, month""", ctes=_FIRST + """,
cohorts AS (SELECT customer_key, CAST(date_trunc('month', first_date) AS DATE) AS cohort_month,
                   count(*) OVER (PARTITION BY date_trunc('month', first_date)) AS cohort_size
            FROM first_dated)""")

REPEAT_PURCHASE_RATE_SQL = over_star("""
SELECT CAST(year(first_date) AS INTEGER) AS first_year, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE o.n >= 2) AS BIGINT) AS repeat_customers,
       count(*) FILTER (WHERE o.n >= 2) / count(*) AS repeat_rate
FROM first_dated JOIN (SELECT customer_key, count(DISTINCT order_number) AS n FROM fact_sales
                       GROUP BY customer_key) o USING (customer_key)
GROUP BY 1""", ctes=_FIRST)

SHIPPING_DELAYS_MONTHLY_SQL = over_star("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS lines,
       avg(ship_date - order_date) AS avg_ship_days, CAST(max(ship_date - order_date) AS INTEGER) AS max_ship_days,
       CAST(count(*) FILTER (WHERE ship_date < order_date) AS BIGINT) AS shipped_before_order,
       CAST(count(*) FILTER (WHERE due_date IS NOT NULL AND ship_date > due_date) AS BIGINT) AS shipped_after_due
FROM fact_sales WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY 1""")

LATE_SHIPMENTS_SQL = over_star("""
SELECT order_number, product_key, customer_key, order_date, ship_date, due_date,
       CAST(ship_date - due_date AS INTEGER) AS days_late
FROM fact_sales WHERE ship_date > due_date""")

RFM_SCORES_SQL = over_star("""
SELECT customer_key, recency_days, frequency, monetary,
       CAST(ceil(5.0 * row_number() OVER (ORDER BY recency_days DESC, customer_key) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(ceil(5.0 * row_number() OVER (ORDER BY frequency, customer_key) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(ceil(5.0 * row_number() OVER (ORDER BY monetary, customer_key) / count(*) OVER ()) AS INTEGER) AS m_score,
       CAST(ceil(5.0 * row_number() OVER (ORDER BY recency_days DESC, customer_key) / count(*) OVER ()) AS INTEGER)::VARCHAR
       || CAST(ceil(5.0 * row_number() OVER (ORDER BY frequency, customer_key) / count(*) OVER ()) AS INTEGER)::VARCHAR
       || CAST(ceil(5.0 * row_number() OVER (ORDER BY monetary, customer_key) / count(*) OVER ()) AS INTEGER)::VARCHAR
       AS rfm_segment
FROM (SELECT customer_key, CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS recency_days,
             CAST(count(DISTINCT order_number) AS BIGINT) AS frequency,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
      FROM fact_sales WHERE customer_key <> -1 GROUP BY customer_key
      HAVING max(order_date) IS NOT NULL) x""")

NEW_CUSTOMERS_BY_MONTH_SQL = over_star("""
SELECT first_month, CAST(count(*) AS BIGINT) AS new_customers,
       CAST(sum(month_sales) AS BIGINT) AS first_month_sales,
       CAST(count(*) FILTER (WHERE CAST(date_trunc('month', create_date) AS DATE) = first_month) AS BIGINT)
         AS created_same_month
FROM (SELECT n.customer_key, n.first_month, c.create_date,
             (SELECT sum(sales_amount) FROM fact_sales f WHERE f.customer_key = n.customer_key
                AND CAST(date_trunc('month', f.order_date) AS DATE) = n.first_month) AS month_sales
      FROM (SELECT customer_key, CAST(date_trunc('month', first_date) AS DATE) AS first_month
            FROM first_dated) n JOIN dim_customer c USING (customer_key)) x
GROUP BY first_month""", ctes=_FIRST)

CUSTOMER_ORDER_GAPS_SQL = over_star("""
SELECT customer_key, CAST(count(*) AS BIGINT) AS order_days, avg(gap) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM (SELECT customer_key, order_date,
             order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
      FROM (SELECT DISTINCT customer_key, order_date FROM fact_sales
            WHERE customer_key <> -1 AND order_date IS NOT NULL) d) g
GROUP BY customer_key HAVING count(*) >= 2""")

ORDER_SIZE_DISTRIBUTION_SQL = over_star("""
SELECT CAST(n AS INTEGER) AS lines_per_order, CAST(count(*) AS BIGINT) AS orders,
       avg(v) AS avg_order_value
FROM (SELECT order_number, count(*) AS n, coalesce(sum(sales_amount), 0) AS v
      FROM fact_sales GROUP BY order_number) o GROUP BY n""")

PRODUCT_PRICE_SPREAD_SQL = over_star("""
SELECT product_key, CAST(sum(n) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS distinct_prices,
       min(price) AS min_price, max(price) AS max_price,
       arg_max(price, n * 10000000000 + price) AS modal_price,
       CAST(coalesce(sum(n) FILTER (WHERE price < modal), 0) AS BIGINT) AS below_modal_lines
FROM (SELECT *, arg_max(price, n * 10000000000 + price) OVER (PARTITION BY product_key) AS modal
      FROM (SELECT product_key, price, count(*) AS n FROM fact_sales
            WHERE product_key <> -1 AND price IS NOT NULL GROUP BY 1, 2) a) b
GROUP BY product_key""")

SALES_BY_SUBCATEGORY_SQL = over_star(f"""
SELECT category, subcategory, lines, orders, products_sold, total_sales, total_quantity, margin,
       total_sales / nullif(sum(total_sales) OVER (PARTITION BY category), 0) AS category_share
FROM (SELECT coalesce(category, 'Unknown') AS category, coalesce(subcategory, 'Unknown') AS subcategory,
             CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
             CAST(count(DISTINCT {_KNOWN_P}) AS BIGINT) AS products_sold,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
             CAST(sum(sales_amount - CAST(quantity AS BIGINT) * cost) AS BIGINT) AS margin
      FROM fact_sales JOIN dim_product USING (product_key) GROUP BY 1, 2) x""")

PRODUCT_ABC_CLASSES_SQL = over_star("""
SELECT product_number, rank, total_sales, running / nullif(CAST(everything AS DOUBLE), 0) AS cumulative_share,
       CASE WHEN 100 * (running - total_sales) < 80 * everything THEN 'A'
            WHEN 100 * (running - total_sales) < 95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER o AS rank, sum(total_sales) OVER o AS running, sum(total_sales) OVER () AS everything
      FROM (SELECT p.product_number, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales
            FROM dim_product p LEFT JOIN fact_sales f USING (product_key) WHERE product_key <> -1
            GROUP BY p.product_key, p.product_number)
      WINDOW o AS (ORDER BY total_sales DESC, product_number ROWS UNBOUNDED PRECEDING))""")

NEXT_CATEGORY_PURCHASES_SQL = over_star("""
SELECT e.category AS from_category, l.category AS to_category, count(*) AS steps,
       count(DISTINCT e.customer_key) AS customers, count(*) / any_value(s.n) AS share
FROM (SELECT DISTINCT customer_key, order_date, category FROM fact_sales JOIN dim_product USING (product_key)
      WHERE customer_key <> -1 AND order_date IS NOT NULL) e
JOIN (SELECT customer_key, order_date, lead(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS next_date
      FROM (SELECT DISTINCT customer_key, order_date FROM fact_sales WHERE order_date IS NOT NULL)) d
  ON e.customer_key = d.customer_key AND e.order_date = d.order_date
JOIN (SELECT DISTINCT customer_key, order_date, category FROM fact_sales JOIN dim_product USING (product_key)) l
  ON l.customer_key = d.customer_key AND l.order_date = d.next_date
JOIN (SELECT category, count(*) AS n FROM (
        SELECT DISTINCT f.customer_key, f.order_date, category FROM fact_sales f JOIN dim_product USING (product_key)
        JOIN (SELECT customer_key, max(order_date) AS last_date FROM fact_sales GROUP BY 1) m
          ON f.customer_key = m.customer_key AND f.order_date < m.last_date WHERE f.customer_key <> -1)
      GROUP BY 1) s ON s.category IS NOT DISTINCT FROM e.category
GROUP BY 1, 2""")

MARGIN_AT_SALE_COST_SQL = over_star("""
SELECT sls_prd_key AS product_number, CAST(year(sls_order_dt) AS INTEGER) AS order_year, count(*) AS lines,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales,
       count(sls_sales - sls_quantity * cost) AS costed_lines,
       CAST(sum(sls_sales - sls_quantity * cost) AS BIGINT) AS margin
FROM (SELECT s.*, (SELECT prd_cost FROM silver_crm_prd_info p
                   WHERE p.prd_key = s.sls_prd_key AND CAST(p.prd_start_dt AS DATE) <= s.sls_order_dt
                   ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC NULLS LAST LIMIT 1) AS cost
      FROM silver_crm_sales_details s)
GROUP BY 1, 2""")

SALES_CHANGE_DRIVERS_SQL = over_star("""
SELECT category, CAST(year AS INTEGER) AS year,
       CAST(sum(CASE WHEN yr = year THEN amount ELSE 0 END) AS BIGINT) AS total_sales,
       CAST(sum(CASE WHEN yr < year THEN amount ELSE 0 END) AS BIGINT) AS prev_sales,
       CAST(coalesce(any_value(volume), 0) AS BIGINT) AS volume_effect,
       CAST(coalesce(any_value(change - volume), 0) AS BIGINT) AS price_effect,
       CAST(coalesce(any_value(added), 0) AS BIGINT) AS new_products,
       CAST(coalesce(any_value(dropped), 0) AS BIGINT) AS dropped_products,
       CAST(sum(CASE WHEN measured THEN 0 WHEN yr = year THEN amount ELSE -amount END) AS BIGINT) AS other_effect
FROM (SELECT l.*, yr + step AS year FROM (
        SELECT category, year(order_date) AS yr, coalesce(sales_amount, 0) AS amount,
               product_key <> -1 AND sales_amount IS NOT NULL AND quantity IS NOT NULL AS measured
        FROM fact_sales JOIN dim_product USING (product_key) WHERE order_date IS NOT NULL) l, (VALUES (0), (1)) t(step)) x
LEFT JOIN (
  SELECT category AS c, y, sum(floor_div) AS volume, sum(CASE WHEN q > 0 AND q0 > 0 THEN s - s0 END) AS change,
         sum(CASE WHEN q0 = 0 THEN s END) AS added, sum(CASE WHEN q = 0 THEN -s0 END) AS dropped
  FROM (SELECT *, CASE WHEN q > 0 AND q0 > 0 THEN ((q - q0) * s0 - (((q - q0) * s0) % q0 + q0) % q0) // q0 END AS floor_div
        FROM (SELECT category, product_key, y, sum(CASE WHEN year(order_date) = y THEN quantity ELSE 0 END) AS q,
                     sum(CASE WHEN year(order_date) = y - 1 THEN quantity ELSE 0 END) AS q0,
                     sum(CASE WHEN year(order_date) = y THEN sales_amount ELSE 0 END) AS s,
                     sum(CASE WHEN year(order_date) = y - 1 THEN sales_amount ELSE 0 END) AS s0
              FROM fact_sales JOIN dim_product USING (product_key)
              JOIN (SELECT DISTINCT year(order_date) + i AS y FROM fact_sales, (VALUES (0), (1)) t(i)) ON year(order_date) IN (y, y - 1)
              WHERE product_key <> -1 AND sales_amount IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2, 3))
  GROUP BY 1, 2) e ON e.c IS NOT DISTINCT FROM x.category AND e.y = x.year
WHERE year > (SELECT min(year(order_date)) FROM fact_sales) AND year <= (SELECT max(year(order_date)) FROM fact_sales)
GROUP BY 1, 2""")
