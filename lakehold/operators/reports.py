"""Analytics over the gold star: customers, products, trends and fulfilment.

Every report is a DataFrame built from ``fact_sales``, ``dim_customer`` and
``dim_product``. Aggregations run as hash aggregates with a map-side partial
step, so a customer or product holding a large share of lines is reduced in
every task before the shuffle. Rankings use ``orderBy().limit()`` (a
distributed top-k) or ``row_number`` filtered to a small rank, which Spark
turns into a per-task group limit before the shuffle. Windows without a
partition run only over tables with one row per calendar month or year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakehold.functions.dates import AS_OF, completed_years, month_start
from lakehold.functions.text import UNKNOWN
from lakehold.operators.ranking import Order, dealt_out, global_position, pick_first, sortable
from lakehold.operators.sketches import approx_distinct
from lakehold.session import checkpoint_dir
from lakehold.operators.star import UNKNOWN_KEY

def _known_customer() -> Column:
    """The customer key, NULL for the unknown member (so distinct counts skip it)."""
    return F.when(F.col("customer_key") != UNKNOWN_KEY, F.col("customer_key"))


def _known_product() -> Column:
    """The product key, NULL for the unknown member."""
    return F.when(F.col("product_key") != UNKNOWN_KEY, F.col("product_key"))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole)


def _sum_long(col: str) -> Column:
    return F.sum(F.col(col)).cast("long")


def key_metrics(fact: DataFrame) -> DataFrame:
    """One row of headline figures over all sales lines."""
    return fact.agg(
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct(_known_customer()).alias("total_customers"),
        F.count_distinct(_known_product()).alias("total_products"),
    ).withColumn("avg_order_value",
                 F.col("total_sales") / F.nullif(F.col("total_orders"), F.lit(0)))


def _with_dims(fact: DataFrame, customers: DataFrame, products: DataFrame,
               customer_cols: list[str] = (), product_cols: list[str] = ()) -> DataFrame:
    out = fact
    if customer_cols:
        out = out.join(customers.select("customer_key", *customer_cols), "customer_key", "left")
    if product_cols:
        out = out.join(products.select("product_key", *product_cols), "product_key", "left")
    return out


def key_metrics_rollup(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Key metrics per (country, category), per country and in total (ROLLUP).

    A rollup with distinct counts copies every row several times, so lines are
    first summed per order, customer and category. Few lines share these, so they
    are dealt out by order before they are summed.
    """
    lines = dealt_out(_with_dims(fact, customers, products, ["country"], ["category"]), "order_number").groupBy(
        "country", "category", "order_number", "customer_key").agg(
        F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"))
    return (lines.rollup("country", "category").agg(
        F.grouping_id().alias("level"),
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct(_known_customer()).alias("total_customers"),
    ).select("country", "category",
             F.when(F.col("level") == 3, 2).otherwise(F.col("level")).cast("int").alias("level"),
             "total_sales", "total_quantity", "total_orders", "total_customers"))


def _customer_activity(fact: DataFrame) -> DataFrame:
    # Dealt out by order, not by customer: one customer may hold a large share of lines.
    return dealt_out(fact, "order_number").groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("orders"),
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.count_distinct(_known_product()).alias("distinct_products"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_report(fact: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per customer (every member but -1): orders, spend, products, dates, recency and age."""
    activity = _customer_activity(fact.where(F.col("customer_key") != UNKNOWN_KEY))
    name = F.nullif(F.concat_ws(" ", F.col("first_name"), F.col("last_name")), F.lit(""))
    joined = customers.where(F.col("customer_key") != UNKNOWN_KEY).join(
        activity, "customer_key", "left")
    return joined.select(
        "customer_key", "customer_number", name.alias("name"), "country", "gender",
        completed_years("birthdate", as_of).alias("age"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("total_sales"), F.lit(0)).cast("long").alias("total_sales"),
        F.coalesce(F.col("total_quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        F.coalesce(F.col("distinct_products"), F.lit(0)).cast("long").alias("distinct_products"),
        "first_order_date", "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int")
        .alias("days_since_last_order"),
        (F.col("total_sales") / F.nullif(F.col("orders"), F.lit(0))).alias("avg_order_value"),
    )


def customer_segments(report: DataFrame) -> DataFrame:
    """Customers and sales by spend band, recency band, country and gender."""
    spend = (F.when(F.col("total_sales") >= 100000, "High")
             .when(F.col("total_sales") >= 10000, "Mid").otherwise("Low"))
    recency = (F.when(F.col("last_order_date").isNull(), "Never")
               .when(F.col("days_since_last_order") <= 90, "Active")
               .when(F.col("days_since_last_order") <= 365, "Lapsing")
               .otherwise("Lapsed"))
    return (report.groupBy(spend.alias("spend_band"), recency.alias("recency_band"),
                           "country", "gender")
            .agg(F.count(F.lit(1)).alias("customers"),
                 _sum_long("total_sales").alias("total_sales")))


def product_report(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product (every member but -1): sales, units, orders, buyers, price and margin."""
    activity = fact.where(F.col("product_key") != UNKNOWN_KEY).groupBy("product_key").agg(
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct(_known_customer()).alias("buyers"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    )
    joined = products.where(F.col("product_key") != UNKNOWN_KEY).join(
        activity, "product_key", "left")
    sales = F.coalesce(F.col("total_sales"), F.lit(0)).cast("long")
    qty = F.coalesce(F.col("total_quantity"), F.lit(0)).cast("long")
    return joined.select(
        "product_key", "product_number", "product_name", "category", "subcategory", "cost",
        sales.alias("total_sales"), qty.alias("total_quantity"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("buyers"), F.lit(0)).cast("long").alias("buyers"),
        (sales / F.nullif(qty, F.lit(0))).alias("avg_selling_price"),
        (sales - qty * F.col("cost").cast("long")).alias("margin"),
        "first_sale_date", "last_sale_date",
    )


def top_products(report: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best sellers with their share of their category's sales."""
    category_sales = report.groupBy("category").agg(_sum_long("total_sales").alias("_cat_sales"))
    top = report.orderBy(F.col("total_sales").desc(), F.col("product_key")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_sales").desc(), F.col("product_key"))).cast("int"))
    return ranked.join(category_sales, "category", "left").select(
        "rank", "product_key", "product_name", "category", "total_sales",
        _share(F.col("total_sales"), F.col("_cat_sales")).alias("category_share"),
    ).orderBy("rank")


def bottom_products(report: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` worst sellers, unsold products included."""
    bottom = report.orderBy(F.col("total_sales"), F.col("product_key")).limit(n)
    return bottom.select(
        F.row_number().over(Window.orderBy(F.col("total_sales"), F.col("product_key")))
        .cast("int").alias("rank"),
        "product_key", "product_name", "category", "total_sales", "orders",
    ).orderBy("rank")


def top_products_per_category(report: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best sellers within each category with their category share."""
    by_cat = Window.partitionBy("category")
    ranked = report.withColumn("rank", F.row_number().over(
        by_cat.orderBy(F.col("total_sales").desc(), F.col("product_key"))).cast("int"))
    category_sales = report.groupBy("category").agg(_sum_long("total_sales").alias("_cat_sales"))
    return (ranked.where(F.col("rank") <= n)
            .join(category_sales, "category", "left")
            .select("category", "rank", "product_key", "product_name", "total_sales",
                    _share(F.col("total_sales"), F.col("_cat_sales")).alias("category_share")))


def top_customers(report: DataFrame, fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest sales and their share of all sales."""
    # All sales, unknown customers included: one number, computed when the report runs.
    total = fact.agg(_sum_long("sales_amount").alias("total")).scalar()
    top = report.orderBy(F.col("total_sales").desc(), F.col("customer_key")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_sales").desc(), F.col("customer_key"))).cast("int"))
    return ranked.select(
        "rank", "customer_key", "customer_number", "country", "orders", "total_sales", total.alias("all_sales"),
    ).withColumn("share", _share(F.col("total_sales"), F.col("all_sales"))).drop("all_sales").orderBy("rank")


def _trend(fact: DataFrame, period: Column, name: str) -> DataFrame:
    return fact.groupBy(period.alias(name)).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct(_known_customer()).alias("customers"),
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
    )


def sales_trend(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Lines, orders, customers, sales and units per ``day``, ``month``, ``quarter`` or ``year``.

    Undated lines form one period with a NULL start.
    """
    if grain == "day":
        period = F.col("order_date")
    elif grain in ("month", "quarter", "year"):
        period = F.trunc("order_date", grain)
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return _trend(fact, period, "period")


def sales_trend_monthly(fact: DataFrame) -> DataFrame:
    """Lines, orders, customers, sales and units per order month (undated lines: NULL month)."""
    return _trend(fact, month_start("order_date"), "month")


def sales_trend_yearly(fact: DataFrame) -> DataFrame:
    """Lines, orders, customers, sales and units per order year (undated lines: NULL year)."""
    return _trend(fact, F.year("order_date"), "year")


def sales_trend_daily(fact: DataFrame) -> DataFrame:
    """Lines, orders, sales and units per order date that has lines."""
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy("order_date").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_distinct("order_number").alias("orders"),
                _sum_long("sales_amount").alias("total_sales"),
                _sum_long("quantity").alias("total_quantity")))


def sales_growth_monthly(fact: DataFrame) -> DataFrame:
    """Monthly sales on a gap-free calendar with running total, 3-month mean and changes.

    The calendar has one row per month between the first and last dated
    month, so its windows run over a small table whatever the data volume.
    """
    monthly = (fact.where(F.col("order_date").isNotNull())
               .groupBy(month_start("order_date").alias("month"))
               .agg(F.sum("sales_amount").cast("long").alias("_sales")))
    bounds = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")))
                             .alias("month"))
    series = calendar.join(monthly, "month", "left").select(
        "month", F.coalesce(F.col("_sales"), F.lit(0)).cast("long").alias("total_sales"))
    w = Window.orderBy("month")
    prev_year = series.select(F.add_months("month", 12).alias("month"),
                              F.col("total_sales").alias("prev_year_sales"))
    return (series
            .withColumn("running_sales", F.sum("total_sales").over(
                w.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
            .withColumn("moving_avg_3", F.avg("total_sales").over(w.rowsBetween(-2, 0)))
            .withColumn("change_prev", (F.col("total_sales") - F.lag("total_sales").over(w))
                        .cast("long"))
            .join(prev_year, "month", "left")
            .select("month", "total_sales", "running_sales", "moving_avg_3", "change_prev",
                    "prev_year_sales",
                    ((F.col("total_sales") - F.col("prev_year_sales"))
                     / F.nullif(F.col("prev_year_sales"), F.lit(0))).alias("yoy_growth")))


def sales_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, orders and sales per customer country with each country's share."""
    lines = _with_dims(fact, customers, None, ["country"])
    per = lines.groupBy(F.coalesce("country", F.lit(UNKNOWN)).alias("country")).agg(
        F.count_distinct(_known_customer()).alias("customers"),
        F.count_distinct("order_number").alias("orders"),
        _sum_long("sales_amount").alias("total_sales"))
    # One row per country: the grand total is a window over that small table.
    everything = F.sum("total_sales").over(Window.partitionBy(F.lit(0)))
    return per.select("country", "customers", "orders", "total_sales",
                      _share(F.col("total_sales"), everything).alias("share"))


def sales_by_category_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales and units per category and order year, with the category's share of the year."""
    lines = _with_dims(fact, None, products, product_cols=["category"])
    per = lines.groupBy(F.coalesce("category", F.lit(UNKNOWN)).alias("category"),
                        F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"))
    # One row per year: a small table joined back on a null-safe key.
    years = per.groupBy(F.col("year").alias("_year")).agg(
        F.sum("total_sales").cast("long").alias("_year_sales"))
    return per.join(years, per["year"].eqNullSafe(years["_year"]), "left").select(
        "category", "year", "lines", "total_sales", "total_quantity",
        _share(F.col("total_sales"), F.col("_year_sales")).alias("year_share"))


def sales_by_subcategory(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and subcategory: lines, orders, products sold, sales, units, margin, share.

    Margin is sales minus quantity x current cost over lines where all three
    are known (NULL when none are); ``category_share`` is the subcategory's
    part of its category's sales. Unknown products fall under Unknown.
    """
    lines = dealt_out(_with_dims(fact, None, products, product_cols=["category", "subcategory", "cost"]), "order_number")
    line_margin = F.col("sales_amount") - F.col("quantity").cast("long") * F.col("cost").cast("long")
    per = lines.groupBy(F.coalesce("category", F.lit(UNKNOWN)).alias("category"),
                        F.coalesce("subcategory", F.lit(UNKNOWN)).alias("subcategory")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct(_known_product()).alias("products_sold"),
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.sum(line_margin).cast("long").alias("margin"))
    # One row per subcategory: the category total is a window over that small table.
    category_sales = F.sum("total_sales").over(Window.partitionBy("category"))
    return per.withColumn("category_share", _share(F.col("total_sales"), category_sales))


def age_band(age: Column) -> Column:
    return (F.when(age.isNull(), UNKNOWN).when(age < 25, "<25").when(age < 35, "25-34")
            .when(age < 45, "35-44").when(age < 55, "45-54").when(age < 65, "55-64")
            .otherwise("65+"))


def sales_by_age_band(fact: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers, orders and sales per age band at ``as_of``."""
    lines = _with_dims(fact, customers, None, ["birthdate"])
    age = F.when(F.col("customer_key") != UNKNOWN_KEY, completed_years("birthdate", as_of))
    return lines.groupBy(age_band(age).alias("age_band")).agg(
        F.count_distinct(_known_customer()).alias("customers"),
        F.count_distinct("order_number").alias("orders"),
        _sum_long("sales_amount").alias("total_sales"))


def sales_by_customer_profile(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales per gender and marital status with average sales per customer."""
    lines = _with_dims(fact, customers, None, ["gender", "marital_status"])
    per = lines.groupBy(F.coalesce("gender", F.lit(UNKNOWN)).alias("gender"),
                        F.coalesce("marital_status", F.lit(UNKNOWN)).alias("marital_status")
                        ).agg(F.count_distinct(_known_customer()).alias("customers"),
                              _sum_long("sales_amount").alias("total_sales"))
    return per.withColumn("avg_sales_per_customer",
                          F.col("total_sales") / F.nullif(F.col("customers"), F.lit(0)))


def sales_by_product_line(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold, sales, units and margin at current cost per product line."""
    lines = _with_dims(fact, None, products, product_cols=["product_line", "cost"])
    line_margin = F.col("sales_amount") - F.col("quantity").cast("long") * F.col("cost").cast("long")
    return lines.groupBy(F.coalesce("product_line", F.lit(UNKNOWN)).alias("product_line")).agg(
        F.count_distinct(_known_product()).alias("products_sold"),
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.sum(line_margin).cast("long").alias("margin"))


def _first_dated(fact: DataFrame) -> DataFrame:
    """Per known customer with a dated line: the earliest order date."""
    return (fact.where((F.col("customer_key") != UNKNOWN_KEY) & F.col("order_date").isNotNull())
            .groupBy("customer_key").agg(F.min("order_date").alias("first_date")))


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Active share of each first-order-month cohort in every later month with activity."""
    first = _first_dated(fact).select(
        "customer_key", month_start("first_date").alias("cohort_month"))
    active = (fact.where((F.col("customer_key") != UNKNOWN_KEY) & F.col("order_date").isNotNull())
              .select("customer_key", month_start("order_date").alias("month")).distinct())
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = (active.join(first, "customer_key")
           .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers")))
    return per.join(sizes, "cohort_month").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """Share of customers with two or more orders, by the year of their first dated order."""
    first = _first_dated(fact)
    orders = (fact.where(F.col("customer_key") != UNKNOWN_KEY)
              .groupBy("customer_key").agg(F.count_distinct("order_number").alias("_orders")))
    per = first.join(orders, "customer_key", "left").groupBy(
        F.year("first_date").alias("first_year")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_customers"))
    return per.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def shipping_delays_monthly(fact: DataFrame) -> DataFrame:
    """Days from order to shipment and early or late shipping per order month."""
    dated = fact.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    days = F.datediff("ship_date", "order_date")
    return dated.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(days).alias("avg_ship_days"),
        F.max(days).cast("int").alias("max_ship_days"),
        F.count_if(F.col("ship_date") < F.col("order_date")).alias("shipped_before_order"),
        F.count_if(F.col("due_date").isNotNull() & (F.col("ship_date") > F.col("due_date")))
        .alias("shipped_after_due"))


def late_shipments(fact: DataFrame) -> DataFrame:
    """Every line shipped after its due date, with the days late."""
    return fact.where(F.col("ship_date") > F.col("due_date")).select(
        "order_number", "product_key", "customer_key", "order_date", "ship_date", "due_date",
        F.datediff("ship_date", "due_date").cast("int").alias("days_late"))


def rfm_scores(fact: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for every customer with a dated line.

    Each measure orders customers from worst to best (ties by key); the
    customer at position i of n scores ceil(5 i / n). Positions come from a
    range-partitioned numbering, not a single-task window.
    """
    known = fact.where(F.col("customer_key") != UNKNOWN_KEY)
    per = (known.groupBy("customer_key").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_number").alias("frequency"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("monetary"))
        .where(F.col("_last").isNotNull())
        .select("customer_key",
                F.datediff(F.lit(as_of), F.col("_last")).cast("int").alias("recency_days"),
                "frequency", "monetary"))
    checkpoint_dir(per.sparkSession)
    per = per.checkpoint(eager=True)
    n = F.lit(per.count())

    def score(df: DataFrame, order: list[Column], name: str) -> DataFrame:
        positioned = global_position(df, order, "_pos")
        return positioned.select("customer_key",
                                 F.ceil(F.lit(5) * F.col("_pos") / n).cast("int").alias(name))

    r = score(per, [F.col("recency_days").desc(), F.col("customer_key")], "r_score")
    f = score(per, [F.col("frequency"), F.col("customer_key")], "f_score")
    m = score(per, [F.col("monetary"), F.col("customer_key")], "m_score")
    return (per.join(r, "customer_key").join(f, "customer_key").join(m, "customer_key")
            .withColumn("rfm_segment", F.concat(F.col("r_score").cast("string"),
                                                F.col("f_score").cast("string"),
                                                F.col("m_score").cast("string"))))


def new_customers_by_month(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """New customers per month of their first dated order and their sales in that month."""
    first = _first_dated(fact).select("customer_key", month_start("first_date").alias("first_month"))
    first_sales = (fact.where(F.col("order_date").isNotNull())
                   .select("customer_key", month_start("order_date").alias("first_month"),
                           "sales_amount")
                   .join(first, ["customer_key", "first_month"])
                   .groupBy("first_month").agg(_sum_long("sales_amount").alias("first_month_sales")))
    created = first.join(customers.select("customer_key", "create_date"), "customer_key", "left")
    per = created.groupBy("first_month").agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.count_if(month_start("create_date") == F.col("first_month")).alias("created_same_month"))
    return per.join(first_sales, "first_month", "left").select(
        "first_month", "new_customers", "first_month_sales", "created_same_month")


def customer_order_gaps(fact: DataFrame) -> DataFrame:
    """Mean and longest gap between consecutive distinct order dates per repeat customer.

    A customer has at most one row per calendar day here, so the window
    over a customer's dates is bounded by the calendar, not by volume.
    """
    days = (fact.where((F.col("customer_key") != UNKNOWN_KEY) & F.col("order_date").isNotNull())
            .select("customer_key", "order_date").distinct())
    gaps = days.withColumn("_gap", F.datediff(
        "order_date", F.lag("order_date").over(
            Window.partitionBy("customer_key").orderBy("order_date"))))
    return (gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.avg("_gap").alias("avg_gap_days"),
        F.max("_gap").cast("int").alias("max_gap_days"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
        .where(F.col("order_days") >= 2))


def order_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders and average order value per number of lines in the order."""
    orders = fact.groupBy("order_number").agg(
        F.count(F.lit(1)).cast("int").alias("lines_per_order"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("_value"))
    return orders.groupBy("lines_per_order").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("_value").alias("avg_order_value"))


def product_price_spread(fact: DataFrame) -> DataFrame:
    """Per product: price range, modal price (ties to the highest) and lines below it."""
    priced = fact.where((F.col("product_key") != UNKNOWN_KEY) & F.col("price").isNotNull())
    per_price = priced.groupBy("product_key", "price").agg(F.count(F.lit(1)).alias("_n"))
    # One row per distinct (product, price): the modal price is a max over a struct.
    per_product = per_price.groupBy("product_key").agg(
        F.sum("_n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max(F.struct("_n", "price")).getField("price").alias("modal_price"))
    below = (per_price.join(per_product.select("product_key", "modal_price"), "product_key")
             .groupBy("product_key")
             .agg(F.sum(F.when(F.col("price") < F.col("modal_price"), F.col("_n")).otherwise(0))
                  .alias("below_modal_lines")))
    return per_product.join(below, "product_key").select(
        "product_key", F.col("lines").cast("long").alias("lines"), "distinct_prices",
        "min_price", "max_price", "modal_price",
        F.col("below_modal_lines").cast("long").alias("below_modal_lines"))


def approx_distinct_customers_monthly(fact: DataFrame) -> DataFrame:
    """Lines and an approximate distinct customer count per order month.

    A sketch per month (fixed size, merged across tasks, no shuffle of
    customer keys) is made in the same pass as the count.
    """
    return fact.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), approx_distinct(_known_customer()).alias("approx_customers"))


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Orders and approximate 50/90/99th percentiles of order value per order year.

    ``accuracy`` bounds the rank error to ``1/accuracy`` of the year's orders.
    """
    orders = fact.groupBy("order_number").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("_value"),
        F.year(F.min("order_date")).alias("year"))
    return orders.groupBy("year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("_value", [0.5, 0.9, 0.99], accuracy).alias("_q")
    ).select("year", "orders",
             F.col("_q")[0].cast("double").alias("q50"),
             F.col("_q")[1].cast("double").alias("q90"),
             F.col("_q")[2].cast("double").alias("q99"))


def product_abc_classes(report: DataFrame) -> DataFrame:
    """Products in order of sales: A while those before them make up under 80% of all, then B up to 95%, then C.

    Takes a :func:`product_report`. Sums and limits are whole numbers, so a
    product exactly on a limit falls on its right side.
    """
    ranked = global_position(report.select("product_number", "total_sales"),
                             [F.col("total_sales").desc(), F.col("product_number")], "rank", running="total_sales")
    total = report.agg(F.coalesce(F.sum("total_sales"), F.lit(0)).cast("decimal(38,0)").alias("all")).scalar()
    running = F.col("running_total_sales")
    before = (running - F.col("total_sales")).cast("decimal(25,0)") * 100
    placed = ranked.withColumn("_all", total)
    return placed.select(
        "product_number", "rank", "total_sales",
        (running / F.nullif(F.col("_all").cast("double"), F.lit(0.0))).alias("cumulative_share"),
        F.when(before < F.col("_all") * 80, "A").when(before < F.col("_all") * 95, "B").otherwise("C").alias("abc_class"))


def next_category_purchases(fact: DataFrame, products: DataFrame) -> DataFrame:
    """How often a purchase in one category is followed by each category on the customer's next purchase day.

    Lines are first reduced to the categories of each customer and day, of which
    there are few, so a customer with very many lines is small before the days
    are put in order.
    """
    bought = (_with_dims(fact, None, products, product_cols=["category"])
              .where((F.col("customer_key") != UNKNOWN_KEY) & F.col("order_date").isNotNull())
              .groupBy("customer_key", "order_date").agg(F.collect_set(F.struct("category")).alias("categories")))
    steps = dealt_out(bought, "customer_key").withColumn("next", F.lead("categories").over(
        Window.partitionBy("customer_key").orderBy("order_date"))).where(F.col("next").isNotNull())
    # Besides each later category, a row without one counts the steps that start in a category.
    pairs = (steps.select("customer_key", "next", F.explode("categories").alias("from"))
             .select("customer_key", "from", F.explode(F.concat("next", F.array(F.lit(None)))).alias("to"))
             .groupBy("customer_key", "from", "to").agg(F.count(F.lit(1)).alias("steps"))
             .groupBy("from", "to").agg(F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("customers")))
    started = F.max(F.when(F.col("to").isNull(), F.col("steps"))).over(Window.partitionBy("from"))
    return pairs.withColumn("started", started).where(F.col("to").isNotNull()).select(
        F.col("from.category").alias("from_category"), F.col("to.category").alias("to_category"),
        "steps", "customers", (F.col("steps") / F.col("started")).alias("share"))


def margin_at_sale_cost(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Sales and margin per product and order year, at the cost valid on each line's day.

    Takes cleansed sales lines and product versions. The cost is that of the
    latest version started by that day; its end date doesn't matter. Lines are
    first summed by product and day, which all share a cost, so a product with a
    large share of lines brings no more rows to the join than it has days.
    """
    whole = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = sales.groupBy("sls_prd_key", "sls_order_dt").agg(
        F.count(F.lit(1)).alias("lines"), _sum_long("sls_sales").alias("sales"), F.count_if(whole).alias("whole"),
        F.sum(F.when(whole, F.col("sls_sales"))).alias("whole_sales"),
        F.sum(F.when(whole, F.col("sls_quantity"))).alias("whole_quantity"))
    started = versions.where(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull())
    costs = pick_first(
        started.select("prd_key", F.to_date("prd_start_dt").alias("valid_from"), "prd_start_dt", "prd_id", "prd_cost"),
        ["prd_key", "valid_from"],
        [Order(sortable("prd_start_dt", "timestamp_ntz"), descending=True), Order("prd_id", descending=True),
         Order("prd_cost", descending=True)]).select(
        "prd_key", "valid_from", "prd_cost",
        F.lead("valid_from").over(Window.partitionBy("prd_key").orderBy("valid_from")).alias("valid_until"))
    day = F.col("sls_order_dt")
    costed = days.join(costs, (F.col("sls_prd_key") == F.col("prd_key")) & (day >= F.col("valid_from"))
                       & (F.col("valid_until").isNull() | (day < F.col("valid_until"))), "left")
    known = F.col("prd_cost").isNotNull() & (F.col("whole") > 0)
    return costed.groupBy(F.col("sls_prd_key").alias("product_number"), F.year(day).alias("order_year")).agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("sales"), F.lit(0)).alias("total_sales"),
        F.coalesce(F.sum(F.when(known, F.col("whole"))), F.lit(0)).alias("costed_lines"),
        F.sum(F.when(known, F.col("whole_sales") - F.col("whole_quantity") * F.col("prd_cost"))).alias("margin"))


def sales_change_drivers(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Why each category's sales changed from one year to the next.

    Lines are reduced to one row per product and year; each such row then
    counts once as the year itself and once as the year before the next.
    Products sold in both years split their change into volume, at last year's
    average price and rounded down, and price. Lines without a known product,
    amount and quantity only count in ``other_effect``.
    """
    measured = (F.col("product_key") != UNKNOWN_KEY) & F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    yearly = fact.where(F.col("order_date").isNotNull()).groupBy("product_key", F.year("order_date").alias("_year")).agg(
        F.coalesce(_sum_long("sales_amount"), F.lit(0)).alias("all"),
        F.sum(F.when(measured, F.col("sales_amount"))).alias("sales"), F.sum(F.when(measured, F.col("quantity"))).alias("units"))
    now, before = F.col("year") == F.col("_year"), F.col("year") != F.col("_year")
    pairs = yearly.withColumn("year", F.explode(F.array(F.col("_year"), F.col("_year") + 1))).groupBy("product_key", "year").agg(
        *(F.sum(F.when(when, F.col(name))).alias(f"{name}{tag}") for name in ("all", "sales", "units")
          for when, tag in ((now, ""), (before, "_0"))))
    # (units - units_0) * sales_0 / units_0, rounded down; units are always positive.
    product = (F.col("units") - F.col("units_0")).cast("decimal(19,0)") * F.col("sales_0").cast("decimal(19,0)")
    base = F.col("units_0").cast("decimal(19,0)")
    volume = ((product - F.pmod(product, base)) / base).cast("long")
    both = F.col("units").isNotNull() & F.col("units_0").isNotNull()
    change = F.coalesce("sales", F.lit(0)) - F.coalesce("sales_0", F.lit(0))
    effects = {
        "total_sales": F.col("all"), "prev_sales": F.col("all_0"),
        "volume_effect": F.when(both, volume), "price_effect": F.when(both, change - volume),
        "new_products": F.when(F.col("units_0").isNull(), F.col("sales")),
        "dropped_products": F.when(F.col("units").isNull(), -F.col("sales_0")),
        "other_effect": F.coalesce("all", F.lit(0)) - F.coalesce("all_0", F.lit(0)) - change}
    found = _with_dims(pairs, None, products, product_cols=["category"]).groupBy("category", "year").agg(
        *(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name) for name, value in effects.items()),
        F.max(F.when(F.col("all").isNotNull(), F.col("year"))).alias("_sold"))
    # One row per category and year is left, so a window over all of them is small.
    return found.withColumn("_first", F.min("_sold").over(Window.partitionBy())).withColumn(
        "_last", F.max("_sold").over(Window.partitionBy())).where(
        (F.col("year") > F.col("_first")) & (F.col("year") <= F.col("_last"))).drop("_sold", "_first", "_last")
