"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions carry an unknown member with key -1, so every fact line keeps a
valid key and the fact's row count and totals equal silver's.

Joins are plain equi-joins left for the planner: adaptive execution turns a
join into a broadcast only when the runtime size of a side is under
``spark.sql.adaptive.autoBroadcastJoinThreshold`` (a measured bound), and
splits skewed partitions (one wholesale customer may hold a large share of
lines) otherwise. Dimensions grow with the business, so they are never
broadcast on a guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.functions.text import UNKNOWN
from lakehold.operators.ranking import Order, pick_first, sortable

UNKNOWN_KEY = -1

DIM_CUSTOMER_COLUMNS = ("customer_key", "customer_number", "first_name", "last_name", "country",
                        "marital_status", "gender", "birthdate", "create_date")
DIM_PRODUCT_COLUMNS = ("product_key", "product_number", "product_name", "category_id",
                       "category", "subcategory", "maintenance", "product_line", "cost",
                       "start_date")
FACT_COLUMNS = ("order_number", "product_key", "customer_key", "order_date", "ship_date",
                "due_date", "sales_amount", "quantity", "price")


def _unknown_member(spark, schema: T.StructType, values: dict) -> DataFrame:
    """One row of literals with ``schema``; a constant relation, no data source."""
    return spark.range(1).select(
        *[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema])


def dim_customer(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per silver customer with ERP birth date, gender and country, plus key -1.

    CRM gender wins unless it is Unknown; the ERP fills the gap. ERP rows
    match on the upper-cased customer key; they are one per key, so matching
    never multiplies customers.
    """
    c = customers.withColumn("_cid", F.upper(F.col("cst_key")))
    a = demographics.select(F.col("cid").alias("_cid"), F.col("bdate"), F.col("gen"))
    l_ = locations.select(F.col("cid").alias("_cid"), F.col("cntry"))
    joined = c.join(a, "_cid", "left").join(l_, "_cid", "left")
    dim = joined.select(
        F.col("cst_id").cast("long").alias("customer_key"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.coalesce(F.col("cntry"), F.lit(UNKNOWN)).alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.when(F.col("cst_gndr") != UNKNOWN, F.col("cst_gndr"))
        .otherwise(F.coalesce(F.col("gen"), F.lit(UNKNOWN))).alias("gender"),
        F.col("bdate").cast("date").alias("birthdate"),
        F.col("cst_create_date").cast("date").alias("create_date"),
    )
    unknown = _unknown_member(customers.sparkSession, dim.schema, {
        "customer_key": UNKNOWN_KEY, **{c: UNKNOWN for c in (
            "customer_number", "first_name", "last_name", "country", "marital_status",
            "gender")}})
    return dim.unionByName(unknown)


def current_products(products: DataFrame) -> DataFrame:
    """The latest version of each product, as :func:`dim_product` chooses it."""
    return pick_first(products.where(F.col("prd_key").isNotNull()), ["prd_key"], [
        Order(sortable("prd_start_dt", "timestamp_ntz"), descending=True),
        Order(F.col("prd_id"), descending=True),
        *(Order(F.col(name)) for name in ("cat_id", "prd_nm", "prd_cost", "prd_line")),
    ])


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The latest version of each product with its category, plus key -1.

    Latest is the greatest start (a missing start counts oldest), ties to
    the greatest version id, then to the smallest remaining columns in
    order (NULL last). Products without a known category get
    ``Unknown`` category and subcategory.

    The key is the version id. Products whose id is missing, negative or
    shared with another product get -2, -3, ... in order of product number,
    so keys are unique. Only those few are numbered in one window.
    """
    current = current_products(products)
    own = (current.where("prd_id >= 0").groupBy("prd_id").agg(F.count("*").alias("_n")).where("_n = 1")
           .select("prd_id", F.col("prd_id").alias("_own")))
    current = current.join(own, "prd_id", "left")
    odd = current.where("_own IS NULL").select(
        "prd_key", (-1 - F.row_number().over(Window.orderBy("prd_key"))).alias("_new"))
    current = current.join(odd, "prd_key", "left")
    cat = categories.select(F.col("id").alias("cat_id"), "cat", "subcat", "maintenance",
                            F.lit(True).alias("_matched"))
    joined = current.join(cat, "cat_id", "left")
    dim = joined.select(
        F.coalesce("_own", "_new").cast("long").alias("product_key"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.when(F.col("_matched"), F.col("cat")).otherwise(F.lit(UNKNOWN)).alias("category"),
        F.when(F.col("_matched"), F.col("subcat")).otherwise(F.lit(UNKNOWN)).alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_cost").cast("int").alias("cost"),
        F.col("prd_start_dt").cast("timestamp_ntz").alias("start_date"),
    )
    unknown = _unknown_member(products.sparkSession, dim.schema, {
        "product_key": UNKNOWN_KEY, **{c: UNKNOWN for c in (
            "product_number", "product_name", "category_id", "category", "subcategory",
            "product_line")}})
    return dim.unionByName(unknown)


def fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame,
               with_source_keys: bool = False) -> DataFrame:
    """One row per silver sales line with dimension keys; unmatched keys become -1.

    ``with_source_keys`` also keeps the silver ``sls_cust_id`` and
    ``sls_prd_key`` the keys were looked up from.
    """
    known_customers = (customers.where(F.col("customer_key") != UNKNOWN_KEY)
                       .select(F.col("customer_key").alias("_ck")))
    known_products = (products.where(F.col("product_key") != UNKNOWN_KEY)
                      .select(F.col("product_number").alias("_pn"),
                              F.col("product_key").alias("_pk")))
    joined = (sales
              .join(known_customers, sales["sls_cust_id"] == F.col("_ck"), "left")
              .join(known_products, sales["sls_prd_key"] == F.col("_pn"), "left"))
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.coalesce(F.col("_pk"), F.lit(UNKNOWN_KEY)).cast("long").alias("product_key"),
        F.coalesce(F.col("_ck"), F.lit(UNKNOWN_KEY)).cast("long").alias("customer_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").cast("long").alias("sales_amount"),
        F.col("sls_quantity").cast("int").alias("quantity"),
        F.col("sls_price").cast("int").alias("price"),
        *([F.col("sls_cust_id"), F.col("sls_prd_key")] if with_source_keys else []),
    )
