"""Silver and gold jobs over a folder of bronze tables.

Each job writes its tables into the session's warehouse through the versioned
store and returns what is stored there. The tables of a layer are written side
by side and become current together, so a stopped build leaves nothing
half-written and a rerun needs no cleanup; gold is built from the silver tables
as written, which cuts the lineage between the layers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.operators import reports, star
from lakehold.operators.load import whole_seconds
from lakehold.operators.store import Staged, TableStore, log_rows
from lakehold.plans.bronze_jobs import warehouse
from lakehold.plans.layers import GOLD_TABLES, SILVER_TABLES, Layers
from lakehold.plans.star_sql import (
    DIM_CUSTOMER_SQL,
    DIM_PRODUCT_SQL,
    FACT_SALES_SQL,
    SILVER_CATEGORIES_SQL,
    SILVER_CUSTOMERS_SQL,
    SILVER_DEMOGRAPHICS_SQL,
    SILVER_LOCATIONS_SQL,
    SILVER_PRODUCTS_SQL,
    SILVER_SALES_SQL,
    over_star,
)

SILVER = "silver"
GOLD = "gold"
REPORTS = "reports"
BUILD_LOG = "build_log"

BUILD_LOG_SCHEMA = T.StructType([
    T.StructField("build_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("duration_s", T.LongType()),
])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _stored(spark: SparkSession, folder: str, layer: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as ``layer.name`` and return the stored table."""
    store = warehouse(spark, folder)
    store.write(layer, name, df)
    return store.read(layer, name)


def _stored_silver(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _stored(spark, folder, SILVER, name, Layers.from_folder(spark, folder).silver[name])


def silver_crm_cust_info(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleansed CRM customers, one current row per customer id."""
    return _stored_silver(spark, folder, "crm_cust_info")


def silver_crm_prd_info(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleansed CRM product versions with split keys and repaired end dates."""
    return _stored_silver(spark, folder, "crm_prd_info")


def silver_crm_sales_details(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleansed CRM order lines with decoded dates and reconciled measures."""
    return _stored_silver(spark, folder, "crm_sales_details")


def silver_erp_cust_az12(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleansed ERP demographics keyed like CRM customers."""
    return _stored_silver(spark, folder, "erp_cust_az12")


def silver_erp_loc_a101(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleansed ERP locations keyed like CRM customers, one row per customer."""
    return _stored_silver(spark, folder, "erp_loc_a101")


def silver_erp_px_cat_g1v2(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleansed ERP product categories, one row per category id."""
    return _stored_silver(spark, folder, "erp_px_cat_g1v2")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Write the gold customer dimension with the unknown member."""
    return _stored(spark, folder, GOLD, "dim_customer", Layers.from_folder(spark, folder).dim_customer)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Write the gold product dimension with the unknown member."""
    return _stored(spark, folder, GOLD, "dim_product", Layers.from_folder(spark, folder).dim_product)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the gold sales fact: one row per cleansed order line with dimension keys."""
    return _stored(spark, folder, GOLD, "fact_sales", Layers.from_folder(spark, folder).fact_sales)


def side_by_side(spark: SparkSession, steps: Mapping[str, Callable[[], Staged]]) -> dict[str, tuple[Staged, dt.datetime, dt.datetime]]:
    """Run steps that write tables at the same time, so that small ones don't wait for each other.

    Returns what each step wrote, with its start and end.
    """
    def timed(step: Callable[[], Staged]) -> tuple[Staged, dt.datetime, dt.datetime]:
        started = _now()
        return step(), started, _now()
    with ThreadPoolExecutor(len(steps)) as threads:
        running = {name: threads.submit(inheritable_thread_target(spark)(timed), step) for name, step in steps.items()}
        return {name: step.result() for name, step in running.items()}


def _log(store: TableStore, build_id: str, layer: str, started: dt.datetime,
         written: Mapping[str, tuple[Staged, dt.datetime, dt.datetime]]) -> None:
    """Append the time that each table took, and a row without a table name for the whole layer."""
    ended = _now()
    times = [(name, table.rows, begin, end) for name, (table, begin, end) in written.items()]
    times.append((None, sum(table.rows for table, *_ in written.values()), started, ended))
    records = [(build_id, layer, name, rows, begin, end, whole_seconds(begin, end)) for name, rows, begin, end in times]
    store.append(BUILD_LOG, log_rows(store.spark, records, BUILD_LOG_SCHEMA))


def write_silver(store: TableStore, layers: Layers, build_id: str) -> dict[str, int]:
    """Write the six silver tables, replacing earlier contents; returns their row counts."""
    started = _now()
    written = side_by_side(store.spark, {name: lambda df=layers.silver[name], name=name: store.stage(SILVER, name, df)
                            for name in SILVER_TABLES})
    store.commit(*(table for table, *_ in written.values()))
    _log(store, build_id, SILVER, started, written)
    return {name: table.rows for name, (table, *_) in written.items()}


def stored_silver(store: TableStore) -> Layers:
    """Layers whose silver tables are the ones last written to ``store``."""
    return Layers(silver={name: store.read(SILVER, name) for name in SILVER_TABLES})


class StarCheckFailed(Exception):
    """The written star breaks a structural rule (duplicate keys, lost lines)."""


def write_gold(store: TableStore, layers: Layers, build_id: str) -> dict[str, tuple[int, int | None]]:
    """Write dimensions and fact, check keys and totals, then publish all three; rows and fact total.

    If a check fails or the build is stopped, the tables of the last build stay current.
    """
    started = _now()

    def read(table: Staged) -> DataFrame:
        return store.spark.read.schema(table.schema).parquet(table.path)

    def dimension(name: str, key: str, df: DataFrame) -> Staged:
        table = store.stage(GOLD, name, df)
        if read(table).groupBy(key).count().where(F.col("count") > 1).count():
            raise StarCheckFailed(f"{key} is not unique")
        return table

    written = side_by_side(store.spark, {
        "dim_customer": lambda df=layers.dim_customer: dimension("dim_customer", "customer_key", df),
        "dim_product": lambda df=layers.dim_product: dimension("dim_product", "product_key", df)})
    customers, products = (read(table) for table, *_ in written.values())
    sales = layers.silver["crm_sales_details"]
    written |= side_by_side(store.spark, {"fact_sales": lambda: store.stage(GOLD, "fact_sales", star.fact_sales(
        sales, customers, products))})
    fact = written["fact_sales"][0]
    total = read(fact).agg(F.sum("sales_amount").cast("long")).first()[0]
    silver = sales.agg(F.count(F.lit(1)), F.sum("sls_sales").cast("long")).first()
    if (fact.rows, total) != tuple(silver):
        raise StarCheckFailed(
            f"fact_sales has {fact.rows} lines totalling {total}; silver has {silver[0]} and {silver[1]}")
    store.commit(*(table for table, *_ in written.values()))
    _log(store, build_id, GOLD, started, written)
    return {name: (table.rows, total if name == "fact_sales" else None) for name, (table, *_) in written.items()}


def new_build_id() -> str:
    return _now().strftime("%Y%m%dT%H%M%S%f")


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six silver tables from the bronze tables; one row per table with its rows."""
    store = warehouse(spark, folder)
    counts = write_silver(store, Layers.from_folder(spark, folder), new_build_id())
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Write dim_customer, dim_product and fact_sales; rows and fact total per table."""
    store = warehouse(spark, folder)
    out = write_gold(store, Layers.from_folder(spark, folder), new_build_id())
    return spark.createDataFrame([(n, r, t) for n, (r, t) in out.items()],
                                 "table_name string, rows bigint, total_sales bigint")


def run_warehouse_build(store: TableStore, layers: Layers) -> list[tuple[str, str, int]]:
    """Silver from bronze, then gold from the written silver; returns (layer, table, rows)."""
    build_id = new_build_id()
    silver = write_silver(store, layers, build_id)
    gold = write_gold(store, stored_silver(store), build_id)
    return ([(SILVER, n, r) for n, r in silver.items()]
            + [(GOLD, n, r) for n, (r, _) in gold.items()])


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and gold from the bronze tables in one run; one row per written table."""
    rows = run_warehouse_build(warehouse(spark, folder), Layers.from_folder(spark, folder))
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def rerun_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun the warehouse build after a stopped one; returns the rerun's table list.

    The stopped build is reproduced as one that wrote the silver layer and
    was cut off while writing ``dim_customer``: its files exist but were
    never committed, so the rerun neither sees nor needs to remove them.
    """
    store = warehouse(spark, folder)
    layers = Layers.from_folder(spark, folder)
    write_silver(store, layers, new_build_id())
    _, path = store.new_version_path(GOLD, "dim_customer")
    stored_silver(store).dim_customer.write.parquet(path)
    return build_warehouse(spark, folder)


def stored_star(store: TableStore) -> Layers:
    """Layers whose silver and gold tables are those last written to ``store``.

    Reports built on them read the star and nothing before it.
    """
    return Layers(silver={name: store.read(SILVER, name) for name in SILVER_TABLES},
                  gold={name: store.read(GOLD, name) for name in GOLD_TABLES})


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star, then write three report tables from it; one row per report with its sales.

    ``unassigned_sales`` are those of lines that the report has no row for
    (unknown customers or products), so both figures add up to all sales.
    """
    store = warehouse(spark, folder)
    run_warehouse_build(store, Layers.from_folder(spark, folder))
    star_ = stored_star(store)
    fact = star_.fact_sales
    made = {"customer_report": (reports.customer_report(fact, star_.dim_customer), "customer_key"),
            "product_report": (reports.product_report(fact, star_.dim_product), "product_key"),
            "sales_trend_monthly": (reports.sales_trend_monthly(fact), None)}
    written = side_by_side(store.spark, {name: lambda df=df, name=name: store.stage(REPORTS, name, df) for name, (df, _) in made.items()})
    store.commit(*(table for table, *_ in written.values()))
    rows = None
    for name, (_, key) in made.items():
        unknown = F.col(key) == star.UNKNOWN_KEY if key else F.lit(False)
        left_out = fact.where(unknown).agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("unassigned_sales"))
        row = store.read(REPORTS, name).agg(
            F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("total_sales"), F.lit(0)).cast("long").alias("total_sales")).withColumn(
            "unassigned_sales", left_out.scalar())
        rows = row if rows is None else rows.unionByName(row)
    return rows


# Reference SQL (DuckDB) over the bronze tables for the queries above.
SILVER_CRM_CUST_INFO_SQL = SILVER_CUSTOMERS_SQL
SILVER_CRM_PRD_INFO_SQL = SILVER_PRODUCTS_SQL
SILVER_CRM_SALES_DETAILS_SQL = SILVER_SALES_SQL
SILVER_ERP_CUST_AZ12_SQL = SILVER_DEMOGRAPHICS_SQL
SILVER_ERP_LOC_A101_SQL = SILVER_LOCATIONS_SQL
SILVER_ERP_PX_CAT_G1V2_SQL = SILVER_CATEGORIES_SQL
GOLD_DIM_CUSTOMER_SQL = over_star(DIM_CUSTOMER_SQL)
GOLD_DIM_PRODUCT_SQL = over_star(DIM_PRODUCT_SQL)
GOLD_FACT_SALES_SQL = over_star(FACT_SALES_SQL)
SILVER_ROW_COUNTS_SQL = over_star("""
SELECT 'crm_cust_info' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM silver_crm_cust_info
UNION ALL SELECT 'crm_prd_info', count(*) FROM silver_crm_prd_info
UNION ALL SELECT 'crm_sales_details', count(*) FROM silver_crm_sales_details
UNION ALL SELECT 'erp_cust_az12', count(*) FROM silver_erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', count(*) FROM silver_erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM silver_erp_px_cat_g1v2""")
GOLD_ROW_COUNTS_SQL = over_star("""
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(NULL AS BIGINT) AS total_sales FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'fact_sales', count(*), CAST(sum(sales_amount) AS BIGINT) FROM fact_sales""")
WAREHOUSE_ROW_COUNTS_SQL = over_star("""
SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, CAST(count(*) AS BIGINT) AS rows
FROM silver_crm_cust_info
UNION ALL SELECT 'silver', 'crm_prd_info', count(*) FROM silver_crm_prd_info
UNION ALL SELECT 'silver', 'crm_sales_details', count(*) FROM silver_crm_sales_details
UNION ALL SELECT 'silver', 'erp_cust_az12', count(*) FROM silver_erp_cust_az12
UNION ALL SELECT 'silver', 'erp_loc_a101', count(*) FROM silver_erp_loc_a101
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', count(*) FROM silver_erp_px_cat_g1v2
UNION ALL SELECT 'gold', 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'gold', 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact_sales""")
