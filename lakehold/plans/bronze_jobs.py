"""Bronze jobs over a delivery of landed lines.

Each function takes a Spark session and the folder holding the delivery
(``landing_lines.parquet``) and returns a DataFrame; loads write into the
warehouse named by the session (see :mod:`lakehold.session`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.functions.dates import decode_int_date, month_start
from lakehold.operators.ingest import classify_lines
from lakehold.operators.load import (
    BRONZE,
    TooManyRejects,
    audit_rows,
    full_refresh,
    load_bronze,
    quarantine_rejects,
)
from lakehold.operators.store import TableStore, read_if_written
from lakehold.plans.load_sql import feed_rows_sql, line_outcomes_sql, rejected_lines_sql
from lakehold.session import warehouse_root
from lakehold.sources.feeds import FEEDS, feed
from lakehold.sources.landing import read_landed_files, read_landed_parts, read_landing_table
from lakehold.streaming.landing_validation import LandingValidation


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_table(spark, f"{folder.rstrip('/')}/landing_lines.parquet")


def warehouse(spark: SparkSession, folder: str) -> TableStore:
    """The warehouse that loads from ``folder`` write into."""
    return TableStore(spark, warehouse_root(spark, folder))


def load_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Full refresh of one bronze table from its landed file; returns the table afterwards.

    A feed with too many unloadable lines fails and leaves the table empty;
    the failure is in the load audit.
    """
    store = warehouse(spark, folder)
    try:
        full_refresh(store, landed_lines(spark, folder), feed(table))
    except TooManyRejects:
        pass
    return store.read(BRONZE, table)


def load_crm_cust_info(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh bronze CRM customers from ``source_crm/cust_info.csv``."""
    return load_table(spark, folder, "crm_cust_info")


def load_crm_prd_info(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh bronze CRM product versions from ``source_crm/prd_info.csv``."""
    return load_table(spark, folder, "crm_prd_info")


def load_crm_sales_details(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh bronze CRM order lines from ``source_crm/sales_details.csv``."""
    return load_table(spark, folder, "crm_sales_details")


def load_erp_cust_az12(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh bronze ERP demographics from ``source_erp/CUST_AZ12.csv``."""
    return load_table(spark, folder, "erp_cust_az12")


def load_erp_loc_a101(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh bronze ERP locations from ``source_erp/LOC_A101.csv``."""
    return load_table(spark, folder, "erp_loc_a101")


def load_erp_px_cat_g1v2(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh bronze ERP product categories from ``source_erp/PX_CAT_G1V2.csv``."""
    return load_table(spark, folder, "erp_px_cat_g1v2")


def load_bronze_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six feeds in order, stopping at the first failure; returns the audit rows."""
    store = warehouse(spark, folder)
    run_id = load_bronze(store, landed_lines(spark, folder))
    return audit_rows(store, run_id)


def rerun_load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun the batch over a warehouse a stopped run left behind; returns the rerun's audit.

    The stopped run is reproduced as a batch that got through the first two
    feeds and was cut off while writing the third: its staged files exist
    but were never committed. The rerun needs no cleanup because readers
    only see committed versions.
    """
    store = warehouse(spark, folder)
    lines = landed_lines(spark, folder)
    load_bronze(store, lines, FEEDS[:2])
    _, path = store.new_version_path("staging", FEEDS[2].table)
    classify_lines(lines, FEEDS[2]).write.parquet(path)
    run_id = load_bronze(store, lines)
    return audit_rows(store, run_id)


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line that cannot load, with its reason, written to the quarantine."""
    return quarantine_rejects(warehouse(spark, folder), landed_lines(spark, folder))


def monthly_sales_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales file, then count lines, orders and sales per order month as loaded.

    Order dates decode as ``yyyymmdd``; undecodable dates form one NULL month.
    Sales are summed as loaded, before any measure repair.
    """
    sales = load_table(spark, folder, "crm_sales_details")
    return sales.groupBy(month_start(decode_int_date("sls_order_dt")).alias("month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("sls_ord_num").alias("order_count"),
        F.sum("sls_sales").cast("long").alias("sales"))


# Reference SQL (DuckDB) over the ``landing_lines`` table for the queries above.
LOADED_CRM_CUST_INFO_SQL = feed_rows_sql(feed("crm_cust_info"))
LOADED_CRM_PRD_INFO_SQL = feed_rows_sql(feed("crm_prd_info"))
LOADED_CRM_SALES_DETAILS_SQL = feed_rows_sql(feed("crm_sales_details"))
LOADED_ERP_CUST_AZ12_SQL = feed_rows_sql(feed("erp_cust_az12"))
LOADED_ERP_LOC_A101_SQL = feed_rows_sql(feed("erp_loc_a101"))
LOADED_ERP_PX_CAT_G1V2_SQL = feed_rows_sql(feed("erp_px_cat_g1v2"))
REJECTED_LINES_SQL = rejected_lines_sql(FEEDS)
MONTHLY_SALES_AS_LOADED_SQL = f"""
WITH sales AS ({LOADED_CRM_SALES_DETAILS_SQL}),
decoded AS (
  SELECT *, CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
                 THEN try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') END AS d
  FROM sales)
SELECT CAST(date_trunc('month', d) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT sls_ord_num) AS BIGINT) AS order_count,
       CAST(sum(sls_sales) AS BIGINT) AS sales
FROM decoded GROUP BY 1
"""


def stream_landing_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the landed lines as a stream; lines per file and outcome.

    The table may be one file or a folder of part files. The stream's
    checkpoint lives in the warehouse, so running this again resumes from
    where the last run stopped and reads only new files. If a file that was
    read has changed or gone, everything is read again from the start.
    """
    path, root = f"{folder}/landing_lines.parquet", f"{warehouse_root(spark, folder)}/streams/landing_validation"
    files = spark.read.parquet(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").cast("long").alias("changed")).distinct()
    known = read_if_written(spark, f"{root}/files", T.StructType.fromDDL("path string, size long, changed long, start int"))
    start, new = 0, files
    if known is not None:
        start = known.agg(F.max("start")).first()[0] or 0
        read = known.where(F.col("start") == start).drop("start")
        if read.exceptAll(files).isEmpty():
            new = files.join(read, ["path", "size", "changed"], "left_anti")
        else:
            start += 1
    job = LandingValidation(
        spark, f"{folder}/landing_lines.parque[t]",  # as a pattern, it matches a file and a folder alike
        f"{root}/start={start}")
    new.withColumn("start", F.lit(start)).write.mode("append").parquet(f"{root}/files")
    job.run()
    return job.counts()


LINE_OUTCOMES_SQL = line_outcomes_sql(FEEDS)


def load_bronze_from_files(spark: SparkSession, landing_root: str, warehouse_root_path: str,
                           encoding: str = "UTF-8") -> DataFrame:
    """Batch-load the six feeds from delivery files under ``landing_root``; returns the audit.

    ``encoding`` names the files' character set, for example ``ISO-8859-2``
    or ``windows-1252`` for extracts from systems that write a legacy
    single-byte code page; text is decoded while the files are scanned.
    """
    store = TableStore(spark, warehouse_root_path)
    lines = read_landed_files(spark, landing_root, FEEDS, encoding=encoding)
    run_id = load_bronze(store, lines)
    return audit_rows(store, run_id)


def load_encoded_parts(store: TableStore, roots: Mapping[str, str]) -> DataFrame:
    """Load each feed from files in parts of several encodings; one row per file.

    ``roots`` maps each part's root to its encoding. Feeds load on their own,
    whether or not others fail. ``letters`` lists the non-ASCII characters that
    reached the table, which shows at a glance whether a part was misread.
    """
    lines, rows = read_landed_parts(store.spark, roots), None
    for source in FEEDS:
        try:
            audit = full_refresh(store, lines.where(F.col("file_name") == source.file_name), source)
            status, loaded, rejected = audit["status"], audit["rows_loaded"], audit["rows_rejected"]
        except TooManyRejects as failure:
            status, loaded, rejected = "failed", 0, failure.args[1]
        text = F.concat_ws("", *(name for name, kind in source.columns if kind == "text"))
        row = (store.read(BRONZE, source.table)
               .select(F.explode_outer(F.regexp_extract_all(text, F.lit(r"([^\x00-\x7F])"), F.lit(1))).alias("letter"))
               .agg(F.concat_ws("", F.sort_array(F.collect_set("letter"))).alias("letters"))
               .select(F.lit(source.file_name).alias("file_name"), F.lit(status).alias("status"),
                       F.lit(loaded).cast("long").alias("rows_loaded"), F.lit(rejected).cast("long").alias("rows_rejected"),
                       "letters"))
        rows = row if rows is None else rows.unionByName(row)
    return rows
