"""Silver layer: cleanse, standardize and de-duplicate the six bronze tables.

Each function takes the bronze DataFrame as loaded and returns the silver
DataFrame; nothing is written here. Selecting one row per key uses
:func:`~lakehold.operators.ranking.pick_first`, an aggregate with a map-side
step, so a heavily repeated key does not land in one sorting task.

The steps that choose among rows take ``carry``, columns to keep beside the
silver ones, such as the line that a row came from. Among rows that are equal
otherwise, the smallest carried values stay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehold.functions.dates import AS_OF, decode_int_date
from lakehold.functions.text import (
    GENDER_LABELS,
    MAINTENANCE_LABELS,
    MARITAL_LABELS,
    PRODUCT_LINE_LABELS,
    clean,
    code,
    country_label,
    label,
)
from lakehold.operators.ranking import Order, pick_first, sortable


def clean_text(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Strip surrounding white space from text columns (all of them by default); blank is NULL."""
    cols = set(cols if cols is not None else
               [f.name for f in df.schema if f.dataType.simpleString() == "string"])
    return df.select(*[clean(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def standardize_codes(df: DataFrame, col: str, mapping: dict[str, str],
                      default: str | None = "Unknown") -> DataFrame:
    """Replace a code column by its label: cleaned, upper-cased code looked up in ``mapping``."""
    return df.withColumn(col, label(col, mapping, default))


def latest_per_key(df: DataFrame, keys: list[str], order_by: str, kind: str = "date") -> DataFrame:
    """One row per key: the greatest ``order_by`` (NULL oldest), ties broken by every column.

    Rows with a NULL key are dropped. ``kind`` is the type of ``order_by``:
    ``date``, ``timestamp_ntz`` or a number (any other value).
    """
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return pick_first(present, keys, [Order(sortable(order_by, kind), descending=True)])


def decode_int_dates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Turn ``yyyymmdd`` integer columns into dates; invalid values become NULL."""
    return df.select(*[decode_int_date(c).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def normalize_key(df: DataFrame, col: str, pattern: str, replacement: str = "") -> DataFrame:
    """Rewrite a key: cleaned, upper-cased, then ``pattern`` replaced (a Java regex)."""
    return df.withColumn(col, F.regexp_replace(code(col), pattern, replacement))


def _lower_cols(df: DataFrame) -> DataFrame:
    """Bronze ERP columns are upper-case in the source layout; silver uses lower case."""
    return df.toDF(*[c.lower() for c in df.columns])


def silver_customers(cust: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One current row per customer id, text cleaned and codes labelled.

    The newest create date wins (a missing date counts oldest); ties go to
    the smallest cleaned key, last name, first name, marital and gender
    labels, by code point with NULLs last. Exact repeats collapse.
    """
    rows = cust.where(F.col("cst_id").isNotNull()).select(
        F.col("cst_id").cast("long").alias("cst_id"),
        clean("cst_key").alias("cst_key"),
        clean("cst_firstname").alias("cst_firstname"),
        clean("cst_lastname").alias("cst_lastname"),
        label("cst_marital_status", MARITAL_LABELS).alias("cst_marital_status"),
        label("cst_gndr", GENDER_LABELS).alias("cst_gndr"),
        F.col("cst_create_date").cast("date").alias("cst_create_date"),
        *carry,
    )
    return pick_first(rows, ["cst_id"], [
        Order(sortable("cst_create_date", "date"), descending=True),
        Order("cst_key"), Order("cst_lastname"), Order("cst_firstname"),
        Order("cst_marital_status"), Order("cst_gndr"),
    ])


def silver_products(prd: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every distinct product version with its key split and end date repaired.

    The cleaned, upper-cased key gives the category id (first five
    characters, ``-`` read as ``_``) and the product number (from the
    seventh character). An end before its start becomes the day before the
    next later start of the same product, or NULL when there is none.
    """
    key = F.upper(clean("prd_key"))
    own = [c for c in prd.columns if c not in carry]
    distinct = prd.groupBy(*own).agg(*(F.min(c).alias(c) for c in carry)) if carry else prd.distinct()
    versions = distinct.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        F.regexp_replace(F.substring(key, 1, 5), "-", "_").alias("cat_id"),
        F.substring(key, 7, 1 << 30).alias("prd_key"),
        clean("prd_nm").alias("prd_nm"),
        F.col("prd_cost").cast("int").alias("prd_cost"),
        label("prd_line", PRODUCT_LINE_LABELS).alias("prd_line"),
        F.col("prd_start_dt").cast("timestamp_ntz").alias("prd_start_dt"),
        F.col("prd_end_dt").cast("timestamp_ntz").alias("prd_end_dt"),
        *carry,
    )
    # Next strictly later start of the same product: the distinct starts,
    # each paired with the one after it. A product has few versions, so the
    # window sorts small groups.
    starts = (versions.where(F.col("prd_start_dt").isNotNull())
              .select("prd_key", "prd_start_dt").distinct()
              .withColumn("next_start", F.lead("prd_start_dt").over(
                  Window.partitionBy("prd_key").orderBy("prd_start_dt"))))
    repaired = versions.join(starts, ["prd_key", "prd_start_dt"], "left")
    end = F.when(F.col("prd_end_dt") < F.col("prd_start_dt"),
                 F.col("next_start") - F.expr("INTERVAL 1 DAY")).otherwise(F.col("prd_end_dt"))
    return repaired.select(
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt",
        end.cast("timestamp_ntz").alias("prd_end_dt"), *carry)


def reconcile_measures(sales: DataFrame) -> DataFrame:
    """Repair sales, quantity and price so that sales = quantity x price where possible.

    A value that is NULL or not positive is missing. With exactly one
    missing it is derived (divisions only when exact); values not derived
    are NULL. ``measure_status`` is ``ok``, ``derived``, ``mismatch`` (all
    present, unequal, left unchanged) or ``incomplete``.
    """
    s = F.col("sls_sales").cast("long")
    q = F.col("sls_quantity").cast("long")
    p = F.col("sls_price").cast("long")
    s_ok, q_ok, p_ok = s > 0, q > 0, p > 0
    # NULL-safe presence flags (a NULL comparison counts as missing).
    has_s, has_q, has_p = [F.coalesce(x, F.lit(False)) for x in (s_ok, q_ok, p_ok)]
    missing = (F.when(~has_s, 1).otherwise(0) + F.when(~has_q, 1).otherwise(0)
               + F.when(~has_p, 1).otherwise(0))
    derive_s = (missing == 1) & ~has_s
    derive_q = (missing == 1) & ~has_q & (F.try_mod(s, p) == 0)
    derive_p = (missing == 1) & ~has_p & (F.try_mod(s, q) == 0)
    sales_v = F.when(has_s, s).when(derive_s, q * p)
    qty_v = F.when(has_q, q).when(derive_q, F.expr("sls_sales div sls_price"))
    price_v = F.when(has_p, p).when(derive_p, F.expr("sls_sales div sls_quantity"))
    status = (F.when((missing == 0) & (s == q * p), "ok")
              .when(missing == 0, "mismatch")
              .when(derive_s | derive_q | derive_p, "derived")
              .otherwise("incomplete"))
    return sales.select(
        *[c for c in sales.columns if c not in ("sls_sales", "sls_quantity", "sls_price")],
        sales_v.cast("long").alias("sls_sales"),
        qty_v.cast("int").alias("sls_quantity"),
        price_v.cast("int").alias("sls_price"),
        status.alias("measure_status"),
    )


def silver_sales(sales: DataFrame) -> DataFrame:
    """Every order line kept: keys trimmed, dates decoded, measures reconciled."""
    decoded = sales.select(
        clean("sls_ord_num").alias("sls_ord_num"),
        F.upper(clean("sls_prd_key")).alias("sls_prd_key"),
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        decode_int_date("sls_order_dt").alias("sls_order_dt"),
        decode_int_date("sls_ship_dt").alias("sls_ship_dt"),
        decode_int_date("sls_due_dt").alias("sls_due_dt"),
        "sls_sales", "sls_quantity", "sls_price",
    )
    return reconcile_measures(decoded)


def silver_demographics(demo: DataFrame, as_of: dt.date = AS_OF, carry: Sequence[str] = ()) -> DataFrame:
    """ERP demographics keyed like CRM customers, one row per key.

    The key loses one leading ``X``; birth dates after ``as_of`` are
    removed; the newest birth date wins, ties to the smallest gender label.
    """
    d = _lower_cols(demo)
    rows = d.select(
        F.regexp_replace(code("cid"), "^X", "").alias("cid"),
        F.when(F.col("bdate") <= F.lit(as_of), F.col("bdate")).cast("date").alias("bdate"),
        label("gen", GENDER_LABELS).alias("gen"),
        *carry,
    ).where(F.col("cid").isNotNull())
    return pick_first(rows, ["cid"], [
        Order(sortable("bdate", "date"), descending=True), Order("gen")])


def silver_locations(loc: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """ERP locations keyed like CRM customers with a standard country, one row per key.

    A known country is preferred over ``Unknown``; then the smallest label.
    """
    d = _lower_cols(loc)
    rows = d.select(
        F.regexp_replace(code("cid"), "-", "").alias("cid"),
        country_label("cntry").alias("cntry"),
        *carry,
    ).where(F.col("cid").isNotNull())
    return pick_first(rows, ["cid"], [
        Order(F.col("cntry") == "Unknown"), Order("cntry")])


def silver_categories(cat: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per category id: text cleaned, maintenance as Yes/No."""
    d = _lower_cols(cat)
    rows = d.select(
        clean("id").alias("id"),
        clean("cat").alias("cat"),
        clean("subcat").alias("subcat"),
        label("maintenance", MAINTENANCE_LABELS, default=None).alias("maintenance"),
        *carry,
    ).where(F.col("id").isNotNull())
    return pick_first(rows, ["id"], [Order("cat"), Order("subcat"), Order("maintenance")])
