"""What became of each landed line on its way to the gold star."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.operators import cleanse
from lakehold.operators.ingest import classify_lines, validate_lines
from lakehold.operators.star import current_products
from lakehold.sources.feeds import FEEDS, Feed

LINE = ("line_no",)


def _used(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``line_no`` of each silver row, and whether its key is among ``keys``."""
    known = keys.toDF(key).dropna().distinct().withColumn("in_gold", F.lit(True))
    return rows.join(known, key, "left").select("line_no", F.coalesce("in_gold", F.lit(False)).alias("in_gold"))


def line_fates(lines: DataFrame, statuses: Mapping[str, str], customers: DataFrame, products: DataFrame,
               feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """``file_name``, ``line_no`` and ``fate`` of every data line of a delivery.

    ``statuses`` says how the load of each bronze table ended; ``customers`` and
    ``products`` are the dimensions built afterwards. The fate is the first that
    applies: ``skipped`` (feed not attempted), ``rejected`` (line can't be loaded),
    ``failed`` (its feed failed), ``dropped`` (no silver row comes from it),
    ``unused`` (no gold row does) or ``gold``. The silver steps run once more with
    line numbers carried along; of equal lines, the first one counts as the source.
    """
    def silver(table: str, step) -> DataFrame | None:
        feed = next((f for f in feeds if f.table == table), None)
        if feed is None or statuses.get(table) != "loaded":
            return None
        loadable = classify_lines(lines, feed).where(F.col("reason").isNull())
        return step(loadable.select(*feed.column_names, "line_no"), carry=LINE)

    def versions(silver_products: DataFrame) -> DataFrame:
        # End dates don't reach the dimension, so they don't tell sources apart.
        chosen = current_products(silver_products.drop("prd_end_dt")).select("line_no")
        return _used(silver_products, "line_no", chosen)

    numbers = F.upper("customer_number")
    traced = {
        "crm_cust_info": (cleanse.silver_customers, lambda rows: rows.select("line_no", F.lit(True).alias("in_gold"))),
        "crm_prd_info": (cleanse.silver_products, versions),
        "erp_cust_az12": (cleanse.silver_demographics, lambda rows: _used(rows, "cid", customers.select(numbers))),
        "erp_loc_a101": (cleanse.silver_locations, lambda rows: _used(rows, "cid", customers.select(numbers))),
        "erp_px_cat_g1v2": (cleanse.silver_categories, lambda rows: _used(rows, "id", products.select("category_id"))),
    }
    files = {feed.table: feed.file_name for feed in feeds}
    found = [gold(rows).select(F.lit(files[table]).alias("file_name"), "line_no", "in_gold")
             for table, (step, gold) in traced.items() if (rows := silver(table, step)) is not None]
    outcomes = validate_lines(lines, feeds).select("file_name", "line_no", "outcome")
    if found:
        outcomes = outcomes.join(reduce(DataFrame.unionByName, found), ["file_name", "line_no"], "left")
    else:
        outcomes = outcomes.withColumn("in_gold", F.lit(None).cast("boolean"))

    def ended(status: str):
        return F.col("file_name").isin([files[t] for t, s in statuses.items() if s == status and t in files])

    # Every loaded sales line is a line of the fact.
    fate = (F.when(ended("skipped"), "skipped").when(F.col("outcome") != "loaded", "rejected").when(ended("failed"), "failed")
            .when(F.col("in_gold") | (F.col("file_name") == files.get("crm_sales_details")), "gold")
            .when(F.col("in_gold").isNull(), "dropped").otherwise("unused"))
    return outcomes.select("file_name", F.col("line_no").cast("long").alias("line_no"), fate.alias("fate"))
