"""The warehouse's layers as lazy DataFrames: bronze as given, silver, gold.

``Layers`` starts from whichever layer is at hand (bronze tables in a
folder, or silver and gold tables already written) and derives the rest on
demand. Nothing is computed until a report or a build asks for it, so
Catalyst plans bronze-to-report as one query: only the columns a report
uses are read, and filters reach the scans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakehold.operators import cleanse, star
from lakehold.sources.feeds import BRONZE_TABLES

SILVER_TABLES = BRONZE_TABLES
GOLD_TABLES = ("dim_customer", "dim_product", "fact_sales")

_SILVER_STEPS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "crm_cust_info": cleanse.silver_customers,
    "crm_prd_info": cleanse.silver_products,
    "crm_sales_details": cleanse.silver_sales,
    "erp_cust_az12": cleanse.silver_demographics,
    "erp_loc_a101": cleanse.silver_locations,
    "erp_px_cat_g1v2": cleanse.silver_categories,
}


# The bronze tables' stored layout: ids as 64-bit integers, other integers
# 32-bit, dates, zoneless timestamps and text. Reading with a declared
# schema skips inferring it from file footers on every job; 32-bit id
# columns written by the loader widen to 64-bit on read.
BRONZE_SCHEMAS = {
    "crm_cust_info": "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                     "cst_marital_status string, cst_gndr string, cst_create_date date",
    "crm_prd_info": "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                    "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, "
                         "sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, "
                         "sls_quantity int, sls_price int",
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}


def bronze_schema(table: str) -> T.StructType:
    """The declared layout of one bronze table."""
    return T.StructType.fromDDL(BRONZE_SCHEMAS[table])


def read_bronze(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One bronze table stored as ``<folder>/<table>.parquet``, read with its declared layout."""
    return spark.read.schema(BRONZE_SCHEMAS[table]).parquet(f"{folder.rstrip('/')}/{table}.parquet")


class _LazySilver(dict):
    """Silver DataFrames built from bronze only when a job asks for them."""

    def __init__(self, bronze: dict[str, DataFrame]):
        super().__init__()
        self._bronze = bronze

    def __missing__(self, name: str) -> DataFrame:
        df = _SILVER_STEPS[name](self._bronze[name])
        self[name] = df
        return df

    def __iter__(self):
        return iter(_SILVER_STEPS)

    def keys(self):
        return _SILVER_STEPS.keys()

    def items(self):
        return [(name, self[name]) for name in _SILVER_STEPS]


class Layers:
    """Bronze, silver and gold DataFrames of one warehouse."""

    def __init__(self, bronze: dict[str, DataFrame] | None = None,
                 silver: dict[str, DataFrame] | None = None,
                 gold: dict[str, DataFrame] | None = None):
        self.bronze = dict(bronze or {})
        self._silver = dict(silver) if silver is not None else None
        self._gold = dict(gold or {})
        if self._silver is None:
            missing = set(BRONZE_TABLES) - set(self.bronze)
            if missing:
                raise KeyError(f"bronze tables missing: {sorted(missing)}")

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Layers:
        return cls(bronze={t: read_bronze(spark, folder, t) for t in BRONZE_TABLES})

    @property
    def silver(self) -> dict[str, DataFrame]:
        """Silver tables by name, each derived from its bronze table on first use."""
        if self._silver is None:
            self._silver = _LazySilver(self.bronze)
        return self._silver

    def _gold_table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._gold:
            self._gold[name] = build()
        return self._gold[name]

    @property
    def dim_customer(self) -> DataFrame:
        s = self.silver
        return self._gold_table("dim_customer", lambda: star.dim_customer(
            s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]))

    @property
    def dim_product(self) -> DataFrame:
        s = self.silver
        return self._gold_table("dim_product", lambda: star.dim_product(
            s["crm_prd_info"], s["erp_px_cat_g1v2"]))

    @property
    def fact_sales(self) -> DataFrame:
        return self._gold_table("fact_sales", lambda: star.fact_sales(
            self.silver["crm_sales_details"], self.dim_customer, self.dim_product))

    def fact_with_source_keys(self) -> DataFrame:
        """The fact built with the silver source keys kept beside the dimension keys."""
        return star.fact_sales(self.silver["crm_sales_details"], self.dim_customer,
                               self.dim_product, with_source_keys=True)

    @property
    def gold(self) -> dict[str, DataFrame]:
        return {"dim_customer": self.dim_customer, "dim_product": self.dim_product,
                "fact_sales": self.fact_sales}
