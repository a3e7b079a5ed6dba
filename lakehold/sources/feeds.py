"""The six source feeds: which file fills which bronze table, with which columns.

Column names, order and types are the source system's declared layout. Types
are the four the sources use: ``int`` (32-bit integer), ``text`` (at most
``TEXT_LIMIT`` UTF-16 code units), ``date`` (``yyyy-MM-dd``) and ``datetime``
(``yyyy-MM-dd`` with an optional `` HH:mm:ss``, zoneless).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Longest text a bronze column accepts, in UTF-16 code units.
TEXT_LIMIT = 50

# A feed fails when more than this many of its lines cannot be loaded.
MAX_ERRORS = 10

SPARK_TYPES = {
    "int": T.IntegerType(),
    "text": T.StringType(),
    "date": T.DateType(),
    "datetime": T.TimestampNTZType(),
}


@dataclass(frozen=True)
class Feed:
    """One landed CSV file bound to one bronze table by position."""

    seq: int
    system: str
    table: str
    file_name: str
    columns: tuple[tuple[str, str], ...]

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(name, SPARK_TYPES[kind], True) for name, kind in self.columns]
        )


# The source layouts: table, landed file and columns in file order.
FEEDS: tuple[Feed, ...] = (
    Feed(1, "CRM", "crm_cust_info", "source_crm/cust_info.csv", (
        ("cst_id", "int"), ("cst_key", "text"), ("cst_firstname", "text"),
        ("cst_lastname", "text"), ("cst_marital_status", "text"), ("cst_gndr", "text"),
        ("cst_create_date", "date"),
    )),
    Feed(2, "CRM", "crm_prd_info", "source_crm/prd_info.csv", (
        ("prd_id", "int"), ("prd_key", "text"), ("prd_nm", "text"), ("prd_cost", "int"),
        ("prd_line", "text"), ("prd_start_dt", "datetime"), ("prd_end_dt", "datetime"),
    )),
    Feed(3, "CRM", "crm_sales_details", "source_crm/sales_details.csv", (
        ("sls_ord_num", "text"), ("sls_prd_key", "text"), ("sls_cust_id", "int"),
        ("sls_order_dt", "int"), ("sls_ship_dt", "int"), ("sls_due_dt", "int"),
        ("sls_sales", "int"), ("sls_quantity", "int"), ("sls_price", "int"),
    )),
    Feed(4, "ERP", "erp_cust_az12", "source_erp/CUST_AZ12.csv", (
        ("CID", "text"), ("BDATE", "date"), ("GEN", "text"),
    )),
    Feed(5, "ERP", "erp_loc_a101", "source_erp/LOC_A101.csv", (
        ("CID", "text"), ("CNTRY", "text"),
    )),
    Feed(6, "ERP", "erp_px_cat_g1v2", "source_erp/PX_CAT_G1V2.csv", (
        ("ID", "text"), ("CAT", "text"), ("SUBCAT", "text"), ("MAINTENANCE", "text"),
    )),
)

FEEDS_BY_TABLE = {feed.table: feed for feed in FEEDS}

BRONZE_TABLES = tuple(feed.table for feed in FEEDS)


def feed(table: str) -> Feed:
    """The feed that loads ``table``."""
    try:
        return FEEDS_BY_TABLE[table]
    except KeyError:
        raise KeyError(f"no feed loads table {table!r}") from None
