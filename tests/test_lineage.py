"""What became of each line of a delivery."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakehold.operators.lineage import line_fates
from lakehold.sources.feeds import FEEDS

FILES = {feed.table: feed.file_name for feed in FEEDS}

# Made-up lines: the number of each line is its place after the header.
DELIVERY = {
    "crm_cust_info": [("1,AW1,Ann,Lee,M,F,2025-01-01", "dropped"), ("1,aw1,Ann,Li,M,F,2025-01-02", "gold"),
                      (" ,AW2,No,Id,M,F,2025-01-01", "rejected"), ("1,aw1,Ann,Li,M,F,2025-01-02", "dropped")],
    "crm_prd_info": [("1,CO-RF-P1,Frame,5,R,2024-01-01,", "unused"), ("2,CO-RF-P1,Frame,6,R,2025-01-01,2025-02-01", "gold"),
                     ("2,CO-RF-P1,Frame,6,R,2025-01-01,", "unused"), ("1,CO-RF-P1,Frame,5,R,2024-01-01,", "dropped")],
    "crm_sales_details": [("SO1,P1,1,20250101,20250102,20250103,6,1,6", "gold"), ("SO1,P1,1,20250101,20250102,20250103,6,1,6", "gold")],
    "erp_cust_az12": [("XAW1,1980-01-01,F", "gold"), ("AW1,1980-01-01,Female", "dropped"), ("AW9,1980-01-01,F", "unused")],
    "erp_loc_a101": [("AW-1,DE", "failed"), ("AW-2", "rejected")],
    "erp_px_cat_g1v2": [("CO_RF,Parts,Frames,Yes", "skipped"), ("CO_RF", "skipped")],
}


def test_each_fate(spark):
    rows = [(FILES[table], i + 2, line) for table, lines in DELIVERY.items() for i, (line, _) in enumerate(lines)]
    lines = spark.createDataFrame([*rows, *((name, 1, "header") for name in FILES.values()), (FILES["crm_cust_info"], 99, "\r")],
                                  "file_name string, line_no int, line string")
    customers = spark.createDataFrame([("aw1",), ("Unknown",)], "customer_number string")
    products = spark.createDataFrame([("CO_RF",), (None,)], "category_id string")
    statuses = dict.fromkeys(FILES, "loaded") | {"erp_loc_a101": "failed", "erp_px_cat_g1v2": "skipped"}
    found = {(r.file_name, r.line_no): r.fate for r in line_fates(lines, statuses, customers, products).collect()}
    want = {(FILES[table], i + 2): fate for table, lines in DELIVERY.items() for i, (_, fate) in enumerate(lines)}
    # A blank id loads as NULL or is rejected, by the rules of the load; either way no customer comes from it.
    assert found.pop((FILES["crm_cust_info"], 4)) in ("rejected", "dropped")
    want.pop((FILES["crm_cust_info"], 4))
    assert found == want
