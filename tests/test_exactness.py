"""Small hand-worked cases: unique product keys, whole numbers, line ends, read errors."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from lakehold.functions.fields import typed_value
from lakehold.operators.ingest import data_text
from lakehold.operators.quality import profile_table
from lakehold.operators.star import dim_product
from lakehold.operators.store import TableStore


def test_products_that_share_an_id_get_keys_of_their_own(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [(7, "P1"), (7, "P2"), (None, "P3"), (-4, "P0"), (8, "P4")]
    products = spark.createDataFrame(
        [(i, key, "name", "AA_BB", "Road", 5, start, None) for i, key in rows],
        "prd_id long, prd_key string, prd_nm string, cat_id string, prd_line string, prd_cost int, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    categories = spark.createDataFrame([], "id string, cat string, subcat string, maintenance string")
    keys = {r.product_number: r.product_key for r in dim_product(products, categories).collect()}
    assert keys == {"P0": -2, "P1": -3, "P2": -4, "P3": -5, "P4": 8, "Unknown": -1}


def test_profiles_keep_large_integers(spark):
    row = profile_table("t", spark.createDataFrame([(9007199254740993,), (5,)], "n long")).first()
    assert (row.min_value, row.max_value) == ("5", "9007199254740993")


def test_only_one_trailing_carriage_return_is_dropped(spark):
    df = spark.createDataFrame([("1\r\r",)], "line string")
    assert df.select(data_text(F.col("line"))).first()[0] == "1\r"
    assert spark.createDataFrame([("1\r",)], "v string").select(typed_value(F.col("v"), "int")).first()[0] is None


def test_a_read_error_is_not_an_empty_table(spark, tmp_path, monkeypatch):
    rows = spark.range(5)
    TableStore(spark, str(tmp_path)).write("bronze", "t", rows)

    def broken(self, *paths, **options):
        raise OSError("storage is away")

    store = TableStore(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", broken)
        with pytest.raises(OSError):
            store.append_rows("bronze", "t", rows)
    assert TableStore(spark, str(tmp_path)).read("bronze", "t").count() == 5
