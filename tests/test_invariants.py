"""Layer invariants: unique keys, preserved lines and totals, results independent of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakehold.plans.layers import BRONZE_TABLES, Layers, read_bronze
from tests.conftest import rows_of


def test_keys_unique_and_fact_preserves_silver(spark, data_dir):
    layers = Layers.from_folder(spark, f"{data_dir}/sf0.001")
    for dim, key in ((layers.dim_customer, "customer_key"), (layers.dim_product, "product_key")):
        assert dim.count() == dim.select(key).distinct().count()
    silver = layers.silver["crm_sales_details"].agg(F.count(F.lit(1)), F.sum("sls_sales")).first()
    fact = layers.fact_sales.agg(F.count(F.lit(1)), F.sum("sales_amount")).first()
    assert tuple(silver) == tuple(fact)
    bronze = layers.bronze["crm_sales_details"].count()
    assert bronze == silver[0]


def test_results_ignore_input_partitioning(spark, data_dir):
    folder = f"{data_dir}/odd"
    plain = Layers.from_folder(spark, folder)
    shuffled = Layers(bronze={t: read_bronze(spark, folder, t).repartition(7) for t in BRONZE_TABLES})
    assert rows_of(plain.fact_sales) == rows_of(shuffled.fact_sales)
    assert rows_of(plain.dim_customer) == rows_of(shuffled.dim_customer)
    assert rows_of(plain.dim_product) == rows_of(shuffled.dim_product)
