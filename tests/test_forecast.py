"""Forecasts: hand-made cases, accuracy on a past period, and no use of later lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakehold.operators.forecast import demand_forecast, repurchase_forecast
from lakehold.operators.history import load_anomalies
from lakehold.operators.reports import sales_change_drivers
from lakehold.plans.layers import Layers

FACT = "product_key bigint, customer_key bigint, order_date date, sales_amount bigint, quantity int"
LAST_CHECKED, AS_OF = dt.date(2025, 10, 1), dt.date(2026, 1, 1)


def _products(spark, *rows):
    return spark.createDataFrame([(-1, "Unknown"), *rows], "product_key bigint, category string")


def test_demand_of_old_new_and_unsold_products(spark):
    fact = spark.createDataFrame([
        (1, 7, dt.date(2020, 5, 5), 10, 3), (1, 7, dt.date(2023, 1, 1), 10, 72), (1, -1, dt.date(2025, 10, 3), 10, 36),
        (2, 7, dt.date(2025, 8, 1), None, 24), (2, 7, None, 5, 99), (-1, 7, dt.date(2025, 8, 1), 5, 99)], FACT)
    rows = {(r.product_key, r.month): (r.quantity, r.forecast)
            for r in demand_forecast(fact, _products(spark, (1, "A"), (2, "A"), (3, None))).collect()}
    assert len(rows) == 18
    assert rows[1, dt.date(2025, 10, 1)] == (36, 2.0) and rows[1, dt.date(2025, 12, 1)] == (0, 2.0)
    assert rows[1, dt.date(2026, 3, 1)] == (None, 3.0)  # 72 + 36 units in 36 months
    assert rows[2, dt.date(2025, 10, 1)] == (0, 2.0)  # on sale for two months: counted as twelve
    assert rows[3, dt.date(2025, 11, 1)] == (0, 0.0) and rows[3, dt.date(2026, 1, 1)] == (None, 0.0)


def test_forecasts_beat_naive_ones_and_ignore_later_lines(spark, data_dir):
    layers = Layers.from_folder(spark, f"{data_dir}/sf0.01")
    fact, products = layers.fact_sales.cache(), layers.dim_product.cache()
    demand = demand_forecast(fact, products).cache()
    sold_a_year_ago = fact.groupBy("product_key", F.add_months(F.trunc("order_date", "month"), 12).alias("month")).agg(
        F.sum("quantity").alias("naive"))
    errors = demand.where("quantity IS NOT NULL").join(sold_a_year_ago, ["product_key", "month"], "left").select(
        F.sum((F.col("forecast") - F.col("quantity")) ** 2), F.sum((F.coalesce("naive", F.lit(0)) - F.col("quantity")) ** 2),
        F.sum(F.col("quantity") ** 2)).first()
    assert errors[0] < 0.9 * min(errors[1], errors[2])

    again = repurchase_forecast(fact).cache()
    known = again.where(F.col("forecast_date") == LAST_CHECKED)
    error, share = known.select(F.avg((F.col("probability") - F.col("ordered").cast("int")) ** 2),
                                F.avg(F.col("ordered").cast("int"))).first()
    assert error < 0.9 * share * (1 - share)
    assert again.where(F.col("forecast_date") == AS_OF).where("ordered IS NOT NULL").isEmpty()

    earlier = fact.where(F.col("order_date") < LAST_CHECKED)
    keep = ("forecast_date", "customer_key", "probability")
    assert known.select(*keep).exceptAll(repurchase_forecast(earlier).where(
        F.col("forecast_date") == LAST_CHECKED).select(*keep)).isEmpty()
    first = demand.where("month < DATE'2026-01-01'").select("product_key", "month", "forecast")
    assert first.exceptAll(demand_forecast(earlier, products).select("product_key", "month", "forecast")).isEmpty()
    for table in (fact, products, demand, again):
        table.unpersist()


def test_repurchase_without_a_past_and_without_rows(spark):
    fact = spark.createDataFrame([(1, 7, dt.date(2025, 9, 30), 1, 1), (1, 7, dt.date(2025, 12, 29), 1, 1),
                                  (1, 8, dt.date(2025, 12, 31), 1, 1), (1, -1, dt.date(2020, 1, 1), 1, 1)], FACT)
    rows = {(r.forecast_date, r.customer_key): (r.probability, r.ordered) for r in repurchase_forecast(fact).collect()}
    assert set(rows) == {(LAST_CHECKED, 7), (AS_OF, 7), (AS_OF, 8)}
    assert rows[LAST_CHECKED, 7] == (0.5, True)
    assert repurchase_forecast(fact.limit(0)).isEmpty()


def test_change_is_split_into_its_drivers(spark):
    def line(product, year, amount, quantity):
        return product, 7, dt.date(year, 6, 1), amount, quantity
    fact = spark.createDataFrame([
        line(1, 2020, 100, 3), line(1, 2021, 90, 2),  # (2 - 3) * 100 / 3 rounds down to -34
        line(2, 2020, 50, 1), line(3, 2021, 70, 1), line(3, 2021, 5, None), line(-1, 2021, 11, 1), line(4, 2022, None, 1)], FACT)
    rows = {(r[0], r[1]): tuple(r[2:]) for r in sales_change_drivers(
        fact, _products(spark, (1, "A"), (2, "A"), (3, "A"), (4, "B"))).collect()}
    assert rows == {("A", 2021): (165, 150, -34, 24, 70, -50, 5), ("Unknown", 2021): (11, 0, 0, 0, 0, 0, 11),
                    ("A", 2022): (0, 165, 0, 0, 0, -160, -5), ("Unknown", 2022): (0, 11, 0, 0, 0, 0, -11),
                    ("B", 2022): (0, 0, 0, 0, 0, 0, 0)}


def test_unusual_loads_are_the_same_in_any_blocks(spark, data_dir):
    start = dt.datetime(2025, 1, 1)
    log = spark.createDataFrame(
        [(run, 1, "crm", "Orders", "failed" if run % 7 == 3 else "loaded", {40: 49, 50: 201, 5: 1}.get(run, 100),
          start, start + dt.timedelta(seconds=51 if run == 60 else 10 if run != 62 else 50)) for run in range(80)],
        "run_id long, seq int, system string, table_name string, status string, rows_loaded long, "
        "started_at timestamp_ntz, ended_at timestamp_ntz")
    expected = {(40, "few_rows", 49.0, 100.0), (50, "many_rows", 201.0, 100.0), (60, "slow", 51.0, 10.0)}
    for size in (10_000, 7):
        found = load_anomalies(log.unionByName(log), loads_per_block=size)
        assert sorted((r.run_id, r.finding, r.value, r.typical) for r in found.collect()) == sorted(expected)
