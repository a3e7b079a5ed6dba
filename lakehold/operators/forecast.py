"""Forecasts from the sales fact, each with a past period on which it can be judged.

Both learn from lines dated before the day of the forecast only. Lines are
reduced to one row per product or customer in the first shuffle, after a
partial step in every task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakehold.functions.dates import AS_OF
from lakehold.operators.star import UNKNOWN_KEY

#: Months of sales that a demand forecast averages; products on sale for less count from their first sale.
MOST_MONTHS, FEWEST_MONTHS = 36, 12
#: Days ahead for which a repurchase is forecast, and how many such periods it learns from.
REPURCHASE_DAYS, LEARNED_PERIODS = 90, 4
#: Customers' worth of the overall share that each class of customers is mixed with.
PRIOR_CUSTOMERS = 4


def _months_later(day: dt.date, months: int) -> dt.date:
    """The first day of the month ``months`` after that of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, 1)


def demand_forecast(fact: DataFrame, products: DataFrame, as_of: dt.date = AS_OF, months: int = 3) -> DataFrame:
    """Units expected per product in the ``months`` before and after ``as_of``, and what was sold before it.

    The forecast is the product's average month over up to three years before
    the forecast was due. Monthly sales of one product vary a lot, so a long
    average errs less than last year's same month. Products without sales get 0.
    """
    order_date, sums, forecasts = F.col("order_date"), [], []
    for start in (_months_later(as_of, -months), _months_later(as_of, 0)):
        name = f"{start:%Y%m}"
        earlier = order_date < F.lit(start)
        sums += [F.sum(F.when(earlier & (order_date >= F.lit(_months_later(start, -MOST_MONTHS))), F.col("quantity"))).alias(f"sold_{name}"),
                 F.min(F.when(earlier, order_date)).alias(f"since_{name}")]
        on_sale = F.greatest(F.lit(FEWEST_MONTHS), F.least(F.lit(MOST_MONTHS), F.months_between(F.lit(start), f"since_{name}")))
        expected = F.coalesce(F.col(f"sold_{name}") / on_sale, F.lit(0.0))
        for month in (_months_later(start, i) for i in range(months)):
            sold = F.lit(None).cast("long")
            if month < as_of:
                within = (order_date >= F.lit(month)) & (order_date < F.lit(_months_later(month, 1)))
                sums.append(F.sum(F.when(within, F.col("quantity"))).alias(f"in_{month:%Y%m}"))
                sold = F.coalesce(F.col(f"in_{month:%Y%m}"), F.lit(0))
            forecasts.append(F.struct(F.lit(month).alias("month"), sold.alias("quantity"), expected.alias("forecast")))
    sales = fact.where(order_date.isNotNull()).groupBy("product_key").agg(*sums)
    return (products.where(F.col("product_key") != UNKNOWN_KEY).select("product_key").join(sales, "product_key", "left")
            .select("product_key", F.inline(F.array(*forecasts))))


def repurchase_forecast(fact: DataFrame, dates: Sequence[dt.date] = (_months_later(AS_OF, -3), AS_OF), as_of: dt.date = AS_OF,
                        days: int = REPURCHASE_DAYS) -> DataFrame:
    """The chance that each customer orders within ``days`` of each forecast date, and whether they did.

    Customers are classed by how many days they ordered on in the last three
    years, and whether one was in the last year. A class gets the share of its
    customers who ordered in past periods of the same length, all before the
    forecast date. ``ordered`` is NULL for periods not over by ``as_of``.
    """
    def bought(start: Column, end: Column) -> Column:
        return F.size(F.filter("days", lambda day: (day >= start) & (day < end)))

    # A customer has at most one entry per calendar day, however many lines they have.
    customers = fact.where((F.col("customer_key") != UNKNOWN_KEY) & F.col("order_date").isNotNull()).groupBy(
        "customer_key").agg(F.collect_set("order_date").alias("days"))
    periods = F.array(*(F.struct(F.lit(date).alias("forecast_date"), F.lit(date - dt.timedelta(days * back)).alias("start"))
                        for date in dates for back in range(LEARNED_PERIODS + 1)))
    start = F.col("start")
    seen = (customers.select("customer_key", "days", F.inline(periods)).where(F.array_min("days") < start).select(
        "customer_key", "forecast_date", "start",
        F.struct(F.round(2 * F.log2(1 + bought(F.add_months(start, -36), start))).cast("int").alias("often"),
                 (bought(F.add_months(start, -12), start) > 0).alias("lately")).alias("class"),
        (bought(start, F.date_add(start, days)) > 0).alias("ordered")))
    past = start < F.col("forecast_date")
    # Customers to be forecast add classes to this table, but nothing to its counts.
    shares = seen.groupBy("forecast_date", "class").agg(
        F.count_if(past).alias("n"), F.count_if(past & F.col("ordered")).alias("n_ordered"))
    everyone = Window.partitionBy("forecast_date")
    overall = F.coalesce(F.try_divide(F.sum("n_ordered").over(everyone), F.sum("n").over(everyone)), F.lit(0.5))
    shares = shares.select("forecast_date", "class", (
        (F.col("n_ordered") + PRIOR_CUSTOMERS * overall) / (F.col("n") + PRIOR_CUSTOMERS)).alias("probability"))
    over = F.date_add("forecast_date", days) <= F.lit(as_of)
    return seen.where(~past).join(shares, ["forecast_date", "class"]).select(
        "forecast_date", "customer_key", "probability", F.when(over, F.col("ordered")).alias("ordered"))
