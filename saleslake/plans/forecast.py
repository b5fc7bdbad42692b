"""Expected orders per category and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from saleslake import storage

#: Days of history that a forecast rests on (whole weeks), and those that show the present trend.
HISTORY_DAYS, TREND_DAYS = 364, 91
#: Orders that count as evidence for no trend and no weekly pattern, so that few sales don't suggest either.
STEADY_ORDERS = 200


def weekday_factors(daily: DataFrame, until: dt.date) -> dict[int, float]:
    """For each day of the week (1 is Sunday), orders expected after ``until`` relative to the year's mean.

    One trend and one weekly pattern serve all categories, as single ones have
    too few sales to show theirs.
    """
    is_recent = F.col("purchase_date") > F.lit(until - dt.timedelta(TREND_DAYS))
    counts = daily.groupBy(F.dayofweek("purchase_date")).agg(F.sum("orders"), F.sum(F.when(is_recent, F.col("orders")).otherwise(0))).collect()
    orders, recent = sum(r[1] for r in counts), sum(r[2] for r in counts)
    trend = (recent + STEADY_ORDERS) / (orders * TREND_DAYS / HISTORY_DAYS + STEADY_ORDERS)
    of_weekday = {r[0]: r[1] for r in counts}
    return {day: trend * (of_weekday.get(day, 0) + STEADY_ORDERS) / (orders / 7 + STEADY_ORDERS) for day in range(1, 8)}


def expected_orders(daily: DataFrame, categories: DataFrame, until: dt.date, days: int) -> DataFrame:
    """``category, sale_date, forecast`` for the ``days`` after ``until``, from the orders up to then.

    A category's mean orders per day over the past year, days without sales
    included, times the factor of the weekday.  Without sales in that year it is 0.
    """
    past = daily.where((F.col("purchase_date") > F.lit(until - dt.timedelta(HISTORY_DAYS))) & (F.col("purchase_date") <= F.lit(until)))
    factors = F.array(*(F.lit(f) for _, f in sorted(weekday_factors(past, until).items())))
    means = past.groupBy("category").agg((F.sum("orders") / HISTORY_DAYS).alias("mean"))
    dates = F.sequence(F.lit(until + dt.timedelta(1)), F.lit(until + dt.timedelta(days)))
    rows = categories.join(means, "category", "left").select("category", "mean", F.explode(dates).alias("sale_date"))
    forecast = F.coalesce("mean", F.lit(0.0)) * F.get(factors, F.dayofweek("sale_date") - 1)
    return rows.select("category", "sale_date", forecast.alias("forecast"))


def forecast_category_orders(silver: DataFrame, days: int = 28) -> DataFrame:
    """Expected orders of each category for the ``days`` after the latest sale, and for the ``days`` up to it.

    The latter rest only on earlier sales, so beside the actual ``orders``
    they show how good such a forecast is.  Silver is read once; all else works
    on its orders per category and day.
    """
    dated = silver.where("category IS NOT NULL AND purchase_date IS NOT NULL")
    daily = storage.materialize(dated.groupBy("category", "purchase_date").agg(F.count(F.lit(1)).alias("orders")))
    last = daily.agg(F.max("purchase_date")).first()[0]
    if last is None:
        return silver.sparkSession.createDataFrame([], "category string, sale_date date, orders bigint, forecast double")
    categories = daily.select("category").distinct()
    tested, ahead = (expected_orders(daily, categories, until, days) for until in (last - dt.timedelta(days), last))
    orders = F.when(F.col("sale_date") <= F.lit(last), F.coalesce("orders", F.lit(0)))
    found = tested.unionAll(ahead).join(daily.withColumnRenamed("purchase_date", "sale_date"), ["category", "sale_date"], "left")
    return found.select("category", "sale_date", orders.alias("orders"), "forecast")
