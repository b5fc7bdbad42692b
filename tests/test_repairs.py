"""Recovered values, price outliers, forecasts and the import of old bronze rows."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from saleslake import jobs
from saleslake.plans.forecast import forecast_category_orders
from saleslake.plans.repairs import flag_price_outliers, recover_unread_values
from saleslake.schema import NUMERIC_FIELDS
from tests import brute

NUMBERS = {  # made-up texts and their values; None where the meaning isn't plain
    "1.299,90": 1299.9, "1,5": 1.5, " -12.345.678,5 ": -12345678.5, "1299,90": 1299.9, "R$ 10.00": 10.0, "R$1.299,90": 1299.9, "R$\t5": 5.0,
    "R$ 1.299": None, "R$ 1299": 1299.0, "R$ 1.2999": 1.2999, "R$ 1e3": 1000.0, "1.29,90": None, "12.99.90": None, "1,299.90": None, "1,": None, ",5": None,
    "n/d": None, "": None, "NaN": None, "R$": None, "US$ 5": None, "9" * 400 + ",0": None, "1e999": None, "12.50": None,
}
DATES = {
    "2024-03-05": dt.date(2024, 3, 5), "05-03-2024": dt.date(2024, 3, 5), " 5/3/2024\n": dt.date(2024, 3, 5), "2024-3-5": dt.date(2024, 3, 5),
    "31/02/2024": None, "2024-02-30": None, "2024/03/05": None, "5-3-24": None, "5/3/2024": None, "": None, " ": None,
}


def test_plain_values_are_recovered(spark):
    texts = [(i, t, None) for i, t in enumerate(NUMBERS)] + [(100 + i, None, t) for i, t in enumerate(DATES)]
    flat = spark.createDataFrame(texts, "id long, price string, purchase_date string")
    flat = flat.withColumns({c: F.lit(None).cast("string") for c in NUMERIC_FIELDS if c != "price"})
    found = {r["raw_text"]: (r["field"], r["number_value"] if r["date_value"] is None else r["date_value"]) for r in recover_unread_values(flat).collect()}
    expected = {t: ("price", v) for t, v in NUMBERS.items() if v is not None} | {t: ("purchase_date", v) for t, v in DATES.items() if v is not None}
    assert found == expected


def test_only_unread_values_of_bronze_are_recovered(spark, sf01):
    rows = jobs.recover_unread_values(spark, sf01).collect()
    docs = {r["id"]: brute.doc_of(r["data"]) for r in spark.read.parquet(f"{sf01}/bronze_sales.parquet").collect()}
    assert {r["field"] for r in rows} >= {"price", "purchase_date"} and len(rows) == len({(r["bronze_id"], r["field"]) for r in rows})
    for r in rows:
        assert brute.field_text(docs[r["bronze_id"]], brute.KEYS[r["field"]]) == r["raw_text"]
        assert not brute.parse_date(r["raw_text"])[1] if r["field"] == "purchase_date" else brute.number(r["raw_text"]) is None


def test_price_outliers(spark):
    prices = {"a": [10, 10, 12, 100, 1], "one": [5], "even": [1, 3, 20, 0.2], "free": [0, 0, 9], None: [1, 1, 90]}
    rows = [(i, p, float(v)) for i, (p, v) in enumerate((p, v) for p, values in prices.items() for v in values)]
    silver = spark.createDataFrame([*rows, (99, "a", None)], "bronze_id long, product string, price double")
    found = {tuple(r) for r in flag_price_outliers(silver).collect()}
    assert found == {(3, "a", 100.0, 10.0, "high"), (4, "a", 1.0, 10.0, "low"), (8, "even", 20.0, 2.0, "high"), (9, "even", 0.2, 2.0, "low")}
    with pytest.raises(ValueError):
        flag_price_outliers(silver, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecasts_are_about_as_good_as_a_yearly_mean_or_better(spark, data_dir, folder):
    silver = spark.read.parquet(os.path.join(data_dir, folder, "silver_sales.parquet")).where("category IS NOT NULL AND purchase_date IS NOT NULL")
    rows = forecast_category_orders(silver).collect()
    last = silver.agg(F.max("purchase_date")).first()[0]
    categories = {r["category"] for r in rows}
    assert {(r["category"], r["sale_date"]) for r in rows} == {(c, last + dt.timedelta(d)) for c in categories for d in range(-27, 29)}
    assert len(rows) == 56 * silver.select("category").distinct().count() and all(0 <= r["forecast"] < 1e9 for r in rows)
    until = last - dt.timedelta(28)
    year = silver.where((F.col("purchase_date") <= until) & (F.col("purchase_date") > until - dt.timedelta(364)))
    mean = {r["category"]: r["count"] / 364 for r in year.groupBy("category").count().collect()}
    tested = [r for r in rows if r["sale_date"] <= last]
    assert sum(r["orders"] for r in tested) == silver.where(F.col("purchase_date") > until).count()
    assert all(r["orders"] is None for r in rows if r["sale_date"] > last)
    error = sum(abs(r["forecast"] - r["orders"]) for r in tested)
    flat = sum(abs(mean.get(r["category"], 0) - r["orders"]) for r in tested)
    print(folder, error / flat)
    assert error <= 1.1 * flat

    more = silver.unionAll(silver.where(F.col("purchase_date") > until))
    again = {(r["category"], r["sale_date"]): r["forecast"] for r in forecast_category_orders(more).collect()}
    assert all(again[r["category"], r["sale_date"]] == r["forecast"] for r in tested)


def test_forecast_without_sales(spark, sf01):
    assert forecast_category_orders(spark.read.parquet(f"{sf01}/silver_sales.parquet").limit(0)).count() == 0
