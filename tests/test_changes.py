"""Versions of sales and months as reported, against plain Python over the same rows."""

import collections
import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from saleslake import jobs, storage
from saleslake.plans.changes import DETAILS, sale_change_history
from saleslake.plans.silver import upsert_silver_by_day
from saleslake.schema import SALE_KEY
from tests import brute


def sales_of(bronze):
    return [brute.sale(r.asDict()) for r in bronze.collect()]


def expected_versions(sales):
    by_day = {}
    for s in sorted((s for s in sales if s["date_ok"]), key=lambda s: (s["partition_date"], s["bronze_id"])):
        by_day.setdefault((*(s[k] for k in SALE_KEY), s["partition_date"]), s)
    versions = collections.defaultdict(list)
    for (*key, day), s in by_day.items():
        known = versions[tuple(key)]
        if not known or any(known[-1][0][c] != s[c] for c in DETAILS):
            known.append((s, day))
    return {
        (s["bronze_id"], i + 1, day, known[i + 1][1] if i + 1 < len(known) else None) for known in versions.values() for i, (s, day) in enumerate(known)
    }


def seen(versions):
    rows = versions.select("bronze_id", "version", "valid_from", "valid_to").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_equal_plain_python(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    versions = sale_change_history(spark, jobs.read_input(spark, tables, "bronze_sales"), storage.Lake.fresh(spark, "versions"))
    assert seen(versions) == expected_versions(sales_of(spark.read.parquet(f"{tables}/bronze_sales.parquet")))


def test_days_worked_in_one_after_another(spark, sf01, monkeypatch):
    bronze = jobs.read_input(spark, sf01, "bronze_sales").where("partition_date BETWEEN '2024-05-16' AND '2024-05-20'").persist()
    expected = expected_versions(sales_of(bronze))
    lake = storage.Lake.fresh(spark, "versions")
    late = F.col("partition_date") != "2024-05-18"  # lands after the two days that follow it
    sale_change_history(spark, bronze.where("partition_date < '2024-05-18'"), lake)
    sale_change_history(spark, bronze.where(late), lake)
    versions = sale_change_history(spark, bronze, lake)
    assert seen(versions) == expected
    assert storage.read_partitioned(spark, lake.quarantine("version_dates")).select("partition_date").distinct().collect() == [(dt.date(2024, 5, 17),)]

    # What was valid on a day is what silver held after that day's merge.
    then = versions.where("valid_from <= '2024-05-19' AND (valid_to IS NULL OR valid_to > '2024-05-19')")
    silver = upsert_silver_by_day(spark, bronze.where("partition_date <= '2024-05-19'"), storage.Lake.fresh(spark, "upsert"))
    values = [*SALE_KEY, *DETAILS]
    assert sorted(map(repr, then.select(values).collect())) == sorted(map(repr, silver.select(values).collect()))

    # Neither a day that was merged but not recorded nor a plain rerun changes anything.
    with monkeypatch.context() as m:
        recorded = "saleslake.plans.changes.recorded_loads"
        m.setattr(recorded, lambda *_: {})
        assert seen(sale_change_history(spark, bronze, lake)) == expected
    monkeypatch.setattr(storage, "replace_parts", lambda *_: pytest.fail("finished days are worked in again"))
    assert seen(sale_change_history(spark, bronze, lake)) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_months_as_reported(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    sales = sales_of(spark.read.parquet(f"{tables}/bronze_sales.parquet"))
    kept = brute.dedup_first([s for s in sales if s["date_ok"]], lambda s: (s["partition_date"], s["bronze_id"]))
    months = collections.defaultdict(list)
    for s in kept:
        months[s["purchase_date"].strftime("%Y-%m") if s["purchase_date"] else "NaT"].append(s)
    expected = {}
    for day in {s["partition_date"] for s in sales}:
        for month, rows in months.items():
            so_far = [s for s in rows if s["partition_date"] <= day]
            if so_far:
                today = [s for s in rows if s["partition_date"] == day]
                expected[day, month] = [f(part) for part in (so_far, today) for f in (lambda p: sum(s["price"] or 0 for s in p), len)]
    rows = jobs.monthly_sales_as_reported(spark, tables).collect()
    assert len(rows) == len(expected)
    for day, month, *figures in rows:
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) for a, b in zip(figures, expected[day, month], strict=True)), (day, month)
