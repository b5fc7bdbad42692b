"""Days that are landed a second time, on a few sales made up for the test."""

import datetime as dt
import json

from saleslake import storage
from saleslake.plans.landing import land_bronze_partition
from saleslake.plans.silver import backfill_silver_by_day, upsert_silver_by_day
from saleslake.schema import BRONZE_SCHEMA

RUN_TS = "2024-07-01 06:00:00"


def load(spark, days):
    """Bronze rows of {day: (load hour, [(id, product, price, date)])}."""
    rows = [
        (i, json.dumps({"Produto": p, "Preço": price, "Data da Compra": date, "Vendedor": "v"}), dt.datetime(2024, 6, day, hour), dt.date(2024, 6, day))
        for day, (hour, sales) in days.items()
        for i, p, price, date in sales
    ]
    return spark.createDataFrame(rows, "id long, data string, ingestion_time timestamp_ntz, partition_date date")


FIRST = {1: (6, [(1, "A", 1, "1/5/2024"), (2, "B", 2, "1/5/2024")]), 2: (6, [(3, "A", 3, "1/5/2024"), (4, "C", 4, "1/5/2024")])}
AGAIN = FIRST | {2: (9, [(5, "C", 5, "1/5/2024"), (6, "D", 6, "1/5/2024")])}
BROKEN = FIRST | {2: (10, [(7, "C", 5, "31/2/2024")])}


def test_upsert_follows_a_day_landed_again(spark):
    lake = storage.Lake.fresh(spark, "again")
    merged = lambda days: {r["product"]: r["price"] for r in upsert_silver_by_day(spark, load(spark, days), lake, RUN_TS).collect()}
    assert merged(FIRST) == {"A": 3, "B": 2, "C": 4}
    assert merged(AGAIN) == {"A": 1, "B": 2, "C": 5, "D": 6}
    quarantined = lambda: storage.read_partitioned(spark, lake.quarantine("upsert_dates")).count()
    assert merged(BROKEN) == {"A": 1, "B": 2} and quarantined() == 1
    assert merged(AGAIN) == {"A": 1, "B": 2, "C": 5, "D": 6} and quarantined() == 0


def test_backfill_follows_a_day_landed_again(spark):
    lake = storage.Lake.fresh(spark, "again")

    def filled(days):
        rows, failed = backfill_silver_by_day(spark, load(spark, days), lake, RUN_TS)
        return sorted(r["bronze_id"] for r in rows.collect()), [r["run_date"].day for r in failed.collect()]

    assert filled({2: BROKEN[2]}) == ([], [2])
    assert filled(FIRST) == ([1, 2, 3, 4], [])
    assert filled(AGAIN) == ([1, 2, 5, 6], [])
    assert filled(BROKEN) == ([1, 2], [2])


def test_clean_rerun_empties_the_quarantine(spark):
    lake = storage.Lake.fresh(spark, "again")
    schema = "payload_id long, url string, fetched_at timestamp_ntz, status int, body string"
    good, bad = (1, "u", dt.datetime(2024, 7, 1), 200, '[{"a": 1}, 2]'), (2, "v", dt.datetime(2024, 7, 1), 500, None)
    quarantined = lambda: storage.read_partitioned(spark, lake.quarantine("payloads")).count()
    land_bronze_partition(spark, spark.createDataFrame([good, bad], schema), lake)
    assert quarantined() == 1
    land_bronze_partition(spark, spark.createDataFrame([good], schema), lake)
    assert quarantined() == 0
    assert [r["id"] for r in storage.read_partitioned(spark, lake.bronze, BRONZE_SCHEMA).orderBy("id").collect()] == [1, 2]
