"""Landing, silver builds and their variants against plain-Python versions over whole tables."""

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from saleslake import jobs, storage
from saleslake.plans.landing import land_bronze_partition
from saleslake.plans.silver import backfill_silver_by_day, build_silver, rebuild_silver_history, upsert_silver_by_day
from saleslake.schema import BRONZE_SCHEMA, SILVER_GEO_COLUMNS
from saleslake.sources.payloads import explode_payloads, validate_payloads
from tests import brute

RUN_TS = "2024-07-01 06:00:00"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def payload_rows(tables):
    return pd.read_parquet(os.path.join(tables, "api_payloads.parquet")).to_dict("records")


@pytest.fixture(scope="module")
def bronze_rows(tables):
    return pd.read_parquet(os.path.join(tables, "bronze_sales.parquet")).to_dict("records")


def fresh_lake(spark, tables, seed=True):
    lake = storage.Lake.fresh(spark, "test")
    if seed:
        bronze = jobs.read_input(spark, tables, "bronze_sales")
        bronze.select([bronze[f.name].cast(f.dataType) for f in BRONZE_SCHEMA.fields]).write.partitionBy(
            "partition_date"
        ).parquet(lake.bronze)
    return lake


def brute_items(row):
    if row["status"] != 200 or row["body"] is None:
        return None
    try:
        v = brute.loads(row["body"])
    except ValueError:
        return None
    return v if isinstance(v, list) and v else None


def test_validate_and_explode(spark, tables, payload_rows):
    payloads = jobs.read_input(spark, tables, "api_payloads")
    valid = {r["payload_id"]: (r["valid"], r["elements"]) for r in validate_payloads(payloads).collect()}
    exploded = {}
    for r in explode_payloads(payloads).collect():
        exploded.setdefault(r["payload_id"], {})[r["position"]] = r["element"]
    for row in payload_rows:
        items = brute_items(row)
        assert valid[row["payload_id"]] == ((items is not None), len(items) if items else None), row["payload_id"]
        got = exploded.get(row["payload_id"], {})
        assert sorted(got) == list(range(1, len(items) + 1)) if items else not got
        for pos, element in got.items():
            assert brute.loads(element) == items[pos - 1]


def expected_landing(payload_rows):
    latest = {}
    for row in payload_rows:
        if brute_items(row) is None:
            continue
        k = (row["fetched_at"], row["payload_id"])
        if row["url"] not in latest or k > latest[row["url"]][0]:
            latest[row["url"]] = (k, row)
    docs = []
    for (fetched_at, pid), row in sorted(latest.values(), key=lambda x: x[0]):
        for pos, item in enumerate(brute_items(row), 1):
            docs.append(((fetched_at, pid, pos), item))
    return docs


def test_land_partition(spark, tables, payload_rows, bronze_rows):
    lake = fresh_lake(spark, tables)
    day = dt.date(2024, 7, 1)
    landed = land_bronze_partition(spark, jobs.read_input(spark, tables, "api_payloads"), lake, day, RUN_TS)
    rows = sorted(landed.collect(), key=lambda r: r["id"])
    want = expected_landing(payload_rows)
    assert len(rows) == len(want)
    assert [brute.loads(r["data"]) for r in rows] == [item for _, item in want]
    assert all(r["partition_date"] == day and r["ingestion_time"] == dt.datetime(2024, 7, 1, 6) for r in rows)
    assert len({r["id"] for r in rows}) == len(rows)
    assert min(r["id"] for r in rows) > max(r["id"] for r in bronze_rows)
    others = storage.read_partitioned(spark, lake.bronze, BRONZE_SCHEMA).where(F.col("partition_date") != day)
    assert sorted(tuple(r) for r in others.collect()) == sorted(
        (r["id"], r["data"], r["ingestion_time"], r["partition_date"]) for r in bronze_rows
    )
    rejected = spark.read.parquet(lake.quarantine("payloads")).select("payload_id").collect()
    assert {r[0] for r in rejected} == {r["payload_id"] for r in payload_rows if brute_items(r) is None}


def test_rerun_replaces_only_that_day(spark, tables, payload_rows, bronze_rows):
    lake = fresh_lake(spark, tables)
    day = dt.date(2024, 6, 30)
    payloads = jobs.read_input(spark, tables, "api_payloads")
    first = sorted((r["data"], r["id"]) for r in land_bronze_partition(spark, payloads, lake, day, RUN_TS).collect())
    second = sorted((r["data"], r["id"]) for r in land_bronze_partition(spark, payloads, lake, day, RUN_TS).collect())
    assert first == second
    table = storage.read_partitioned(spark, lake.bronze, BRONZE_SCHEMA).collect()
    kept = [r for r in table if r["partition_date"] != day]
    assert sorted(tuple(r) for r in kept) == sorted(
        (r["id"], r["data"], r["ingestion_time"], r["partition_date"]) for r in bronze_rows if r["partition_date"] != day
    )
    new = [r for r in table if r["partition_date"] == day]
    assert len(new) == len(expected_landing(payload_rows))
    assert len({r["id"] for r in table}) == len(table)


def test_landing_without_valid_payload_fails_and_keeps_bronze(spark, tables):
    lake = fresh_lake(spark, tables)
    bad = jobs.read_input(spark, tables, "api_payloads").where("status <> 200")
    before = storage.read_partitioned(spark, lake.bronze, BRONZE_SCHEMA).count()
    with pytest.raises(ValueError):
        land_bronze_partition(spark, bad, lake, "2024-06-30", RUN_TS)
    assert storage.read_partitioned(spark, lake.bronze, BRONZE_SCHEMA).count() == before


def _silver_expected(sales, run_ts=dt.datetime(2024, 7, 1, 6)):
    out = {}
    for s in sales:
        row = {c: s.get(c) for c in SILVER_GEO_COLUMNS}
        row["processed_at"] = run_ts
        out[s["bronze_id"]] = row
    return out


def _assert_rows(got_rows, want, skip=()):
    got = {r["bronze_id"]: r.asDict() for r in got_rows}
    assert set(got) == set(want)
    for k, w in want.items():
        for c, v in w.items():
            if c in skip:
                continue
            g = got[k][c]
            if isinstance(v, float) or isinstance(g, float):
                assert (g is None and v is None) or math.isclose(g, v, rel_tol=1e-12, abs_tol=1e-9), (k, c, g, v)
            else:
                assert g == v, (k, c, g, v)


def test_build_silver_geo_day(spark, tables, bronze_rows):
    lake = fresh_lake(spark, tables, seed=False)
    day = dt.date(2024, 6, 30)
    bronze = jobs.read_input(spark, tables, "bronze_sales")
    got = build_silver(spark, bronze, lake, day, RUN_TS, geo=True).collect()
    sales = [brute.sale(r) for r in bronze_rows if r["partition_date"] == day]
    _assert_rows(got, _silver_expected(brute.dedup_first(sales, lambda s: s["bronze_id"])))
    assert storage.read_snapshot(spark, lake.silver).count() == len(got)


def test_build_silver_basic_day(spark, tables, bronze_rows):
    day = dt.date(2024, 6, 30)
    lake = fresh_lake(spark, tables, seed=False)
    got = build_silver(spark, jobs.read_input(spark, tables, "bronze_sales"), lake, day, RUN_TS, geo=False)
    sales = brute.dedup_first([brute.sale(r) for r in bronze_rows if r["partition_date"] == day], lambda s: s["bronze_id"])
    geography = {"lat", "lon", "coords_approximate", "region", "distance_km"}
    assert geography & set(got.columns) == {"lat", "lon"}
    _assert_rows(got.collect(), _silver_expected(sales), skip=geography)


def test_build_silver_fails_on_bad_date_and_keeps_old(spark, tables):
    lake = fresh_lake(spark, tables, seed=False)
    bronze = jobs.read_input(spark, tables, "bronze_sales")
    good = build_silver(spark, bronze, lake, "2024-06-30", RUN_TS).count()
    with pytest.raises(ValueError):
        build_silver(spark, bronze, lake, "2024-05-17", RUN_TS)
    assert storage.read_snapshot(spark, lake.silver).count() == good
    empty = build_silver(spark, bronze, lake, "2024-06-15", RUN_TS)
    assert empty.count() == 0 and storage.read_snapshot(spark, lake.silver).count() == good


def test_rebuild_history(spark, tables, bronze_rows):
    lake = fresh_lake(spark, tables, seed=False)
    got = rebuild_silver_history(spark, jobs.read_input(spark, tables, "bronze_sales"), lake, RUN_TS).collect()
    sales = [s for s in map(brute.sale, bronze_rows) if s["date_ok"]]
    want = brute.dedup_first(sales, lambda s: (s["partition_date"], s["bronze_id"]))
    _assert_rows(got, _silver_expected(want))
    bad = {r["id"] for r in spark.read.parquet(
        f"{lake.quarantine('silver_history_dates')}/_v/{storage.current_version(spark, lake.quarantine('silver_history_dates'))}"
    ).collect()}
    assert bad == {s["bronze_id"] for s in map(brute.sale, bronze_rows) if not s["date_ok"]}


def test_backfill_by_day(spark, tables, bronze_rows):
    lake = fresh_lake(spark, tables, seed=False)
    bronze = jobs.read_input(spark, tables, "bronze_sales")
    rows, failed = backfill_silver_by_day(spark, bronze, lake, RUN_TS, days_per_job=20)
    by_day = {}
    for s in map(brute.sale, bronze_rows):
        by_day.setdefault(s["partition_date"], []).append(s)
    bad_days = {d for d, ss in by_day.items() if not all(s["date_ok"] for s in ss)}
    assert {r["run_date"] for r in failed.collect()} == bad_days
    want = {}
    for d, ss in by_day.items():
        if d not in bad_days:
            for s in brute.dedup_first(ss, lambda s: s["bronze_id"]):
                want[(d, s["bronze_id"])] = s
    got = rows.collect()
    assert {(r["run_date"], r["bronze_id"]) for r in got} == set(want)
    again, _ = backfill_silver_by_day(spark, bronze, lake, RUN_TS)
    assert sorted(map(tuple, again.collect()), key=lambda t: (t[0], t[13])) == sorted(map(tuple, got), key=lambda t: (t[0], t[13]))


@pytest.mark.parametrize("days_per_commit", [1, 25])
def test_upsert_by_day(spark, tables, bronze_rows, days_per_commit):
    lake = fresh_lake(spark, tables, seed=False)
    bronze = jobs.read_input(spark, tables, "bronze_sales")
    if days_per_commit == 1:
        bronze = bronze.where("partition_date >= '2024-06-20'")
        rows_in = [r for r in bronze_rows if r["partition_date"] >= dt.date(2024, 6, 20)]
    else:
        rows_in = bronze_rows
    got = upsert_silver_by_day(spark, bronze, lake, RUN_TS, days_per_commit=days_per_commit).collect()
    sales = [s for s in map(brute.sale, rows_in) if s["date_ok"]]
    want = brute.dedup_first(sales, lambda s: (-s["partition_date"].toordinal(), s["bronze_id"]))
    _assert_rows(got, _silver_expected(want))
    again = upsert_silver_by_day(spark, bronze, lake, RUN_TS, days_per_commit=days_per_commit).collect()
    assert sorted(r["bronze_id"] for r in again) == sorted(r["bronze_id"] for r in got)


def test_upsert_late_day_loses_to_newer_days(spark, tables, bronze_rows):
    lake = fresh_lake(spark, tables, seed=False)
    bronze = jobs.read_input(spark, tables, "bronze_sales").where("partition_date >= '2024-06-20'")
    late = "2024-06-24"
    upsert_silver_by_day(spark, bronze.where(f"partition_date <> '{late}'"), lake, RUN_TS, days_per_commit=3)
    got = upsert_silver_by_day(spark, bronze, lake, RUN_TS, days_per_commit=3).collect()
    rows_in = [r for r in bronze_rows if r["partition_date"] >= dt.date(2024, 6, 20)]
    sales = [s for s in map(brute.sale, rows_in) if s["date_ok"]]
    want = brute.dedup_first(sales, lambda s: (-s["partition_date"].toordinal(), s["bronze_id"]))
    _assert_rows(got, _silver_expected(want))


def test_ids_of_a_later_landing_start_above_recorded_days(spark, tables):
    lake = fresh_lake(spark, tables, seed=False)
    payloads = jobs.read_input(spark, tables, "api_payloads")
    first = land_bronze_partition(spark, payloads, lake, "2024-07-01", RUN_TS).agg(F.max("id")).first()[0]
    second = land_bronze_partition(spark, payloads, lake, "2024-07-02", RUN_TS).agg(F.min("id"), F.max("id")).first()
    assert second[0] > first
    again = land_bronze_partition(spark, payloads, lake, "2024-07-01", RUN_TS).agg(F.min("id")).first()[0]
    assert again > second[1]


def test_quarantine_report(spark, tables, payload_rows, bronze_rows):
    want = {("sale", s["bronze_id"]): (s["partition_date"], "malformed_date") for s in map(brute.sale, bronze_rows) if not s["date_ok"]}
    for r in payload_rows:
        if brute_items(r) is None:
            body = (r["body"] or "").strip()
            empty = not body or (body[0] == "[" and body[-1] == "]" and not body[1:-1].strip())
            reason = "status" if r["status"] != 200 else "empty_body" if empty else "malformed_body"
            want["payload", r["payload_id"]] = (dt.date(2024, 7, 1), reason)
    got = {(r["kind"], r["item_id"]): (r["load_day"], r["reason"]) for r in jobs.quarantine_report(spark, tables).collect()}
    assert got == want


def test_lineage_of_every_sale(spark, tables, bronze_rows):
    details = ("category", "price", "freight", "state", "rating", "payment_type", "installments")
    sales = [brute.sale(r) for r in bronze_rows]
    kept = brute.dedup_first([s for s in sales if s["date_ok"]], lambda s: (s["partition_date"], s["bronze_id"]))
    key = lambda s: (s["product"], s["purchase_date"], s["seller"])
    by_key = {key(s): s for s in kept}
    want = {}
    for s in sales:
        first = by_key[key(s)] if s["date_ok"] else None
        if first is None:
            want[s["bronze_id"]] = ("quarantined", None, None)
        elif first["bronze_id"] == s["bronze_id"]:
            want[s["bronze_id"]] = ("kept", s["bronze_id"], None)
        else:
            want[s["bronze_id"]] = ("duplicate", first["bronze_id"], any(s[c] != first[c] for c in details))
    got = {r["id"]: (r["outcome"], r["kept_id"], r["differs"]) for r in jobs.trace_sale_lineage(spark, tables).collect()}
    assert got == want
