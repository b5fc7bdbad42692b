"""Streaming jobs (with restarts), the daily refresh and database publishing."""

import datetime as dt
import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from saleslake import jobs, storage
from saleslake.plans.gold import GOLD_TABLES
from saleslake.plans.refresh import daily_refresh
from saleslake.schema import BRONZE_SCHEMA, PAYLOAD_SCHEMA, SILVER_SCHEMA
from saleslake.plans.sql import read_sql
from saleslake.streaming.gold import stream_gold_marts
from saleslake.streaming.landing import stream_land_payloads
from saleslake.streaming.silver import stream_silver_history
from tests import brute
from tests.compare import assert_same_rows
from tests.test_pipeline import _assert_rows, _silver_expected, brute_items, fresh_lake


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _split(df: pd.DataFrame, parts: int, folder: str, order: str) -> list[str]:
    df = df.sort_values(order).reset_index(drop=True)
    size = math.ceil(len(df) / parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        df.iloc[i * size : (i + 1) * size].to_parquet(p, index=False)
        paths.append(p)
    return paths


def test_stream_landing_with_restart(spark, tables):
    payloads = pd.read_parquet(os.path.join(tables, "api_payloads.parquet"))
    src = tempfile.mkdtemp(prefix="payload-stream-")
    staged = tempfile.mkdtemp(prefix="payload-later-")
    paths = _split(payloads, 4, staged, "payload_id")
    for p in paths[:2]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    lake = fresh_lake(spark, tables, seed=False)
    stream_land_payloads(spark, src, lake)
    for p in paths[2:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    rows = stream_land_payloads(spark, src, lake).collect()

    winners = {}
    for row in payloads.to_dict("records"):
        if brute_items(row) is None:
            continue
        k = (row["url"], row["fetched_at"].date())
        if k not in winners or row["payload_id"] > winners[k]["payload_id"]:
            winners[k] = row
    want = sorted(
        (w["fetched_at"].date(), w["payload_id"], pos, brute.loads(__import__("json").dumps(item)))
        for w in winners.values()
        for pos, item in enumerate(brute_items(w), 1)
    )
    got = sorted((r["partition_date"], r["id"] >> 31, r["id"] & ((1 << 31) - 1), brute.loads(r["data"])) for r in rows)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == [w[3] for w in want]
    assert len({r["id"] for r in rows}) == len(rows)


@pytest.mark.parametrize("file_order", [[0, 1, 2, 3, 4], [3, 1, 4, 0, 2]])
def test_stream_silver_matches_history_rebuild(spark, tables, file_order):
    bronze = pd.read_parquet(os.path.join(tables, "bronze_sales.parquet"))
    src = tempfile.mkdtemp(prefix="bronze-stream-")
    staged = tempfile.mkdtemp(prefix="bronze-later-")
    paths = _split(bronze, 5, staged, ["partition_date", "id"])
    for age, i in enumerate(file_order):
        os.utime(paths[i], (1_700_000_000 + 60 * age,) * 2)
    lake = fresh_lake(spark, tables, seed=False)
    for arrived in (file_order[:3], file_order[3:]):
        for i in arrived:
            os.link(paths[i], os.path.join(src, os.path.basename(paths[i])))
        got = stream_silver_history(spark, src, lake, files_per_batch=2)
    sales = [s for s in map(brute.sale, bronze.to_dict("records"))]
    want = brute.dedup_first([s for s in sales if s["date_ok"]], lambda s: (s["partition_date"], s["bronze_id"]))
    _assert_rows(got.collect(), _silver_expected(want), skip=("processed_at",))
    rejected = spark.read.parquet(lake.quarantine("stream_silver_dates"))
    assert sorted(r["id"] for r in rejected.collect()) == sorted(s["bronze_id"] for s in sales if not s["date_ok"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_gold_marts_count_every_sale_once(spark, data_dir, folder):
    silver = spark.read.parquet(os.path.join(data_dir, folder, "silver_sales.parquet"))
    src = os.path.join(tempfile.mkdtemp(prefix="silver-stream-"), "sales")
    lake = fresh_lake(spark, os.path.join(data_dir, folder), seed=False)
    silver.where("bronze_id % 3 = 2").repartition(3).write.parquet(src)
    stream_gold_marts(spark, src, lake, files_per_batch=2)
    silver.where("bronze_id % 3 <> 2").coalesce(1).write.mode("append").parquet(src)
    for _ in range(2):
        got = stream_gold_marts(spark, src, lake)
        assert_same_rows(got, os.path.join(data_dir, folder), read_sql("sales_marts"), False)


def test_a_batch_changes_its_own_groups_and_refunds_reopen_the_top_products(spark, data_dir):
    def sales(prices):
        rows = spark.createDataFrame(list(prices.items()), "product string, price double")
        named = {f.name: F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA}
        return rows.select(*named.values()).coalesce(1)

    src = os.path.join(tempfile.mkdtemp(prefix="refund-stream-"), "sales")
    lake = fresh_lake(spark, os.path.join(data_dir, "odd"), seed=False)
    totals = {f"P{i:02d}": 100.0 - i for i in range(30)}
    for batch in (totals, {"P29": 50.0, "P25": 1.0}, {"P00": -99.0}, {"P27": 8.0}):
        sales(batch).write.mode("append").parquet(src)
        if batch is not totals:
            totals = {p: t + batch.get(p, 0.0) for p, t in totals.items()}
        rows = stream_gold_marts(spark, src, lake).where("mart = 'mart_top_products'").collect()
        best = sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:20]
        assert {r["group_key"]: r["total_sales"] for r in rows} == dict(best)
    changes = spark.read.parquet(lake.state("product_changes")).groupBy("epoch").count().collect()
    assert sorted(r["count"] for r in changes) == [1, 1, 2, 30]


def test_daily_refresh_and_rerun(spark, tables):
    lake = fresh_lake(spark, tables)
    payloads = jobs.read_input(spark, tables, "api_payloads")
    first = daily_refresh(spark, payloads, lake, "2024-07-01", "2024-07-01 06:00:00").collect()
    assert len(first) == 1
    row = first[0]
    assert row["run_date"] == dt.date(2024, 7, 1)
    assert row["rows_extracted"] > 0 and 0 < row["silver_rows"] <= row["rows_extracted"]
    assert (row["marts_built"], row["geo_marts_built"], row["kpi_tables_built"]) == (4, 1, 3)
    for name in GOLD_TABLES:
        assert storage.current_version(spark, lake.gold(name)) is not None
    again = daily_refresh(spark, payloads, lake, "2024-07-01", "2024-07-01 06:00:00").collect()
    assert again == first
    basic = daily_refresh(spark, payloads, lake, "2024-07-01", "2024-07-01 06:00:00", geo=False).collect()
    assert basic[0]["marts_built"] == 4 and "geo_marts_built" not in basic[0].asDict()


def test_daily_refresh_bad_date_keeps_silver_and_gold(spark, tables):
    lake = fresh_lake(spark, tables)
    payloads = jobs.read_input(spark, tables, "api_payloads")
    daily_refresh(spark, payloads, lake, "2024-07-01", "2024-07-01 06:00:00")
    silver_before = storage.current_version(spark, lake.silver)
    gold_before = storage.current_version(spark, lake.gold("mart_category"))
    # Bronze already holds 2024-05-17 with malformed dates: rebuilding silver from it must fail.
    from saleslake.plans.silver import build_silver

    bronze = storage.read_partitioned(spark, lake.bronze, BRONZE_SCHEMA)
    with pytest.raises(ValueError):
        build_silver(spark, bronze, lake, "2024-05-17", "2024-07-01 06:00:00")
    assert storage.current_version(spark, lake.silver) == silver_before
    assert storage.current_version(spark, lake.gold("mart_category")) == gold_before


def test_publish_silver_round_trip(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    folder = tempfile.mkdtemp(prefix="derby-")
    url = f"jdbc:derby:{folder}/db;create=true"
    back = jobs.publish_silver_to_database(spark, tables, url, partitions=4)
    assert back.rdd.getNumPartitions() == 4
    silver = jobs.read_input(spark, tables, "silver_sales").select(*back.columns)
    assert back.schema == silver.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, silver.collect()))
    again = jobs.publish_silver_to_database(spark, tables, url, partitions=3)
    assert again.count() == silver.count()


def test_stream_landing_replaces_a_retried_url_across_batches(spark, tables):
    payloads = pd.read_parquet(os.path.join(tables, "api_payloads.parquet"))
    good = [r for r in payloads.to_dict("records") if brute_items(r) is not None]
    first, later = good[0], dict(good[1])
    # A made-up retry: a later response for the first one's url and day, with another body.
    later.update(url=first["url"], fetched_at=first["fetched_at"], payload_id=max(p["payload_id"] for p in good) + 1)
    src = tempfile.mkdtemp(prefix="payload-retry-")

    def frame(row):
        return pd.DataFrame([row]).astype(payloads.dtypes.to_dict())

    frame(first).to_parquet(os.path.join(src, "a.parquet"), index=False)
    lake = fresh_lake(spark, tables, seed=False)
    assert {r["id"] >> 31 for r in stream_land_payloads(spark, src, lake).collect()} == {first["payload_id"]}
    frame(later).to_parquet(os.path.join(src, "b.parquet"), index=False)
    rows = stream_land_payloads(spark, src, lake).collect()
    assert {r["id"] >> 31 for r in rows} == {later["payload_id"]}
    assert len(rows) == len(brute_items(later))


def test_stream_landing_takes_any_payload_id(spark):
    from saleslake.streaming.landing import _land_batch

    lake = storage.Lake.fresh(spark, "large-ids")
    target = lake.path("bronze", "streamed")

    def land(epoch, *responses):
        rows = [(i, url, dt.datetime(2024, 7, 1, 3), 200, body) for i, url, body in responses]
        _land_batch(spark.createDataFrame(rows, PAYLOAD_SCHEMA), epoch, lake, target)
        landed = storage.read_partitioned(spark, target, BRONZE_SCHEMA).collect()
        assert len({r["id"] for r in landed}) == len(landed)
        return sorted(r["data"] for r in landed)

    top = 2**63 - 1
    first = [(7, "a", "[1,2]"), (2**32, "b", "[3]"), (top - 1, "c", "[4,5]"), (-5, "d", "[6]")]
    assert land(0, *first) == ["1", "2", "3", "4", "5", "6"]
    assert land(0, *first) == ["1", "2", "3", "4", "5", "6"]  # replayed
    assert land(1, (2**40, "e", "[7]")) == ["1", "2", "3", "4", "5", "6", "7"]
    assert land(2, (top, "c", "[8]"), (2**33, "a", "[9]"), (2**31, "b", "[0]")) == ["3", "6", "7", "8", "9"]


def test_stream_landing_batch_replay_is_idempotent(spark, tables):
    from saleslake.streaming.landing import _land_batch

    lake = fresh_lake(spark, tables, seed=False)
    target = lake.path("bronze", "replayed")
    batch = jobs.read_input(spark, tables, "api_payloads")
    _land_batch(batch, 0, lake, target)
    once = sorted((r["id"], r["data"]) for r in storage.read_partitioned(spark, target, BRONZE_SCHEMA).collect())
    _land_batch(batch, 0, lake, target)
    twice = sorted((r["id"], r["data"]) for r in storage.read_partitioned(spark, target, BRONZE_SCHEMA).collect())
    assert once == twice and len(once) > 0
