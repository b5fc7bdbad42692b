"""Gold tables of every load day against those built from that day's silver alone."""

import math
import os

import pytest
from pyspark.sql import functions as F

from saleslake import jobs, storage
from saleslake.plans import history
from saleslake.plans.gold import GOLD_TABLES
from saleslake.plans.silver import prepare_sales, silver_of_day

RUN_TS = "2024-07-01 06:00:00"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [str(v) for v in r if not isinstance(v, float)])


def same(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b


def test_each_day_equals_its_own_run(spark, data_dir, monkeypatch):
    lake = storage.Lake.fresh(spark, "history")
    bronze = jobs.read_input(spark, os.path.join(data_dir, "sf0.01"), "bronze_sales").where("partition_date BETWEEN '2024-05-16' AND '2024-05-19'").persist()

    # The first run stops while it writes its fifth table.
    replace, written = storage.replace_partitions, []

    def stopping(df, path, column):
        written.append(path)
        if path == history.gold_by_day(lake, "mart_geo"):
            raise RuntimeError("stopped")
        replace(df, path, column)

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(storage, "replace_partitions", stopping)
        history.backfill_gold_by_day(spark, bronze, lake, RUN_TS)
    assert len([p for p in written if "gold_by_day" in p]) == 5

    dashboards, failed = history.backfill_gold_by_day(spark, bronze, lake, RUN_TS)
    assert [str(r["run_date"]) for r in failed.collect()] == ["2024-05-17"]
    assert [str(r["run_date"]) for r in dashboards.orderBy("run_date").collect()] == ["2024-05-16", "2024-05-18", "2024-05-19"]
    for day in ("2024-05-16", "2024-05-19"):
        silver = silver_of_day(prepare_sales(bronze.where(F.col("partition_date") == day)), RUN_TS).persist()
        for name, build in GOLD_TABLES.items():
            kept = history.read_gold_by_day(spark, lake, name).where(F.col("run_date") == day).drop("run_date")
            expected = build(silver, RUN_TS)
            assert kept.columns == expected.columns
            got, want = rows(kept), rows(expected)
            assert len(got) == len(want) and all(same(a, b) for g, w in zip(got, want, strict=True) for a, b in zip(g, w, strict=True)), (day, name)

    # A rerun finds every day finished.
    monkeypatch.setattr(storage, "replace_partitions", lambda *_: pytest.fail("finished days are built again"))
    again, _ = history.backfill_gold_by_day(spark, bronze, lake, RUN_TS)
    assert again.count() == 3
