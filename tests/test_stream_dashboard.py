"""The streamed dashboard against the one built from all sales at once."""

import math
import os
import tempfile

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from saleslake import storage
from saleslake.plans.gold import kpi_dashboard
from saleslake.streaming import dashboard


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_order_and_a_stop_give_the_same_dashboard(spark, data_dir, folder, monkeypatch):
    silver = spark.read.parquet(os.path.join(data_dir, folder, "silver_sales.parquet"))
    src = os.path.join(tempfile.mkdtemp(prefix="kpi-stream-"), "sales")
    lake = storage.Lake.fresh(spark, "kpi-stream")
    silver.limit(0).write.parquet(src)
    assert dashboard.stream_kpi_dashboard(spark, src, lake).count() == 0

    def check(expected_rows):
        got, want = dashboard.stream_kpi_dashboard(spark, src, lake, 1).first().asDict(), kpi_dashboard(expected_rows).first().asDict()
        assert list(got) == list(want)
        for name in set(want) - {"updated_at"}:
            a, b = got[name], want[name]
            assert math.isclose(a, b, rel_tol=1e-9) if isinstance(b, float) else a == b, name

    # Old sales last, so that the latest date comes first; then new ones, which turn recent sales into prior ones.
    part = lambda condition: silver.where(condition)
    middle, old, new = "purchase_date BETWEEN '2024-01-01' AND '2024-04-30'", "purchase_date < '2024-01-01' OR purchase_date IS NULL", "purchase_date > '2024-04-30'"
    part(middle).repartition(2).write.mode("append").parquet(src)
    check(part(middle))
    part(old).coalesce(1).write.mode("append").parquet(src)

    publish = storage.publish

    def stopping(df, table):
        publish(df, table)
        raise RuntimeError("stopped")  # after the work, before its progress is saved

    with monkeypatch.context() as m, pytest.raises(Exception, match="stopped"):
        m.setattr(storage, "publish", stopping)
        dashboard.stream_kpi_dashboard(spark, src, lake)
    check(part(f"{middle} OR {old}"))
    part(new).coalesce(1).write.mode("append").parquet(src)
    check(silver)
    check(silver.where(F.lit(True)))


def test_groups_are_updated_by_many_tasks(spark):
    silver = spark.range(40).selectExpr(
        "concat('s', id % 3) AS state", "concat('p', id) AS product", "'c' AS category", "concat('v', id % 7) AS seller",
        "1.5D AS price", "4D AS rating", "2D AS freight", "date_add(DATE'2024-06-01', CAST(id AS INT)) AS purchase_date",
    )
    lake, numbers = storage.Lake.fresh(spark, "kpi-tasks"), spark.sparkContext.accumulator(0)

    def noted(batches):
        numbers.add(TaskContext.get().partitionId())
        yield from batches

    groups = dashboard.changed_groups(silver).repartition(5)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stream's batches
    try:
        dashboard._update(groups.mapInArrow(noted, groups.schema), 0, lake)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert numbers.value == 0 + 1 + 2 + 3 + 4  # a single task for all would have number 0
