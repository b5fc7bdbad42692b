"""The command-line runner on the smallest table set."""

import json
import os
import tempfile

from saleslake import storage
from saleslake.__main__ import main
from saleslake.plans.gold import GOLD_TABLES
from saleslake.schema import SALE_FIELDS


def test_daily_refresh_then_audit(spark, data_dir):
    lake = storage.Lake.fresh(spark, "cli")
    payloads = os.path.join(data_dir, "sf0.001", "api_payloads.parquet")
    main(["daily-refresh", "--payloads", payloads, "--lake", lake.root, "--run-date", "2024-07-01",
          "--run-ts", "2024-07-01 06:00:00"])
    for name in GOLD_TABLES:
        assert storage.current_version(spark, lake.gold(name)) is not None
    main(["audit-bronze", "--lake", lake.root])
    assert spark.sql("SELECT count(*) FROM gold.kpi_dashboard").first()[0] == 1
    assert spark.sql("SELECT count(*) FROM bronze.sales").first()[0] > 0


def test_daily_refresh_from_addresses(spark):
    # Invented sales in a local file that stands in for an API address.
    sale = dict.fromkeys(SALE_FIELDS, None) | {"product": "mesa", "state": "SP", "price": 10.5, "purchase_date": "01/06/2024"}
    page = os.path.join(tempfile.mkdtemp(prefix="api-cli-"), "sales.json")
    with open(page, "w", encoding="utf-8") as f:
        json.dump([{key: sale[name] for name, key in SALE_FIELDS.items()}], f)
    lake = storage.Lake.fresh(spark, "cli-urls")
    for _ in range(2):
        main(["daily-refresh", "--urls", f"file://{page}", "--lake", lake.root, "--run-date", "2024-07-01", "--no-geo"])
        assert [r["price"] for r in storage.read_snapshot(spark, lake.silver).collect()] == [10.5]
