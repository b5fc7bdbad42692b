"""Command-line runner: ``python -m saleslake <job> ...`` (or through ``spark-submit``).

Examples::

    python -m saleslake daily-refresh --payloads /data/raw/api_payloads \\
        --lake /data/lake --run-date 2024-07-01 --run-ts "2024-07-01 06:00:00"
    python -m saleslake refresh-gold --lake /data/lake --run-ts "2024-07-01 06:00:00"
    python -m saleslake rebuild-silver --lake /data/lake
    python -m saleslake audit-bronze --lake /data/lake

Each job prints its result table and then exposes the lake's current tables
in the catalog (``bronze.sales``, ``silver.sales``, ``gold.<name>``).  The session takes its cluster settings from
``spark-submit`` or the environment; ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import datetime as dt

from saleslake import storage
from saleslake.operators.partitioning import spread
from saleslake.plans import gold
from saleslake.plans.audit import bronze_load_audit
from saleslake.plans.refresh import daily_refresh, refresh_from_api
from saleslake.plans.silver import rebuild_silver_history
from saleslake.schema import BRONZE_SCHEMA
from saleslake.session import build_session


def _now() -> str:
    return dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="saleslake", description="Run a sales pipeline job.")
    parser.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    sub = parser.add_subparsers(dest="job", required=True)

    daily = sub.add_parser("daily-refresh", help="land payloads, rebuild silver from the day, rebuild gold")
    source = daily.add_mutually_exclusive_group(required=True)
    source.add_argument("--payloads", help="Parquet table of the run's API responses")
    source.add_argument("--urls", nargs="+", help="API addresses to request; each up to three times until its response is valid")
    daily.add_argument("--retry-wait", type=float, default=300.0, help="seconds between requests to the same address")
    daily.add_argument("--lake", required=True)
    daily.add_argument("--run-date", default=dt.date.today().isoformat())
    daily.add_argument("--run-ts", default=None)
    daily.add_argument("--no-geo", action="store_true", help="basic silver and the four sales marts only")

    refresh = sub.add_parser("refresh-gold", help="rebuild the eight gold tables from the current silver")
    refresh.add_argument("--lake", required=True)
    refresh.add_argument("--run-ts", default=None)

    rebuild = sub.add_parser("rebuild-silver", help="rebuild silver from every bronze day")
    rebuild.add_argument("--lake", required=True)
    rebuild.add_argument("--run-ts", default=None)

    audit = sub.add_parser("audit-bronze", help="per-day audit of bronze")
    audit.add_argument("--lake", required=True)

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    lake = storage.Lake(args.lake)
    run_ts = getattr(args, "run_ts", None) or _now()

    if args.job == "daily-refresh":
        if args.urls:
            result = refresh_from_api(spark, args.urls, lake, args.run_date, run_ts, wait=args.retry_wait, geo=not args.no_geo)
        else:
            payloads = spread(spark.read.parquet(args.payloads))
            result = daily_refresh(spark, payloads, lake, args.run_date, run_ts, geo=not args.no_geo)
    elif args.job == "refresh-gold":
        result = gold.refresh_gold(spark, storage.read_snapshot(spark, lake.silver), lake, run_ts)
    elif args.job == "rebuild-silver":
        bronze = storage.read_partitioned(spark, lake.bronze, BRONZE_SCHEMA)
        result = rebuild_silver_history(spark, bronze, lake, run_ts).groupBy("region").count()
    else:
        result = bronze_load_audit(storage.read_partitioned(spark, lake.bronze, BRONZE_SCHEMA)).orderBy("partition_date")
    result.show(100, truncate=False)
    storage.register_catalog(spark, lake)


if __name__ == "__main__":
    main()
