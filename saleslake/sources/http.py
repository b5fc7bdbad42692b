"""Fetching API responses on the executors with Spark's Python data source API.

``spark.read.format("sales_api").option("urls", json.dumps([...])).load()``
gives one row per URL, ``payload_id, url, fetched_at, status, body``, the same
shape as a landed response table.  Each URL is its own input partition, so
the calls run in parallel on the executors and a failed task is retried by
Spark.  An HTTP error status is recorded as a row, and so is a call without any
response, with status 0; validation quarantines both later.

Every action on the source calls the API again, so ``land_responses`` writes
the responses once to a table partitioned by run date and reads them back.  It
also requests endpoints again whose response was not valid.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from saleslake import storage
from saleslake.operators.measures import running_before
from saleslake.sources.payloads import validate_payloads

RESPONSE_DDL = "payload_id bigint, url string, fetched_at timestamp_ntz, status int, body string"
RESPONSE_COLUMNS = ["payload_id", "url", "fetched_at", "status", "body"]


#: Status of a call that got no response.
NO_RESPONSE = 0

#: Requests the endpoints in a column ``url`` and returns ``url, fetched_at, status, body``; the number counts the requests to them so far.
Fetch = Callable[[DataFrame, int], DataFrame]


class _UrlPartition(InputPartition):
    def __init__(self, index: int, url: str):
        super().__init__(index)
        self.url = url


class _SalesApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.urls = json.loads(options["urls"])
        self.timeout = float(options.get("timeout", "30"))
        self.first_id = int(options.get("first_id", "1"))

    def partitions(self):
        return [_UrlPartition(i, u) for i, u in enumerate(self.urls)]

    def read(self, partition):
        import http.client
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(partition.url, timeout=self.timeout) as resp:
                status = getattr(resp, "status", None) or 200
                body = self.text(resp.read(), resp.headers)
        except urllib.error.HTTPError as err:
            status = err.code
            body = self.text(err.read(), err.headers) if err.fp is not None else None
        except (OSError, http.client.HTTPException):  # no connection, a time-out or a response cut short
            status, body = NO_RESPONSE, None
        fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        yield (self.first_id + partition.value, partition.url, fetched, status, body)

    @staticmethod
    def text(raw, headers):
        """The body in the response's own charset (UTF-8 if it names none); None, hence invalid, if it doesn't fit."""
        try:
            return raw.decode(headers.get_content_charset() or "utf-8")
        except (LookupError, UnicodeDecodeError):
            return None


class SalesApiDataSource(DataSource):
    """Data source ``sales_api``: options ``urls`` (JSON list), ``timeout`` (s), ``first_id``."""

    @classmethod
    def name(cls) -> str:
        return "sales_api"

    def schema(self) -> str:
        return RESPONSE_DDL

    def reader(self, schema):
        return _SalesApiReader(self.options)


def read_api(spark: SparkSession, urls: list[str], timeout: float = 30.0, first_id: int = 1) -> DataFrame:
    """A lazy DataFrame of one response per URL, fetched on the executors."""
    spark.dataSource.register(SalesApiDataSource)
    return (
        spark.read.format("sales_api")
        .option("urls", json.dumps(list(urls)))
        .option("timeout", str(timeout))
        .option("first_id", str(first_id))
        .load()
    )


def api_fetch(spark: SparkSession, timeout: float = 30.0) -> Fetch:
    """Requests made by ``read_api``."""
    return lambda urls, _: read_api(spark, [r["url"] for r in urls.collect()], timeout).drop("payload_id")


def request_endpoints(urls: DataFrame, fetch: Fetch, requests: int = 1, wait: float = 0.0) -> DataFrame:
    """All responses of the endpoints, each requested until its response is valid, at most ``requests`` times.

    Requests go out in rounds, ``wait`` seconds apart; a round has only the
    endpoints still without a valid response.  ``request`` numbers the rounds.
    """
    waiting, rounds = storage.materialize(urls.select("url").distinct()), []
    for request in range(1, requests + 1):
        if request > 1:
            time.sleep(wait)
        rounds.append(storage.materialize(fetch(waiting, request).withColumn("request", F.lit(request))))
        valid = validate_payloads(rounds[-1].withColumn("payload_id", F.lit(0))).where("valid")
        waiting = storage.materialize(waiting.join(valid.select("url"), "url", "left_anti"))
        if waiting.isEmpty():
            break
    return reduce(DataFrame.unionByName, rounds)


def land_responses(
    spark: SparkSession,
    urls: DataFrame | list[str],
    lake: storage.Lake,
    run_date: str | dt.date,
    timeout: float = 30.0,
    requests: int = 1,
    wait: float = 0.0,
    fetch: Fetch | None = None,
) -> DataFrame:
    """Request every endpoint, land the responses under the run date and return them read back.

    Ids go on after the largest one of the other days, so no two responses
    share an id; they rise with the url and the request.  If no response is
    valid, nothing is written.
    """
    if isinstance(urls, list):
        urls = spark.createDataFrame([(u,) for u in urls], "url string")
    responses = request_endpoints(urls, fetch or api_fetch(spark, timeout), requests, wait)
    if validate_payloads(responses.withColumn("payload_id", F.lit(0))).where("valid").isEmpty():
        raise ValueError(f"no endpoint gave a valid response for {run_date}")
    table, day = lake.path("raw", "api_payloads"), F.lit(str(run_date)).cast("date")
    last = None
    if storage.path_exists(spark, table):
        last = storage.read_partitioned(spark, table).where(F.col("run_date") != day).agg(F.max("payload_id")).first()[0]
    places = running_before(responses, ("url", "request"), F.lit(1))
    numbered = responses.join(places, ["url", "request"]).withColumn("payload_id", F.col("before") + F.lit((last or 0) + 1))
    storage.replace_partitions(numbered.select(*RESPONSE_COLUMNS, day.alias("run_date")), table, "run_date")
    return storage.read_partitioned(spark, table).where(F.col("run_date") == day).drop("run_date")
