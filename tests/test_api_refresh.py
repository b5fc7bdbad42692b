"""The daily run from API endpoints that fail at first, on responses made up for the test."""

import datetime as dt
import io
import json
import urllib.error
import urllib.request
from email.message import Message

import pytest
from pyspark.sql import functions as F

from saleslake import storage
from saleslake.plans.refresh import refresh_from_api
from saleslake.schema import BRONZE_SCHEMA
from saleslake.sources import http

SALE = lambda product: {"Produto": product, "Preço": 2, "Data da Compra": "1/6/2024", "Local da compra": "SP", "Vendedor": "v", "Categoria do Produto": "c"}
GOOD = {name: (200, json.dumps([SALE(p) for p in products])) for name, products in {"b": "bx", "a": "ax", "é": "z"}.items()}
ANSWERS = {
    "b": [GOOD["b"]],
    "a": [(500, None), GOOD["a"], (500, None)],
    "é": [(200, "<html>"), (200, "[1"), GOOD["é"]],
    "never": [(429, "later")],
    "late": [(503, None), (200, "[]"), (200, "{}"), GOOD["b"]],
}


def stand_in(spark, answers, log):
    def fetch(urls, request):
        names = [r["url"] for r in urls.collect()]
        log.append(sorted(names))
        rows = [(n, dt.datetime(2024, 7, 1, 5, request), *answers[n][min(request, len(answers[n])) - 1]) for n in names]
        return spark.createDataFrame(rows, "url string, fetched_at timestamp_ntz, status int, body string")

    return fetch


def test_only_endpoints_without_a_valid_response_are_requested_again(spark):
    lake, log = storage.Lake.fresh(spark, "api"), []
    run = lambda answers: refresh_from_api(spark, list(answers), lake, "2024-07-01", wait=0, fetch=stand_in(spark, answers, log))
    rows = {r["url"]: tuple(r)[1:] for r in run(ANSWERS).collect()}
    assert log == [["a", "b", "late", "never", "é"], ["a", "late", "never", "é"], ["late", "never", "é"]]
    # Product X comes from both a and b; a is first in order.
    assert rows == {"a": (2, True, 2, 2), "b": (1, True, 2, 1), "é": (3, True, 1, 1), "never": (3, False, 0, 0), "late": (3, False, 0, 0)}
    bronze = lambda: storage.read_partitioned(spark, lake.bronze, BRONZE_SCHEMA)
    assert [json.loads(r["data"])["Produto"] for r in bronze().orderBy("id").collect()] == ["a", "x", "b", "x", "z"]
    quarantined = storage.read_partitioned(spark, lake.quarantine("payloads")).groupBy("url").count().collect()
    assert {r["url"]: r["count"] for r in quarantined} == {"a": 1, "é": 2, "never": 3, "late": 3}
    assert {r["url"]: tuple(r)[1:] for r in run(ANSWERS).collect()} == rows

    before = storage.current_version(spark, lake.silver)
    with pytest.raises(ValueError, match="no endpoint"):
        run({"never": ANSWERS["never"]})
    assert storage.current_version(spark, lake.silver) == before and bronze().count() == 5
    assert storage.read_partitioned(spark, lake.quarantine("payloads")).where(F.col("url") == "late").count() == 3


def test_error_responses_and_missing_ones_are_recorded(monkeypatch):
    reader = http._SalesApiReader({"urls": json.dumps(["http://one", "http://two"])})

    def failing(url, timeout):
        if url.endswith("one"):
            raise urllib.error.HTTPError(url, 503, "busy", Message(), io.BytesIO("até já".encode()))
        raise TimeoutError

    monkeypatch.setattr(urllib.request, "urlopen", failing)
    rows = [row for p in reader.partitions() for row in reader.read(p)]
    assert [(r[1], r[3], r[4]) for r in rows] == [("http://one", 503, "até já"), ("http://two", http.NO_RESPONSE, None)]
