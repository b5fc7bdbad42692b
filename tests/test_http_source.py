"""The API source against local files standing in for HTTP endpoints."""

import json
import os
import tempfile

from saleslake import storage
from saleslake.sources.http import land_responses, read_api
from saleslake.sources.payloads import validate_payloads


def test_fetch_and_land(spark):
    folder = tempfile.mkdtemp(prefix="api-")
    # Invented response bodies: two usable pages and one that is not a JSON array.
    pages = {
        "p1.json": json.dumps([{"Produto": "mesa", "Preço": 10}, {"Produto": "cadeira"}]),
        "p2.json": json.dumps([{"Produto": "livro"}]),
        "bad.json": "<html>erro</html>",
    }
    urls = []
    for name, body in pages.items():
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write(body)
        urls.append("file://" + path)
    df = read_api(spark, urls)
    assert df.rdd.getNumPartitions() == 3
    rows = {r["url"]: r for r in df.collect()}
    assert {r["status"] for r in rows.values()} == {200}
    assert sorted(r["payload_id"] for r in rows.values()) == [1, 2, 3]
    lake = storage.Lake.fresh(spark, "http")
    landed = land_responses(spark, urls, lake, "2024-07-01")
    valid = {r["url"].rsplit("/", 1)[1]: (r["valid"], r["elements"]) for r in validate_payloads(landed).collect()}
    assert valid == {"p1.json": (True, 2), "p2.json": (True, 1), "bad.json": (False, None)}
    ids = [r["payload_id"] for day in ("2024-07-02", "2024-07-02") for r in land_responses(spark, urls, lake, day).collect()]
    assert sorted(ids) == [4, 4, 5, 5, 6, 6]


def test_body_that_does_not_fit_its_charset_is_invalid(spark):
    # Invented bodies: one in UTF-8, one in Latin-1 that doesn't say so.
    folder = tempfile.mkdtemp(prefix="api-bytes-")
    for name, charset in (("good.json", "utf-8"), ("bad.json", "latin-1")):
        with open(os.path.join(folder, name), "wb") as f:
            f.write('["Preço"]'.encode(charset))
    bodies = [r["body"] for r in read_api(spark, [f"file://{folder}/good.json", f"file://{folder}/bad.json"]).orderBy("payload_id").collect()]
    assert bodies == ['["Preço"]', None]
