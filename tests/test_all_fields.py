"""Fields beyond the known ones, on documents made up for the test."""

import datetime as dt
import json
import os

import pandas as pd
import pytest

from saleslake import jobs, storage
from saleslake.plans.silver import build_silver, further_values
from saleslake.schema import SALE_FIELDS
from saleslake.sources.documents import discover_extra_fields
from tests import brute

DAY = dt.date(2024, 6, 30)
DOCS = [
    {"Produto": "a", "Cupom": {"codigo": "X 1", "regra": {"min": 10, "tipos": [1, {"b": 2}]}}, "Tags": ["x", None], "Nada": None},
    {"Produto": "b", "Cupom": "texto", "tags": "lower", "price": 1.50, "Preço": {"valor": 3, "vazio": {}}, "": False},
    {"Produto": "c", "a.b": 1, "odd name, (x)=`y`'\"": {}, "Cupom": {}},
    {"Produto": "d", "a": {"b": 2}, "Frete": {}},
    {"Produto": "A ", "Tags": "of a dropped duplicate"},
    [1, 2],
]


def paths(doc):
    """{dotted path: value} beyond the known keys."""
    found = {}

    def walk(value, keys):
        if isinstance(value, dict) and value:
            for k, v in value.items():
                walk(v, [*keys, k])
        elif len(keys) > 1 or keys[0] not in SALE_FIELDS.values():
            found[".".join(keys)] = value

    for k, v in (doc or {}).items():
        walk(v, [k])
    return found


def long_rows(df):
    return {(r["bronze_id"], r["field"]): json.loads(r["value"]) for r in df.collect()}


def test_every_field_becomes_a_column(spark):
    rows = [(i, json.dumps(d), dt.datetime(2024, 6, 30), DAY) for i, d in enumerate(DOCS)]
    bronze = spark.createDataFrame(rows, "id long, data string, ingestion_time timestamp_ntz, partition_date date")
    lake = storage.Lake.fresh(spark, "fields")
    plain = build_silver(spark, bronze, lake, DAY)
    silver = build_silver(spark, bronze, lake, DAY, all_fields=True)
    expected = {(i, p): v for i, d in enumerate(DOCS[:4]) for p, v in paths(d).items() if v is not None}
    assert long_rows(further_values(silver)) == expected
    assert {"Cupom.codigo", "Tags", "tags_2", "price_2"} <= set(silver.columns)
    assert plain.count() == silver.count() == storage.read_snapshot(spark, lake.silver).count()  # the older version can still be read
    assert further_values(plain).count() == 0
    counts = {}
    for d in DOCS[:5]:
        for p in paths(d):
            counts[p] = counts.get(p, 0) + 1
    assert {r["field"]: r["rows"] for r in discover_extra_fields(bronze).collect()} == counts


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_further_values_of_a_day(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    day = [r for r in pd.read_parquet(os.path.join(folder, "bronze_sales.parquet")).to_dict("records") if r["partition_date"] == DAY]
    kept = {s["bronze_id"] for s in brute.dedup_first(map(brute.sale, day), lambda s: s["bronze_id"])}
    want = {(r["id"], p): v for r in day if r["id"] in kept for p, v in paths(brute.doc_of(r["data"])).items() if v is not None}
    assert long_rows(jobs.build_silver_all_fields(spark, folder)) == want and want


def test_a_day_without_rows_has_no_values(spark, data_dir):
    assert jobs.build_silver_all_fields(spark, os.path.join(data_dir, "sf0.001"), "2024-06-15").count() == 0
