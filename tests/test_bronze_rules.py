"""Row rules of the bronze jobs against a plain-Python version over whole tables."""

import math
import os

import pandas as pd
import pytest

from saleslake import jobs
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def bronze_rows(tables):
    df = pd.read_parquet(os.path.join(tables, "bronze_sales.parquet"))
    return df.to_dict("records")


def _close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    return a == b


def _by_id(df, key="id"):
    return {r[key]: r.asDict() for r in df.collect()}


def _same_number_text(a, b):
    if a is None or b is None:
        return a is None and b is None
    if a == b:
        return True
    try:
        return float(a) == float(b)
    except ValueError:
        return a == b


def test_flatten_fields(spark, tables, bronze_rows):
    got = _by_id(jobs.flatten_sale_documents(spark, tables))
    assert len(got) == len(bronze_rows)
    for row in bronze_rows:
        doc = brute.doc_of(row["data"])
        g = got[row["id"]]
        for name, key in brute.KEYS.items():
            want = brute.field_text(doc, key)
            if isinstance(doc.get(key) if doc else None, (dict, list)):
                assert brute.loads(g[name]) == doc[key]
            else:
                assert _same_number_text(g[name], want), (row["id"], name, g[name], want)


def test_clean_texts(spark, tables, bronze_rows):
    got = _by_id(jobs.clean_text_fields(spark, tables))
    for row in bronze_rows:
        doc = brute.doc_of(row["data"])
        for name in ["product", "category", "seller", "state", "payment_type"]:
            want = brute.clean(brute.field_text(doc, brute.KEYS[name]))
            assert got[row["id"]][name] == want, (row["id"], name)


def test_coerce_numbers(spark, tables, bronze_rows):
    got = _by_id(jobs.coerce_numeric_fields(spark, tables))
    for row in bronze_rows:
        doc = brute.doc_of(row["data"])
        for name in ["price", "freight", "rating", "installments", "lat", "lon"]:
            want = brute.number(brute.field_text(doc, brute.KEYS[name]))
            assert _close(got[row["id"]][name], want), (row["id"], name, got[row["id"]][name], want)


def test_sale_dates(spark, tables, bronze_rows):
    got = _by_id(jobs.check_sale_dates(spark, tables))
    for row in bronze_rows:
        text = brute.field_text(brute.doc_of(row["data"]), "Data da Compra")
        d, ok = brute.parse_date(text)
        g = got[row["id"]]
        assert (g["date_text"], g["purchase_date"], g["date_ok"]) == (text, d, ok), row["id"]


def test_geography(spark, tables, bronze_rows):
    repaired = _by_id(jobs.repair_coordinates(spark, tables))
    regions = _by_id(jobs.lookup_region(spark, tables))
    dist = _by_id(jobs.distance_from_sao_paulo(spark, tables))
    for row in bronze_rows:
        s = brute.sale(row)
        r = repaired[row["id"]]
        assert _close(r["lat"], s["lat"]) and _close(r["lon"], s["lon"]), row["id"]
        assert r["coords_approximate"] == s["coords_approximate"]
        assert regions[row["id"]]["region"] == s["region"]
        assert _close(dist[row["id"]]["distance_km"], s["distance_km"]), row["id"]


def test_dedup_day(spark, tables, bronze_rows):
    import datetime as dt

    day = dt.date(2024, 6, 30)
    sales = [brute.sale(r) for r in bronze_rows if r["partition_date"] == day]
    want = {s["bronze_id"] for s in brute.dedup_first(sales, lambda s: s["bronze_id"])}
    got = {r["id"] for r in jobs.dedup_keep_first_day(spark, tables).collect()}
    assert got == want


def test_bronze_audit(spark, tables, bronze_rows):
    got = _by_id(jobs.bronze_load_audit(spark, tables), "partition_date")
    days = {}
    for r in bronze_rows:
        days.setdefault(r["partition_date"], []).append(r)
    assert set(got) == set(days)
    for day, rows in days.items():
        g = got[day]
        assert g["rows"] == len(rows)
        assert g["distinct_documents"] == len({r["data"] for r in rows})
        assert g["non_objects"] == sum(brute.doc_of(r["data"]) is None for r in rows)
        assert g["bad_dates"] == sum(
            not brute.parse_date(brute.field_text(brute.doc_of(r["data"]), "Data da Compra"))[1] for r in rows
        )
        assert g["first_ingestion"] == min(r["ingestion_time"] for r in rows)
        assert g["last_ingestion"] == max(r["ingestion_time"] for r in rows)


def _paths(doc, known):
    out = set()

    def walk(o, prefix):
        for k, v in o.items():
            if isinstance(v, dict) and v:
                walk(v, prefix + k + ".")
            else:
                out.add(prefix + k)

    for k, v in doc.items():
        if isinstance(v, dict) and v:
            walk(v, k + ".")
        elif k not in known:
            out.add(k)
    return out


def test_extra_fields(spark, tables, bronze_rows):
    known = set(brute.KEYS.values())
    want = {}
    for r in bronze_rows:
        doc = brute.doc_of(r["data"])
        if doc is not None:
            for p in _paths(doc, known):
                want[p] = want.get(p, 0) + 1
    got = {r["field"]: r["rows"] for r in jobs.discover_extra_fields(spark, tables).collect()}
    assert got == want
