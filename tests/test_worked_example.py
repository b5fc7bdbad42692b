"""Eight invented sale records through silver and every gold table, with hand-derived results."""

import datetime as dt
import json

import pytest

from saleslake import storage
from saleslake.plans import gold
from saleslake.plans.silver import build_silver
from saleslake.schema import BRONZE_SCHEMA

# Invented records: (id, product, category, price, freight, date, seller, state, rating,
# payment, installments, lat, lon); None means the key is absent from the document.
RECORDS = [
    (1, "  tv led 4k ", "eletronicos", "1000", "50", "01/01/2021", "ana lima", "SP", "5", "cartao_credito", "10", "-23.55", "-46.64"),
    (2, "TV LED 4K", "eletronicos", "999", "10", "1/1/2021", "ANA LIMA", "RJ", "1", "boleto", "1", "-22.84", "-43.15"),
    (3, "guarda-roupas", "moveis", "400.00", "20", "15/02/2021", "rui melo", "rj", "4", "boleto", "1", None, "-43.0"),
    (4, "cadeira", "moveis", "400", "30", "01/03/2021", "rui melo", "BA", "3", "cupom", "2", "40.7", "-74.0"),
    (5, "livro", "livros", "n/d", "5", "31/03/2021", "ana lima", "SP", "4", "boleto", "1", "-22.0", "-47.0"),
    (6, "livro", "livros", "100", None, "28/02/2021", "rui melo", "XX", "2", "boleto", "1", "5", "-32"),
    (7, "bola", None, "50", "5", "10/03/2021", "ana lima", "XX", None, "boleto", "1", None, None),
    (8, "mesa", "moveis", "700", "40", "20/03/2021", "bia reis", "RS", "5", "cartao_debito", "3", "-33.5", "-53.4"),
]
KEYS = ["Produto", "Categoria do Produto", "Preço", "Frete", "Data da Compra", "Vendedor", "Local da compra",
        "Avaliação da compra", "Tipo de pagamento", "Quantidade de parcelas", "lat", "lon"]
LOAD_DAY = dt.date(2021, 4, 1)


@pytest.fixture(scope="module")
def silver(spark):
    rows = [
        (r[0], json.dumps({k: v for k, v in zip(KEYS, r[1:]) if v is not None}, ensure_ascii=False),
         dt.datetime(2021, 4, 1, 3), LOAD_DAY)
        for r in RECORDS
    ]
    bronze = spark.createDataFrame(rows, BRONZE_SCHEMA)
    lake = storage.Lake.fresh(spark, "worked")
    return build_silver(spark, bronze, lake, LOAD_DAY, "2021-04-01 06:00:00").cache()


def test_silver(silver):
    got = {r["bronze_id"]: r for r in silver.collect()}
    assert sorted(got) == [1, 3, 4, 5, 6, 7, 8]
    expect = {
        1: ("Tv Led 4K", "Sp", -23.55, -46.64, False, "Sudeste", 0.0),
        3: ("Guarda-Roupas", "Rj", -22.84, -43.15, True, "Sudeste", 365.3230),
        4: ("Cadeira", "Ba", -12.96, -38.51, True, "Nordeste", 1456.2888),
        5: ("Livro", "Sp", -22.0, -47.0, False, "Sudeste", 176.2595),
        6: ("Livro", "Xx", 5.0, -32.0, False, "Outros", 3549.7814),
        7: ("Bola", "Xx", None, None, False, "Outros", None),
        8: ("Mesa", "Rs", -30.01, -51.22, True, "Sul", 849.8706),
    }
    for i, (product, state, lat, lon, approx, region, km) in expect.items():
        r = got[i]
        assert (r["product"], r["state"], r["lat"], r["lon"], r["coords_approximate"], r["region"]) == (
            product, state, lat, lon, approx, region)
        assert (r["distance_km"] is None) if km is None else round(r["distance_km"], 4) == km
    assert got[5]["price"] is None and got[7]["category"] is None and got[6]["freight"] is None


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_sales_marts(silver):
    assert sorted(_rows(gold.mart_category(silver), "category", "total_sales", "avg_price", "sales_count", "avg_rating")) == [
        ("Eletronicos", 1000.0, 1000.0, 1, 5.0), ("Livros", 100.0, 100.0, 1, 3.0), ("Moveis", 1500.0, 500.0, 3, 4.0)]
    assert sorted(_rows(gold.mart_state(silver), "state", "total_sales", "sales_count", "avg_rating", "avg_freight")) == [
        ("Ba", 400.0, 1, 3.0, 30.0), ("Rj", 400.0, 1, 4.0, 20.0), ("Rs", 700.0, 1, 5.0, 40.0),
        ("Sp", 1000.0, 1, 4.5, 27.5), ("Xx", 150.0, 2, 2.0, 5.0)]
    assert sorted(_rows(gold.mart_monthly(silver), "year_month", "total_sales", "sales_count", "avg_rating")) == [
        ("2021-01", 1000.0, 1, 5.0), ("2021-02", 500.0, 2, 3.0), ("2021-03", 1150.0, 3, 4.0)]
    assert _rows(gold.mart_top_products(silver), "product", "total_sales") == [
        ("Tv Led 4K", 1000.0), ("Mesa", 700.0), ("Cadeira", 400.0), ("Guarda-Roupas", 400.0), ("Livro", 100.0), ("Bola", 50.0)]


def test_geo_mart(silver):
    got = sorted(_rows(gold.mart_geo(silver), "state", "total_sales", "sales_rank", "performance_tier"))
    assert got == [("Ba", 400.0, 3.5, "Baixa"), ("Rj", 400.0, 3.5, "Baixa"), ("Rs", 700.0, 2.0, "Média"),
                   ("Sp", 1000.0, 1.0, "Alta"), ("Xx", 100.0, 5.0, "Baixa")]


def test_kpis(silver):
    k = gold.kpi_dashboard(silver).collect()[0]
    assert (k["total_sales"], k["total_orders"], k["n_states"], k["n_products"], k["n_categories"], k["n_sellers"]) == (
        2650.0, 7, 5, 6, 3, 3)
    assert round(k["avg_ticket"], 4) == 441.6667 and round(k["avg_rating"], 4) == 3.8333 and k["avg_freight"] == 25.0
    assert (k["period_start"], k["period_end"]) == (dt.date(2021, 1, 1), dt.date(2021, 3, 31))
    assert round(k["sales_growth_30d"], 4) == -23.3333 and round(k["orders_growth_30d"], 4) == 33.3333
    assert _rows(gold.kpi_top_states(silver), "state", "sales_share") == [
        ("Sp", 37.74), ("Rs", 26.42), ("Ba", 15.09), ("Rj", 15.09), ("Xx", 5.66)]
    assert _rows(gold.kpi_categories(silver), "category", "sales_share") == [
        ("Moveis", 57.69), ("Eletronicos", 38.46), ("Livros", 3.85)]


def test_refresh_counts(spark, silver):
    lake = storage.Lake.fresh(spark, "worked-gold")
    counts = {r["table_name"]: r["row_count"] for r in gold.refresh_gold(spark, silver, lake).collect()}
    assert counts == {"mart_category": 3, "mart_state": 5, "mart_monthly": 3, "mart_top_products": 6,
                      "mart_geo": 5, "kpi_dashboard": 1, "kpi_top_states": 5, "kpi_categories": 3}
    assert gold.refresh_gold(spark, silver.limit(0), lake).count() == 0
