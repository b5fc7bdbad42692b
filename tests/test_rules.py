"""Edge cases of the column rules and the measures, on small invented rows."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saleslake.functions.dates import date_ok, parse_dmy
from saleslake.functions.numeric import round_half_even, to_number
from saleslake.functions.text import clean_text, title_case
from saleslake.operators.measures import average_rank, equal_width_tiers, share_of_total, top_k
from saleslake.plans import analytics, gold
from saleslake.schema import SILVER_SCHEMA
from saleslake.sources.payloads import validate_payloads


def col_of(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_case_and_strip(spark):
    values = ["cartao_credito", "d'água", "3d2x", "tv led 4k", " sp", "\tmesa ", "   ", None, "GUARDA-ROUPAS", "\x1cx\x1f"]
    assert col_of(spark, values, clean_text) == [
        "Cartao_Credito", "D'Água", "3D2X", "Tv Led 4K", "Sp", "Mesa", "", None, "Guarda-Roupas", "X"]


def test_numbers(spark):
    values = [" 2.5 ", "1e3", "1,5", "1d", "NaN", "inf", "-.5", "+7", "0x1p3", "R$ 10.00", "", None, "1e999", "5."]
    assert col_of(spark, values, to_number) == [2.5, 1000.0, None, None, None, None, -0.5, 7.0, None, None, None, None, None, 5.0]


def test_a_number_is_parsed_once(spark):
    df = spark.range(3).select(F.col("id").cast("string").alias("v")).select(to_number(F.col("v")).alias("n"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("rlike") == 1, plan


def test_title_case_does_not_depend_on_other_letters_in_the_text(spark):
    every = [f"{a}{chr(i)}{b}" for i in range(1, 256) for a, b in (("", ""), ("aB", "cD"), ("1", "É_é"), ("x ", " Y"))]
    texts = [*every, "a\0 b", "\0 cD", "ñANDÚ\tmeSA\nx", ""]
    beside_others = col_of(spark, texts, lambda c: title_case(F.concat(c, F.lit(" ж"))))
    assert [t + " Ж" for t in col_of(spark, texts, title_case)] == beside_others


def test_dates(spark):
    values = ["1/2/2021", "01/02/2021", "", None, "31/02/2024", "2024-03-05", "05-03-2024", " 1/2/2021", "001/02/2021"]
    assert col_of(spark, values, parse_dmy) == [dt.date(2021, 2, 1), dt.date(2021, 2, 1), None, None, None, None, None, None, None]
    assert col_of(spark, values, date_ok) == [True, True, True, True, False, False, False, False, False]


def test_round_half_even(spark):
    assert col_of(spark, [0.125, 1.015, 2.665, 2.5, -0.125], lambda c: round_half_even(c, 2), "double") == [
        0.12, 1.01, 2.66, 2.5, -0.12]


def test_payload_validity(spark):
    # Invented response bodies, including deliberately broken ones.
    bodies = ['[{"a": 1}]', "[]", "{}", "null", "", None, "[1,2", "<html>x</html>", '[1] [2]', "[1],[2]",
              "[NaN]", "['a']", ' \n [null, "s", 3, [1]] \n', '[{"Pre\\u00e7o": 1}]']
    rows = [(i, f"u{i}", dt.datetime(2024, 7, 1), 200, b) for i, b in enumerate(bodies)] + [
        (99, "u99", dt.datetime(2024, 7, 1), 500, "[1]")]
    df = spark.createDataFrame(rows, "payload_id long, url string, fetched_at timestamp_ntz, status int, body string")
    got = {r["payload_id"]: (r["valid"], r["elements"]) for r in validate_payloads(df).collect()}
    assert got == {0: (True, 1), 1: (False, None), 2: (False, None), 3: (False, None), 4: (False, None),
                   5: (False, None), 6: (False, None), 7: (False, None), 8: (False, None), 9: (False, None),
                   10: (False, None), 11: (False, None), 12: (True, 4), 13: (True, 1), 99: (False, None)}


def silver_of(spark, rows):
    """Silver rows from (state, category, product, seller, price, date) tuples; other columns NULL."""
    full = []
    for i, (state, category, product, seller, price, d) in enumerate(rows):
        full.append((product, category, price, None, d, seller, state, None, None, None, None, None, i,
                     dt.datetime(2024, 7, 1, 6), False, "Outros", None))
    return spark.createDataFrame(full, SILVER_SCHEMA)


def test_tiers_equal_totals_and_one_state(spark):
    one = spark.createDataFrame([("a", 5.0)], "k string, v double")
    assert [r["tier"] for r in equal_width_tiers(one, "v").collect()] == ["Média"]
    same = spark.createDataFrame([("a", 5.0), ("b", 5.0)], "k string, v double")
    assert {r["tier"] for r in equal_width_tiers(same, "v").collect()} == {"Média"}
    edges = spark.createDataFrame([("a", 100.0), ("b", 400.0), ("c", 700.0), ("d", 1000.0)], "k string, v double")
    assert {r["k"]: r["tier"] for r in equal_width_tiers(edges, "v").collect()} == {
        "a": "Baixa", "b": "Baixa", "c": "Média", "d": "Alta"}


def test_top_states_share_before_cut(spark):
    rows = [(f"S{i:02d}", "c", "p", "s", float(10 + i), dt.date(2024, 1, 1)) for i in range(12)]
    top = gold.kpi_top_states(silver_of(spark, rows)).collect()
    assert len(top) == 10 and sum(r["sales_share"] for r in top) < 100
    assert [r["state"] for r in top] == [f"S{i:02d}" for i in range(11, 1, -1)]


def test_top_k_ties_take_smaller_key(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 9.0)], "k string, v double")
    assert [r["k"] for r in top_k(df, "v", "k", 2).collect()] == ["c", "a"]


def test_growth_nulls(spark):
    recent_only = silver_of(spark, [("A", "c", "p", "s", 10.0, dt.date(2024, 6, 1)), ("A", "c", "p", "s", 5.0, dt.date(2024, 6, 20))])
    k = gold.kpi_dashboard(recent_only).collect()[0]
    assert k["sales_growth_30d"] is None and k["orders_growth_30d"] is None
    zero_prior = silver_of(spark, [("A", "c", "p", "s", None, dt.date(2024, 1, 1)), ("A", "c", "p", "s", 5.0, dt.date(2024, 6, 20))])
    k = gold.kpi_dashboard(zero_prior).collect()[0]
    assert k["sales_growth_30d"] is None and k["orders_growth_30d"] == 0.0
    null_date = silver_of(spark, [("A", "c", "p", "s", 1.0, None), ("A", "c", "p", "s", 2.0, dt.date(2024, 6, 20))])
    periods = {r["bronze_id"]: r["period"] for r in analytics.split_recent_prior(null_date).collect()}
    assert periods == {0: None, 1: "recent"}


def test_all_null_prices_and_null_keys(spark):
    rows = [("A", None, "p", "s", None, dt.date(2024, 6, 1)), (None, "c", "p", "s", 3.0, None)]
    s = silver_of(spark, rows)
    state = {r["state"]: (r["total_sales"], r["sales_count"]) for r in gold.mart_state(s).collect()}
    assert state == {"A": (0.0, 0)}
    months = {r["year_month"]: r["total_sales"] for r in gold.mart_monthly(s).collect()}
    assert months == {"2024-06": 0.0, "NaT": 3.0}
    assert gold.mart_category(s).collect()[0]["avg_price"] == 3.0
    assert gold.kpi_dashboard(s.limit(0)).count() == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=40))
def test_average_rank_laws(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "k long, v double")
    ranks = {r["k"]: r["rank"] for r in average_rank(df, "v", "rank", buckets=4).collect()}
    n = len(values)
    assert sum(ranks.values()) == pytest.approx(n * (n + 1) / 2)
    for i, v in enumerate(values):
        greater = sum(1 for w in values if w > v)
        ties = sum(1 for w in values if w == v)
        assert ranks[i] == pytest.approx(greater + (ties + 1) / 2)


def test_share_of_zero_total_is_null(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 0.0)], "k string, v double")
    assert {r["share"] for r in share_of_total(df, "v").collect()} == {None}


def test_repeated_keys_keep_the_last_value(spark):
    from saleslake.sources.documents import flatten_documents

    # Invented documents: one repeats a key, one is not JSON at all.
    docs = [(1, '{"Produto": "a", "Produto": "b"}', dt.date(2024, 7, 1)), (2, "{bad", dt.date(2024, 7, 1))]
    df = spark.createDataFrame(docs, "id long, data string, partition_date date")
    got = {r["id"]: r["product"] for r in flatten_documents(df).collect()}
    assert got == {1: "b", 2: None}


def test_average_rank_many_ranges(spark):
    import random

    rng = random.Random(7)
    values = [float(rng.randint(0, 120)) for _ in range(600)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v double")
    ranks = {r["k"]: r["rank"] for r in average_rank(df, "v", "rank", buckets=16).collect()}
    for i, v in enumerate(values):
        greater = sum(1 for w in values if w > v)
        ties = sum(1 for w in values if w == v)
        assert ranks[i] == greater + (ties + 1) / 2


def test_merge_newest(spark):
    from saleslake.operators.cleaning import merge_newest

    schema = "product string, purchase_date date, seller string, load_day date, bronze_id long, v string"
    d = dt.date
    stored = spark.createDataFrame(
        [
            ("a", d(2024, 1, 1), None, d(2024, 6, 10), 10, "old a"),
            (None, None, "s", d(2024, 6, 12), 20, "newer than incoming"),
            ("c", d(2024, 1, 3), "s", d(2024, 6, 11), 30, "same row again"),
            ("d", d(2024, 1, 4), "s", d(2024, 6, 1), 40, "untouched"),
        ],
        schema,
    )
    incoming = spark.createDataFrame(
        [
            ("a", d(2024, 1, 1), None, d(2024, 6, 11), 11, "new a"),
            (None, None, "s", d(2024, 6, 11), 21, "late day loses"),
            ("c", d(2024, 1, 3), "s", d(2024, 6, 11), 30, "same row again"),
            ("e", d(2024, 1, 5), "s", d(2024, 6, 11), 50, "new key"),
        ],
        schema,
    )
    got = sorted(r["v"] for r in merge_newest(stored, incoming).collect())
    assert got == ["new a", "new key", "newer than incoming", "same row again", "untouched"]


def test_extra_field_paths_at_any_depth(spark):
    from saleslake.sources.documents import discover_extra_fields

    # Invented documents exercising every path rule, plus a non-object and broken JSON.
    docs = [
        '{"Produto": "a", "Cupom": {"codigo": "X", "regra": {"tipo": {"nivel": 1}}}}',
        '{"Cupom": {}, "Tags": [1, {"a": 1}], "Origem": null}',
        '{"Preço": {"valor": 10, "moeda": {}}, "Produto": null}',
        '[{"Cupom": {"codigo": "Y"}}]',
        '{"Cupom": {"codigo": "Z"}',
    ]
    df = spark.createDataFrame([(i, d, dt.date(2024, 7, 1)) for i, d in enumerate(docs)], "id long, data string, partition_date date")
    got = {r["field"]: r["rows"] for r in discover_extra_fields(df).collect()}
    assert got == {
        "Cupom.codigo": 1,
        "Cupom.regra.tipo.nivel": 1,
        "Cupom": 1,
        "Tags": 1,
        "Origem": 1,
        "Preço.valor": 1,
        "Preço.moeda": 1,
    }


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="abcÇçãÉé' -_4\t XYZ", max_size=12), min_size=1, max_size=15))
def test_clean_text_laws(spark, texts):
    from tests import brute

    df = spark.createDataFrame([(t,) for t in texts], "v string")
    once = [r[0] for r in df.select(clean_text(F.col("v"))).collect()]
    assert once == [brute.clean(t) for t in texts]
    twice = [r[0] for r in spark.createDataFrame([(t,) for t in once], "v string").select(clean_text(F.col("v"))).collect()]
    assert twice == once
    upper = [r[0] for r in spark.createDataFrame([(t.upper(),) for t in texts], "v string").select(clean_text(F.col("v"))).collect()]
    assert upper == once


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.,eE+- xnaNfid$R", max_size=10), min_size=1, max_size=20))
def test_numbers_match_the_plain_rule(spark, texts):
    from tests import brute

    got = col_of(spark, texts, to_number)
    for t, g in zip(texts, got):
        want = brute.number(t)
        assert (g is None and want is None) or g == want, (t, g, want)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="0123456789/- ", min_size=0, max_size=11), min_size=1, max_size=20))
def test_dates_match_the_plain_rule(spark, texts):
    from tests import brute

    dates = col_of(spark, texts, parse_dmy)
    oks = col_of(spark, texts, date_ok)
    for t, d, ok in zip(texts, dates, oks):
        assert (d, ok) == brute.parse_date(t), t


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["sp", " SP ", "Rj", "\txx", "ba", "N/A", "", None]),
            st.one_of(st.none(), st.floats(min_value=-60, max_value=20)),
            st.one_of(st.none(), st.floats(min_value=-90, max_value=0)),
        ),
        min_size=1,
        max_size=12,
    )
)
def test_region_and_repair_laws(spark, rows):
    from saleslake.operators.geo import lookup_region, repair_coordinates

    df = spark.createDataFrame(rows, "state string, lat double, lon double").withColumn("state", clean_text(F.col("state")))
    regions = [r["region"] for r in lookup_region(df).collect()]
    padded = df.withColumn("state", F.concat(F.lit(" "), F.lower(F.col("state")), F.lit("\t")))
    assert regions == [r["region"] for r in lookup_region(padded.withColumn("state", clean_text(F.col("state")))).collect()]
    assert None not in regions
    once = repair_coordinates(df).select("state", "lat", "lon")
    twice = repair_coordinates(once)
    assert [tuple(r) for r in once.collect()] == [(r["state"], r["lat"], r["lon"]) for r in twice.collect()]
    assert not any(r["coords_approximate"] for r in twice.collect())
