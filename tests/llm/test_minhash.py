"""Similar documents against a comparison of all pairs."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from saleslake.llm.minhash import similar_documents

SCHEMA = "doc_id long, text string"


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())


def components(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            old, new = max(root[i], root[j]), min(root[i], root[j])
            root = [new if r == old else r for r in root]
    return root


def invented_texts(groups=12, size=12):
    """Texts that drift away from their group's first one, so that many pairs lie near the limit."""
    rng, words = random.Random(4), [f"w{i}" for i in range(5000)]
    texts = [None, "", " \n", "One two", "one TWO", "É a", "é a"]
    for _ in range(groups):
        text = rng.choices(words, k=rng.randrange(60, 200))
        for _ in range(size):
            texts.append(" ".join(text))
            for _ in range(rng.randrange(1, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
    return texts


@pytest.mark.parametrize("limits", [{}, {"longest_list": 4, "largest_group": 1 << 13}])
def test_finds_every_link(spark, limits):
    texts = invented_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("n_shingles", F.lit("x")).repartition(3)
    rows = {r["doc_id"]: r for r in similar_documents(docs, **limits).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == components(texts)
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows.values())


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(5, "a b c d e"), (5, "a b c d e"), (None, "A b c d e"), (None, None)], SCHEMA)
    rows = sorted(map(tuple, similar_documents(docs).collect()), key=str)
    assert rows == [(5, 2, 5, True), (5, 2, 5, True), (None, 0, None, False), (None, 2, 5, False)]
    assert similar_documents(docs.limit(0)).count() == 0
