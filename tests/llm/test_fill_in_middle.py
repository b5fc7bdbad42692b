"""Fill-in-the-middle against a plain version over code points."""

import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from saleslake.llm.fill_in_middle import CharacterIndex, fill_in_middle, restore

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Invented texts with white space, marks and characters of one to four bytes.
TEXTS = [None, "", " ", "a", " a\n", "é", "日本 語　x 😀\x85 z ", "one <S> two", "ü" * 500 + " end", "plain words in a row " * 40, "\x1c a\x0b\x0c b", "<P", "S> <M"]


def expected(text, doc_id, by):
    units = UNIT.findall(text) if by == "words" else list(text)
    draw = sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(draw[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("by", ["words", "characters"])
def test_equals_the_plain_version(spark, by):
    texts = TEXTS * 12
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("output", F.lit(1))
    rows = {r["doc_id"]: r for r in fill_in_middle(docs, by=by).collect()}
    assert {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(t or "" for t in texts):
        assert tuple(rows[i])[1:] == expected(text, i, by)
        assert restore(rows[i]["output"].encode(), rows[i]["form"]).decode() == text


def test_digests_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (None, "é ü")], "doc_id int, text string")
    rows = fill_in_middle(docs, rate=100, digests=True).orderBy("doc_id").collect()
    assert rows[1] == rows[2] and rows[0]["doc_id"] is None
    assert rows[0]["restored_sha256"] == sha256("é ü".encode()).hexdigest() != rows[0]["output_sha256"]
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_positions_convert_both_ways():
    text = "aé日😀b" * 3
    index = CharacterIndex(text.encode())
    for i in range(len(text) + 1):
        position = len(text[:i].encode())
        assert (index.to_chars(position), index.to_bytes(i)) == (i, position)
