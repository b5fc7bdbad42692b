"""Packing documents into token sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from saleslake.llm.tables import Memo, Workspace

#: What the tokenizer treats apart in any text: contractions, letters, single digits, other signs.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordTokenizer:
    """Token ids of texts under a tokenizer that drops white space, with each distinct word encoded once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = Tokenizer.from_file(path)
        self._words, self._pieces = Memo(self._encode_word), Memo(self._ask_library, 400_000)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [self._words.join(self._split(text)) for text in texts]

    @staticmethod
    def _split(text: str) -> list[str]:
        """Words between spaces, in lower case where that changes neither how accents combine nor what is a special token."""
        lower = text.lower()
        if "<|" not in text and "Σ" not in text and is_normalized("NFC", text) and is_normalized("NFC", lower):
            text = lower
        return text.replace("\n", " ").split(" ")

    def _encode_word(self, word: str) -> bytes:
        if word.isascii() and "<|" not in word:
            return self._pieces.join(PIECES.findall(word.lower()))
        return self._ask_library(word)

    def _ask_library(self, word: str) -> bytes:
        return np.array(self._library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def load(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    return WordTokenizer(path)


def cut_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int, keep_ids: bool) -> DataFrame:
    """One row per piece of at most ``max_tokens`` ids, with its place among the task's pieces of that length."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length int, ids_crc32 long, doc_tokens long, task int, place long" + ", ids binary" * keep_ids
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = load(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(max_tokens + 1, np.int64)
        for batch in batches:
            rows = defaultdict(list)
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(texts), strict=True):
                ids += end
                for at in range(0, len(ids), 4 * max_tokens):
                    piece = ids[at : at + 4 * max_tokens]
                    length = len(piece) // 4
                    row = {"doc_id": doc_id, "start": at // 4, "length": length, "ids_crc32": zlib.crc32(piece), "doc_tokens": len(ids) // 4, "task": task, "place": int(seen[length])}
                    seen[length] += 1
                    for name, value in (row | {"ids": piece} if keep_ids else row).items():
                        rows[name].append(value)
            if rows:
                types = {"doc_id": batch.schema.field("doc_id").type, "length": pa.int32(), "task": pa.int32(), "ids": pa.binary()}
                yield pa.RecordBatch.from_pydict({k: pa.array(v, types.get(k, pa.int64())) for k, v in rows.items()})

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def packing_patterns(histogram: dict[int, int], max_tokens: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Shortest-pack-first packing of a length histogram, as (packs, [(length, copies), ...]) patterns.

    Lengths are placed from the longest to the shortest, each piece into the
    pack with the most room. Packs with the same content are one pattern with a
    count, so the work depends on the number of lengths, not of pieces.
    """
    by_room: dict[int, list[tuple[int, tuple[tuple[int, int], ...]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in by_room.items() if packs), default=0)
            if room < length:
                break
            packs, content = by_room[room].pop()
            each = min(room // length, max(1, left // packs))
            used = min(packs, left)
            if used < packs:
                by_room[room].append((packs - used, content))
            # the packs next in line keep their turn: take several pieces only while this pack stays the emptiest
            others = max((r for r, rest in by_room.items() if rest), default=0)
            while each > 1 and room - (each - 1) * length < others:
                each -= 1
            by_room[room - each * length].append((used, (*content, (length, each))))
            left -= used * each
        if left:
            fill = max_tokens // length
            full, rest = divmod(left, fill)
            if full:
                by_room[max_tokens - fill * length].append((full, ((length, fill),)))
            if rest:
                by_room[max_tokens - rest * length].append((1, ((length, rest),)))
    return [(packs, list(content)) for own in by_room.values() for packs, content in own]


def _slots(patterns: list[tuple[int, list[tuple[int, int]]]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, by their rank: one row per length and pattern, sorted by length and first rank."""
    given: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for packs, content in patterns:
        offset = 0
        for length, copies in content:
            rows.append((length, given[length], sequence, copies, offset))
            given[length] += packs * copies
            offset += length * copies
        sequence += packs
    return dict(zip(("length", "rank", "sequence", "copies", "offset"), np.array(sorted(rows), np.int64).reshape(-1, 5).T, strict=True))


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 4096, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``max_tokens`` ids with little padding.

    A document's ids are those of its text, then ``end_id``. Documents longer
    than a sequence are cut at its multiples; no id is lost or repeated.
    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence; with ``keep_ids`` also the ids. A null or empty
    text still has its end id; repeated rows and null ids are packed like any
    other; no documents give no rows. Only ``doc_id`` and ``text`` are read.

    The histogram and the patterns are bounded by ``max_tokens``, however many
    documents there are. A piece's rank among those of its length is its place
    within its task plus the counts of the tasks before.
    """
    spark = docs.sparkSession
    pieces = Workspace(spark).store(cut_documents(docs, tokenizer_path, max_tokens, end_id, keep_ids))
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast(_slots(packing_patterns(histogram, max_tokens)))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pieces.join(counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), ["length", "task"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = slots.value
        keys = table["length"] << 48 | table["rank"]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "rank"))
            slot = np.searchsorted(keys, length << 48 | rank, "right") - 1
            pack, copy = np.divmod(rank - table["rank"][slot], table["copies"][slot])
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(table["sequence"][slot] + pack), pa.array(table["offset"][slot] + copy * length)], names=[*kept, "sequence_id", "offset"])

    columns = ["doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", *["ids"] * keep_ids]
    ranked = ranked.select(*columns, (F.col("place") + F.col("before")).alias("rank"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_sequences(pieces: DataFrame, max_tokens: int = 4096, pad_id: int = 0) -> DataFrame:
    """The sequences themselves, from pieces packed with ``keep_ids``, as little-endian 32-bit ids.

    They are padded to ``max_tokens``, except those whose length is a power of two.
    """
    own = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.concat_ws("", F.transform(own, lambda p: F.hex(p["ids"])))
    pad = np.array([pad_id], "<u4").tobytes().hex().upper()
    size = F.when(F.bit_count(F.sum("length")) == 1, 8 * F.sum("length")).otherwise(8 * max_tokens).cast("int")
    return pieces.groupBy("sequence_id").agg(F.unhex(F.rpad(joined, size, pad)).alias("ids"))
