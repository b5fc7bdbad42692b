"""Near-duplicate documents by the bit distance of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from saleslake.llm.components import connected_components
from saleslake.llm.tables import ROW, Workspace, map_texts, number_rows

SEED = 42
#: Largest list that one task compares. Longer ones are split further, down to lists that cannot exceed this size.
LONGEST_LIST = 1 << 14
BYTES = 8


def fingerprint(text: str, words_per_shingle: int = 3) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(words_per_shingle)), strict=False) if len(words) >= words_per_shingle else [words]
    hashes = np.frombuffer(b"".join([xxh64_digest(b" ".join(s), SEED) for s in shingles]), np.uint8).reshape(-1, BYTES)
    counts = sum(np.unpackbits(hashes[i : i + 65_536], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65_536))
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """Replace ``text`` by its ``fingerprint``, a signed long; a text without words has 0."""
    return map_texts(docs, lambda: lambda texts: {"fingerprint": [fingerprint(t, words_per_shingle) for t in texts]}, "fingerprint long")


def index_masks(max_bits: int) -> list[int]:
    """Sets of byte positions, as bit masks, such that any two fingerprints within ``max_bits`` agree on one set.

    They agree on at least 8 - max_bits whole bytes. The sets are one position
    smaller, chosen greedily until each possible agreement contains one.
    """
    size = BYTES - max_bits
    open_cases = set(combinations(range(BYTES), size))
    sets = []
    while open_cases:
        best = max(combinations(range(BYTES), max(1, size - 1)), key=lambda s: sum(set(s) <= set(case) for case in open_cases))
        open_cases = {case for case in open_cases if not set(best) <= set(case)}
        sets.append(best)
    return [_signed(sum(0xFF << 8 * p for p in own)) for own in sets]


def narrower(mask: int, max_bits: int) -> list[int]:
    """Masks that each add a part of the bits still free: within ``max_bits``, two members of a list agree on one part."""
    free = [b for b in range(64) if not mask >> b & 1]
    parts = [free[i * len(free) // (max_bits + 1) : (i + 1) * len(free) // (max_bits + 1)] for i in range(max_bits + 1)]
    return [_signed(mask & (1 << 64) - 1 | sum(1 << b for b in part)) for part in parts]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def tree_of_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all members of one index list that are connected by steps of at most ``max_bits``.

    Positions with equal bytes are tallied first. Only pairs with the least
    number that close fingerprints must share have their bits compared. A
    member leaves the list when it is reached, so there are fewer links than
    members.
    """
    rest, links = values, []
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            current = reached.pop()
            differing = rest ^ np.int64(current)
            shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = shared >= BYTES - max_bits
            near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= max_bits
            found = rest[near].tolist()
            links += [(current, other) for other in found]
            reached += found
            rest = rest[~near]
    return links


def near_links(distinct: DataFrame, work: Workspace, max_bits: int, longest_list: int = LONGEST_LIST) -> DataFrame:
    """Links (a, b) between the distinct ``fingerprint`` values, enough to connect all that are within ``max_bits``.

    The inverted index lists fingerprints by what they hold at certain byte
    positions; single positions would list a 256th of the corpus each, so
    several are taken together. A list over ``longest_list`` is split by
    further bits until none is left, which loses no pair; below eight members
    that would not end.
    """
    longest_list = max(longest_list, 8)
    entries = distinct.select("fingerprint", F.explode(F.array(*map(F.lit, index_masks(max_bits)))).alias("mask"))
    found = []

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for own in batch.column("members") for link in tree_of_links(own.values.to_numpy().copy(), max_bits)]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    while True:
        entries = entries.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = work.store(entries.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        listed = work.store(entries.join(sizes, ["mask", "value"]))
        lists = listed.where(F.col("n") <= longest_list).groupBy("mask", "value").agg(F.collect_list("fingerprint").alias("members"))
        found.append(work.store(lists.select("members").mapInArrow(connect, "a long, b long")))
        masks = [r["mask"] for r in sizes.where(F.col("n") > longest_list).select("mask").distinct().collect()]  # at most a few hundred masks exist
        if not masks:
            break
        finer = F.create_map(*[c for m in masks for c in (F.lit(m), F.array(*map(F.lit, narrower(m, max_bits))))])
        entries = listed.where(F.col("n") > longest_list).select("fingerprint", F.explode(finer[F.col("mask")]).alias("mask"))
    links = found[0]
    for more in found[1:]:
        links = links.unionAll(more)
    return links


def fingerprint_groups(prints: DataFrame, work: Workspace, max_bits: int, longest_list: int = LONGEST_LIST) -> DataFrame:
    """For each distinct ``fingerprint`` that is linked to others, the ``root`` it shares with all it can reach."""
    distinct = work.store(prints.select("fingerprint").distinct())
    return connected_components(near_links(distinct, work, max_bits, longest_list)).select(F.col("node").alias("fingerprint"), "root")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3, longest_list: int = LONGEST_LIST) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_bits`` differing bits.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 lowercase hex
    digits) and ``component_id``, the smallest doc_id it can reach, itself
    included. A null text counts as empty; texts without words share the
    fingerprint zero. Repeated rows and rows without doc_id belong to the group
    of their fingerprint; a group without any doc_id has none. No documents
    give no rows; other columns are ignored.
    """
    work = Workspace(docs.sparkSession)
    prints = work.store(fingerprints(docs.select("doc_id", "text"), words_per_shingle))
    grouped = _rooted(prints, fingerprint_groups(prints, work, max_bits, longest_list))
    smallest = work.store(grouped.groupBy("root").agg(F.min("doc_id").alias("component_id")))  # stored, so that the join can split a large group
    return grouped.join(smallest, "root").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest doc_id, with all its columns."""
    work = Workspace(docs.sparkSession)
    rows = work.store(number_rows(docs))
    prints = work.store(fingerprints(rows.select(ROW, "doc_id", "text"), words_per_shingle))
    grouped = _rooted(prints, fingerprint_groups(prints, work, max_bits))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)).alias("first")
    kept = grouped.groupBy("root").agg(first).select(F.col(f"first.{ROW}").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)


def _rooted(prints: DataFrame, groups: DataFrame) -> DataFrame:
    """``prints`` with each row's ``root``: its own fingerprint where nothing else is near."""
    root: Column = F.coalesce("root", "fingerprint")
    return prints.join(groups, "fingerprint", "left").withColumn("root", root)
