"""Groups of documents that share most of their shingles, by MinHash with tensored banding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_digest

from saleslake.llm.components import connected_components
from saleslake.llm.tables import ROW, Workspace, map_texts, number_rows

SEED = 42
#: A sub-key joins three minhashes; each of two collections has 14. A table's key is a pair of sub-keys, one of each
#: collection, so 84 minhashes serve 196 tables. Texts with a similarity of 0.8 share none in one case of 10,000.
JOINED, SUBKEYS = 3, 14
HALF = JOINED * SUBKEYS
HASHES = 2 * HALF
#: Equal minhashes that make two texts worth comparing (with a similarity of 0.8, fewer are equal once in a million), and
#: those that make them as good as copies.
ALIKE, CLOSE = 50, 76
#: Largest list that one task compares, and largest group whose sets one task holds, in bytes. Larger ones take another way.
LONGEST_LIST = 1 << 12
LARGEST_GROUP = 1 << 25
#: Sets that all tasks compare theirs with at a time: at most so many, and so many bytes unless one alone has more.
LEADERS, LEADER_BYTES = 1 << 12, 1 << 25

_numbers = np.random.default_rng(SEED)
FACTORS = _numbers.integers(1 << 63, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _numbers.integers(1 << 63, size=HASHES, dtype=np.uint64)


def shingle_set(text: str, words_per_shingle: int = 4) -> np.ndarray:
    """Sorted XXH64 hashes of the distinct shingles; a text with fewer words is one shingle, one without words has none."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    shingles = zip(*(words[i:] for i in range(words_per_shingle)), strict=False) if len(words) >= words_per_shingle else [words]
    return np.unique(np.frombuffer(b"".join([xxh64_digest(b" ".join(s), SEED) for s in shingles]), np.uint64))


def minhashes(own: np.ndarray) -> np.ndarray:
    least = [(own[i : i + 4096, None] * FACTORS + OFFSETS).min(axis=0) for i in range(0, len(own), 4096)]
    return np.min(least, axis=0)


def signatures(texts: list[str], words_per_shingle: int) -> dict:
    """Set sizes, digests, the first collection's sub-keys, and one byte of each minhash."""
    sets = [shingle_set(t, words_per_shingle) for t in texts]
    hashes = np.array([minhashes(s) if len(s) else np.zeros(HASHES, np.uint64) for s in sets]).reshape(-1, HASHES)
    joined = (hashes[:, :HALF].reshape(-1, SUBKEYS, JOINED) * FACTORS[:HALF].reshape(SUBKEYS, JOINED)).sum(axis=2)
    return {
        "n_shingles": [len(s) for s in sets],
        "digest": [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
        "keys": [k.tobytes() for k in joined],
        "sketch": [s.tobytes() for s in (hashes >> np.uint64(24)).astype(np.uint8)],
    }


# --- candidates


def alike(sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which texts share a sub-key of the second collection, and enough minhashes in all, with ``other``."""
    equal = sketches == other
    return equal[:, HALF:].reshape(-1, SUBKEYS, JOINED).all(axis=2).any(axis=1) & (equal.sum(axis=1) >= ALIKE)


def whole_runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables made of whole runs of equal ``column`` from sorted batches, with the place where each run starts."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        values = table.column(column).to_numpy()
        starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
        if len(starts) > 1:
            yield table.slice(0, int(starts[-1])), starts[:-1]
            table = table.slice(int(starts[-1]))
        rest = table
    if rest is not None and len(rest):
        yield rest, np.array([0])


def _links(a: np.ndarray | list, b: np.ndarray | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def connect_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the texts of each list that are connected by steps between texts worth comparing."""
    for table, starts in whole_runs(batches, "key"):
        rows = table.column("rep").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, HASHES)
        ends = np.append(starts[1:], len(rows))
        first = np.repeat(starts, ends - starts)
        near = alike(sketches, sketches[first])
        near[starts] = True
        yield _links(rows[near], rows[first[near]])
        for i in np.flatnonzero(~np.logical_and.reduceat(near, starts)):  # lists with more than one group
            own, seen = slice(starts[i], ends[i]), near[starts[i] : ends[i]]
            reached, rest, left = sketches[own][seen], sketches[own][~seen], rows[own][~seen]
            names = rows[own][seen]
            while len(left):
                while len(reached) and len(left):
                    found = alike(rest, reached[-1])
                    yield _links(left[found], [int(names[-1])] * int(found.sum()))
                    reached, names = np.vstack([reached[:-1], rest[found]]), np.append(names[:-1], left[found])
                    rest, left = rest[~found], left[~found]
                reached, names, rest, left = rest[:1], left[:1], rest[1:], left[1:]


def candidate_links(reps: DataFrame, work: Workspace, longest_list: int = LONGEST_LIST) -> DataFrame:
    """Links (a, b) that connect all texts (``rep``, ``keys``, ``sketch``) worth comparing.

    Texts are first listed by the sub-keys of one collection, which leaves most
    of them alone; within a list those of the other collection are compared, so
    the tables of all pairs never need to be written. A list over
    ``longest_list`` is split by the other collection, then by further
    minhashes. Before that all its members are compared with one of them, and
    those close to it leave the list: what is similar to them is still
    connected, through that one.
    """
    keys = F.transform(F.sequence(F.lit(0), F.lit(SUBKEYS - 1)), lambda i: F.xxhash64(i, F.substring("keys", i * 8 + 1, F.lit(8))))
    sketches = reps.select("rep", "sketch")
    entries, found, depth = reps.select("rep", F.explode(keys).alias("key")), [], 0
    while True:
        sizes = work.store(entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))

        def listed(condition: Column) -> DataFrame:
            # Only ids are matched with the lists, which grow with the corpus; sketches follow for the few that are listed.
            return entries.join(sizes.where(condition).select("key").hint("merge"), "key").join(sketches.hint("merge"), "rep")

        short = listed(F.col("n") <= longest_list).repartition("key").sortWithinPartitions("key")
        found.append(work.store(short.select("key", "rep", "sketch").mapInArrow(connect_lists, "a long, b long").where("a <> b").distinct()))
        if sizes.where(F.col("n") > longest_list).isEmpty():
            return reduce(DataFrame.unionAll, found)
        depth += 1
        long = work.store(listed(F.col("n") > longest_list))
        leaders = work.store(long.groupBy("key").agg(F.min_by(F.struct("rep", "sketch"), F.xxhash64("rep", "key")).alias("leader")))
        compared = work.store(long.join(leaders, "key").select("key", "rep", "sketch", F.col("leader.rep").alias("lead"), F.col("leader.sketch").alias("other")).mapInArrow(_equal_minhashes, "key long, rep long, sketch binary, lead long, equal int"))
        found.append(compared.where((F.col("equal") >= ALIKE) & (F.col("rep") != F.col("lead"))).select(F.col("rep").alias("a"), F.col("lead").alias("b")))
        places = [[(HALF + JOINED * t + i * (2 * depth - 1)) % HASHES + 1 for i in range(JOINED)] for t in range(SUBKEYS)]
        finer = [F.xxhash64("key", F.lit(t), F.concat(*(F.substring("sketch", p, 1) for p in own))) for t, own in enumerate(places)]
        entries = compared.where((F.col("equal") < CLOSE) & (F.col("rep") != F.col("lead"))).select("rep", F.explode(F.array(*finer)).alias("key"))


def _equal_minhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, HASHES) for c in ("sketch", "other"))
        equal = (own == other).sum(axis=1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "rep", "sketch", "lead")), pa.array(equal)], names=["key", "rep", "sketch", "lead", "equal"])


# --- verification


def is_similar(shared: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (size + sizes - shared)


def connect_sets(rows: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all texts that are connected by steps between similar ones, by their full sets.

    A text leaves when it is reached, so each is linked once.
    """
    sizes, links = np.array([len(s) for s in sets]), []
    left = np.ones(len(sets), bool)
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    for start in range(len(sets)):
        reached = [start] if left[start] else []
        left[start] = False
        while reached and left.any():
            current = reached.pop()
            own = sets[current]
            hits = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            shared = np.bincount(owners[hits], minlength=len(sets))
            found = np.flatnonzero(left & is_similar(shared, sizes[current], sizes, percent)).tolist()
            if found:
                links += [(rows[current], rows[f]) for f in found]
                reached += found
                left[found] = False
                stay = left[owners]
                values, owners = values[stay], owners[stay]
    return links


def large_group_links(sets: DataFrame, work: Workspace, percent: int, leaders: int = LEADERS) -> DataFrame:
    """``connect_sets`` for groups (``block``) of any size, which no task holds.

    Some texts, the leaders, are sent to all tasks and compared with every text.
    A pair is settled once either was a leader or both are connected. So the
    next leaders come only from outside the largest connected part of each
    group, until nobody is left there.
    """
    found, open_texts, served = [], sets, None
    while True:
        sizes = open_texts.select("rep", F.length("hashes").alias("size")).orderBy(F.xxhash64("rep")).limit(leaders).collect()
        taken = np.cumsum([r["size"] for r in sizes]) <= LEADER_BYTES
        names = [r["rep"] for r, fits in zip(sizes, [True, *taken[1:]], strict=True) if fits]
        chosen = open_texts.sparkSession.createDataFrame([(n,) for n in names], "rep long")
        own = [(r["rep"], np.frombuffer(r["hashes"], np.uint64)) for r in sets.join(F.broadcast(chosen), "rep").select("rep", "hashes").collect()]
        found.append(work.store(sets.select("rep", "hashes").mapInArrow(_comparing(own, percent), "a long, b long")))
        served = chosen if served is None else served.unionAll(chosen)
        roots = connected_components(reduce(DataFrame.unionAll, found)).select(F.col("node").alias("rep"), "root")
        parts = work.store(sets.select("block", "rep").join(roots, "rep", "left").select("block", "rep", F.coalesce("root", "rep").alias("root")))
        largest = parts.groupBy("block", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("block").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
        outside = parts.join(largest, "block").where("root <> largest").select("rep").join(served, "rep", "left_anti")
        open_texts = work.store(sets.join(outside, "rep", "left_semi"))
        if open_texts.isEmpty():
            return reduce(DataFrame.unionAll, found)


def _comparing(leaders: list[tuple[int, np.ndarray]], percent: int):
    """A function for ``mapInArrow`` that links texts to similar leaders, and leaders to each other that share such a text."""
    names, sizes = np.array([n for n, _ in leaders]), np.array([len(s) for _, s in leaders])
    values, owners = np.concatenate([s for _, s in leaders]), np.repeat(np.arange(len(leaders)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.arange(len(names))  # leaders that this task has connected have the same number
        for batch in batches:
            links = []
            for rep, raw in zip(batch.column("rep").to_pylist(), batch.column("hashes").to_pylist(), strict=True):
                own = np.frombuffer(raw, np.uint64)
                low, high = np.searchsorted(values, own), np.searchsorted(values, own, "right")
                count = high - low
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                shared = np.bincount(owners[at], minlength=len(names))
                parts = np.unique(part[is_similar(shared, len(own), sizes, percent)])
                links += [(rep, int(names[p])) for p in parts[:1] if names[p] != rep] + [(int(names[parts[0]]), int(names[p])) for p in parts[1:]]
                if len(parts) > 1:
                    part[np.isin(part, parts)] = parts[0]
            yield _links([a for a, _ in links], [b for _, b in links])

    return compare


def similar_links(sets: DataFrame, work: Workspace, percent: int, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Links that connect all similar texts of each group (``block``), confirmed on their full sets (``hashes``)."""
    large = work.store(sets.groupBy("block").agg(F.sum(F.length("hashes")).alias("size")).where(F.col("size") > largest_group).select("block"))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_runs(batches, "block"):
            rows, hashes = table.column("rep").to_pylist(), [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist()]
            links = [link for a, b in zip(starts, [*starts[1:], len(rows)], strict=True) for link in connect_sets(rows[a:b], hashes[a:b], percent)]
            yield _links([a for a, _ in links], [b for _, b in links])

    small = sets.join(large, "block", "left_anti").repartition("block").sortWithinPartitions("block")
    links = work.store(small.select("block", "rep", "hashes").mapInArrow(connect, "a long, b long"))
    if large.isEmpty():
        return links
    return links.unionAll(large_group_links(work.store(sets.join(large, "block", "left_semi")), work, percent))


def similar_documents(docs: DataFrame, percent: int = 80, words_per_shingle: int = 4, longest_list: int = LONGEST_LIST, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Group documents connected by steps between texts that share at least ``percent`` of their shingles.

    Two texts are compared by the distinct shingles they share, out of those
    that either has. MinHash finds the pairs worth comparing, and full sets
    decide. Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest doc_id it can reach, itself included) and
    ``kept``, true for the document that gave the group its id.

    A text that is null or has no words is similar to none. Repeated rows and
    rows without doc_id belong to the group of their text; a row without
    doc_id isn't kept. No documents give no rows; other columns are ignored.
    """
    work = Workspace(docs.sparkSession)
    rows = work.store(number_rows(docs.select("doc_id", "text")))
    make = lambda: lambda texts: signatures(texts, words_per_shingle)
    signed = work.store(map_texts(rows, make, "n_shingles long, digest binary, keys binary, sketch binary"))
    reps = work.store(signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min(F.struct(ROW, "keys", "sketch")).alias("one")).select("digest", F.col(f"one.{ROW}").alias("rep"), "one.keys", "one.sketch"))

    near = work.store(connected_components(candidate_links(reps, work, longest_list)).select(F.col("node").alias("rep"), F.col("root").alias("block")))
    members = near.unionAll(near.select(F.col("block").alias("rep"), "block").distinct())
    texts = rows.withColumnRenamed(ROW, "rep").join(members, "rep").select("rep", "block", "text")
    sets = work.store(map_texts(texts, lambda: lambda own: {"hashes": [shingle_set(t, words_per_shingle).tobytes() for t in own]}, "hashes binary"))
    roots = connected_components(similar_links(sets, work, percent, largest_group)).select(F.col("node").alias("rep"), "root")

    groups = work.store(reps.select("digest", "rep").join(roots, "rep", "left").select("digest", F.coalesce("root", "rep").alias("root")))
    grouped = signed.select(ROW, "doc_id", "n_shingles", "digest").join(groups, "digest", "left").select("doc_id", "n_shingles", F.coalesce("root", ROW).alias("root"))
    smallest = work.store(grouped.groupBy("root").agg(F.min("doc_id").alias("component_id")))  # stored, so that the join can split a large group
    return grouped.join(smallest, "root").select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
