"""Token sequences written in training order to binary shards."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.secret_scan import vocabulary
from saleslake.llm.tables import Workspace

ROUNDS = 4
#: File beside the shards that says how to read them.
LAYOUT = "layout.json"


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """A keyed 64-bit hash of each value."""
    x = (values + np.uint64(key & (1 << 64) - 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0..size-1 sends each index.

    A Feistel network permutes the smallest even power of two that holds
    ``size``; values that fall outside walk on along their cycle until they
    are inside. So each index finds its place alone, without a shuffled list.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for i in range(ROUNDS):
            left, right = right, left ^ (_mixed(right, key * ROUNDS + i) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= np.uint64(size)]
    return out.astype(np.int64)


def cut_sequences(docs: DataFrame, ranks_path: str, length: int, end_id: int) -> DataFrame:
    """Join each task's documents, an end id after each, and cut them into sequences of ``length`` ids.

    Ids take two bytes. The last sequence of a task is filled up with end ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task, place = vocabulary(ranks_path), TaskContext.get().partitionId(), 0
        waiting, owners, held = [], [], 0

        def cut(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, owners, held, place
            ids = np.concatenate(waiting) if waiting else np.array([], "<u2")
            used = len(ids)
            if last and used % length:
                ids = np.concatenate([ids, np.full(-used % length, end_id, "<u2")])
            full = len(ids) // length
            ends = np.cumsum([n for _, n in owners])
            rows = []
            for i in range(full):
                first, final = np.searchsorted(ends, [i * length, min((i + 1) * length, used) - 1], "right")
                own = [doc_id for doc_id, _ in owners[first : final + 1]]
                rows.append((task, place + i, min(length, used - i * length), own, ids[i * length : (i + 1) * length].tobytes()))
            place += full
            waiting, held = [ids[full * length :]], len(ids) - full * length
            at = int(np.searchsorted(ends, full * length, "right"))
            owners = [(owners[at][0], int(ends[at]) - full * length), *owners[at + 1 :]] if held else []
            if rows:
                types = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["task", "place", "n_tokens", "doc_ids", "ids"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(encoding.encode_to_numpy(text or "", disallowed_special=()), end_id).astype("<u2")
                waiting.append(ids)
                owners.append((doc_id, len(ids)))
                held += len(ids)
                if held >= 256 * length:
                    yield from cut(last=False)
        yield from cut(last=True)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "task int, place long, n_tokens int, doc_ids array<long>, ids binary")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def write_training_order(docs: DataFrame, ranks_path: str, folder: str | None = None, key: int = 1, length: int = 2048, per_shard: int = 2048, end_id: int = 50256) -> DataFrame:
    """Write all documents as fixed-length token sequences, in a random but reproducible order.

    A sequence's place in training is a keyed permutation of its number, so
    nothing is sorted or shuffled as a whole. Shard k holds the places from
    k * ``per_shard`` on, all records having the same size: training reads
    shards from front to back and resumes anywhere by seeking. ``folder`` must
    be new and reachable by all executors; by default it lies in the shared
    checkpoint folder. A shard is written under another name and then moved,
    so a repeated task leaves whole files.

    Returns one row per sequence: ``slot``, ``shard``, ``byte_offset``,
    ``n_tokens`` without padding, ``ids_crc32``, ``doc_ids`` and ``path``. A null
    or empty text is a single end id; rows without doc_id give a null in
    ``doc_ids``; no documents give no shards and no rows.
    """
    spark = docs.sparkSession
    work = Workspace(spark)
    folder = folder or f"{work.path}/shards"
    cut = work.store(cut_sequences(docs, ranks_path, length, end_id), level=9)
    counts = work.store(cut.groupBy("task").agg(F.count(F.lit(1)).alias("n")))
    size = counts.agg(F.sum("n")).first()[0] or 0
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one short row per task of the first pass
    numbered = cut.join(counts.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "task")
    target, base = _open(folder)
    target.create_dir(base, recursive=True)
    with target.open_output_stream(f"{base}/{LAYOUT}") as out:
        out.write(json.dumps({"sequences": size, "length": length, "per_shard": per_shard, "id_bytes": 2}).encode())

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size, key))

    @F.pandas_udf("binary")
    def packed(ids: pd.Series) -> pd.Series:  # token ids shrink by their frequencies, which the shuffle's own codec doesn't use
        return ids.map(zstandard.ZstdCompressor().compress)

    def write(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("slot")
        number, records = shard["shard"][0].as_py(), list(map(zstandard.ZstdDecompressor().decompress, shard["ids"].to_pylist()))
        files, root = _open(folder)
        path = f"{root}/{number:08d}.bin"
        draft = f"{path}.{TaskContext.get().taskAttemptId()}"
        with files.open_output_stream(draft) as out:
            for record in records:
                out.write(record)
        files.move(draft, path)
        added = {"byte_offset": pa.array([i * 2 * length for i in range(len(records))]), "ids_crc32": pa.array(list(map(zlib.crc32, records))), "path": pa.array([path] * len(records))}
        return pa.table({"slot": shard["slot"], "shard": shard["shard"], "byte_offset": added["byte_offset"], "n_tokens": shard["n_tokens"], "ids_crc32": added["ids_crc32"], "doc_ids": shard["doc_ids"], "path": added["path"]})

    placed = numbered.select(slot(F.col("place") + F.col("before")).alias("slot"), "n_tokens", "doc_ids", packed("ids").alias("ids"))
    sharded = placed.withColumn("shard", F.floor(F.col("slot") / per_shard).cast("long"))
    written = sharded.groupBy("shard").applyInArrow(write, "slot long, shard long, byte_offset long, n_tokens int, ids_crc32 long, doc_ids array<long>, path string")
    return work.store(written)


def read_training_order(folder: str, first: int = 0) -> Iterator[np.ndarray]:
    """The sequences from place ``first`` on, in training order."""
    files, root = _open(folder)
    with files.open_input_stream(f"{root}/{LAYOUT}") as f:
        layout = json.loads(f.read())
    stride = layout["length"] * layout["id_bytes"]
    for shard in range(first // layout["per_shard"], -(-layout["sequences"] // layout["per_shard"])):
        with files.open_input_file(f"{root}/{shard:08d}.bin") as f:
            f.seek(max(0, first - shard * layout["per_shard"]) * stride)
            while record := f.read(stride):
                yield np.frombuffer(record, "<u2")
