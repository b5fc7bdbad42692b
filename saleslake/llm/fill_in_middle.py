"""Fill-in-the-middle transformation: texts whose middle part is moved to the end, behind marks."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle of a rearranged text.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class CharacterIndex:
    """Converts between byte and code-point positions of a UTF-8 text.

    Only characters of more than one byte are recorded, by where they start
    and how many bytes beyond one all of them up to there have. Between them a
    position moves by as many bytes as code points, so plain arithmetic does.
    """

    def __init__(self, raw: bytes):
        data = np.frombuffer(b"" if raw.isascii() else raw, np.uint8)
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.chars = self.bytes - self.excess[:-1]

    def to_chars(self, position: int) -> int:
        return position - int(self.excess[np.searchsorted(self.bytes, position)])

    def to_bytes(self, position: int) -> int:
        return position + int(self.excess[np.searchsorted(self.chars, position)])


def word_ends(raw: bytes) -> np.ndarray:
    """Byte positions where a word ends; white space belongs to the word after it, or counts as the last one."""
    space = SPACES[np.frombuffer(raw, np.uint8)]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(raw)) if raw else ends


def rearrange(raw: bytes, form: str, first: int, last: int) -> bytes:
    """The text with its middle, from byte ``first`` to ``last``, moved to the end."""
    prefix, middle, suffix = raw[:first], raw[first:last], raw[last:]
    if form == "psm":
        return b"".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle])
    return b"".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle]) if form == "spm" else raw


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given; it held no marks, so each mark is found where it was put."""
    if form == "plain":
        return output
    rest, middle = output.split(MIDDLE)
    one, other = rest[len(PREFIX) :].split(SUFFIX if form == "psm" else PREFIX)
    return one + middle + other if form == "psm" else other + middle + one


def transform(text: str, key: str, rate: int, spm: int, by: str) -> tuple[int, str, int | None, int | None, bytes]:
    """Units of the text, its form, the code points of its prefix and middle, and the output."""
    raw = text.encode()
    index = CharacterIndex(raw)
    ends = word_ends(raw) if by == "words" else None
    n = len(raw) - int(index.excess[-1]) if ends is None else len(ends)
    draw = sha256(key.encode()).hexdigest()
    one, other, changed, kind = (int(draw[i : i + 8], 16) for i in range(0, 32, 8))
    if not raw or any(mark in raw for mark in (PREFIX, SUFFIX, MIDDLE)) or changed % 100 >= rate:
        return n, "plain", None, None, raw
    form = "spm" if kind % 100 < spm else "psm"
    cuts = sorted([one % (n + 1), other % (n + 1)])
    if ends is None:
        chars, cuts = cuts, [index.to_bytes(c) for c in cuts]
    else:
        cuts = [int(ends[c - 1]) if c else 0 for c in cuts]
        chars = [index.to_chars(c) for c in cuts]
    return n, form, chars[0], chars[1] - chars[0], rearrange(raw, form, *cuts)


def fill_in_middle(docs: DataFrame, rate: int = 50, spm: int = 80, seed: int = 42, by: str = "words", digests: bool = False) -> DataFrame:
    """Move the middle of some texts to their end, so that a model learns to fill it in.

    ``rate`` percent of the texts are changed, of these ``spm`` percent with
    the suffix first (``spm``) and the others with the prefix first (``psm``).
    Two cuts are drawn for each text from a digest of ``seed`` and ``doc_id``,
    so a rerun gives the same; they fall between words, or with ``by``
    ``characters`` anywhere. Empty texts and texts that hold a mark stay
    ``plain``.

    Returns one row per document: ``doc_id``, ``n`` (words or characters),
    ``form``, ``prefix_chars`` and ``middle_chars`` in code points (null if
    plain), and ``output``; with ``digests`` instead of it SHA-256 digests of
    the output and of the text restored from it. A null text counts as empty,
    a null doc_id as an empty one. Repeated rows are changed alike; other
    columns are ignored, and no documents give no rows.
    """
    last = {"output_sha256": pa.string(), "restored_sha256": pa.string()} if digests else {"output": pa.string()}
    types = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()} | last

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column("key").to_pylist(), batch.column("text").to_pylist()
            rows = []
            for key, text in zip(keys, texts, strict=True):
                *found, output = transform(text or "", key, rate, spm, by)
                rows.append((*found, sha256(output).hexdigest(), sha256(restore(output, found[1])).hexdigest()) if digests else (*found, output.decode()))
            columns = list(zip(*rows, strict=True)) or [[] for _ in types]
            arrays = [pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=["doc_id", *types])

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    schema = "n long, form string, prefix_chars long, middle_chars long, " + ", ".join(f"{name} string" for name in last)
    return docs.select("doc_id", key.alias("key"), "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")
