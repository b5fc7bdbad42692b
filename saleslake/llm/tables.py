"""Stored intermediate tables and per-batch text helpers shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.storage import _fs, checkpoint_dir

#: Name of the column that numbers the rows of a table stored by ``number_rows``.
ROW = "__row"


class Workspace:
    """A new folder under the shared checkpoint folder for one run's intermediate tables.

    A stored table cuts the lineage and survives the loss of any executor.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
        self._made, self._kept_from = 0, 1

    def store(self, df: DataFrame, level: int = 3) -> DataFrame:
        """Write ``df`` as a table of its own, compressed at ``level``, and return a frame that reads it."""
        self._made += 1
        path = f"{self.path}/{self._made}"
        df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", level).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_only_last(self) -> None:
        """Delete the tables stored here before the last one; nothing may still read them."""
        for i in range(self._kept_from, self._made):
            path, fs = _fs(self.spark, f"{self.path}/{i}")
            fs.delete(path, True)
        self._kept_from = self._made


def number_rows(docs: DataFrame) -> DataFrame:
    """Add a number to each row that tells repeated rows apart; store the result before reading it twice."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def map_texts(df: DataFrame, make: Callable[[], Callable[[list[str]], dict]], schema: str, keep_text: bool = False) -> DataFrame:
    """Replace the column ``text`` by columns computed from whole batches of texts, or add them with ``keep_text``.

    ``make()`` runs once per task and returns a function from a list of texts
    (null: empty) to the new columns, a dict of equally long lists. ``schema``
    declares them. All other columns of ``df`` are kept, but for those with the
    name of a new one.
    """
    new = [part.split()[0] for part in schema.split(", ")]
    kept = [c for c in df.columns if (keep_text or c != "text") and c.lower() not in map(str.lower, new)]
    declared = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept), schema])
    types = _arrow_types(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            if batch.num_rows:
                made = compute([t or "" for t in batch.column("text").to_pylist()])
                arrays = [batch.column(c) for c in kept] + [pa.array(made[c], types[c]) for c in new]
                yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *new])

    return df.mapInArrow(run, declared)


def _arrow_types(schema: str) -> dict[str, pa.DataType]:
    types = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}
    return {name: types[kind] for name, kind in (part.split() for part in schema.split(", "))}


class Memo(dict):
    """Values of a function of a word, kept for the first ``limit`` distinct words.

    Common words come early, so later words mostly find their value; memory is
    bounded however many distinct words a corpus has.
    """

    def __init__(self, compute: Callable[[str], bytes], limit: int = 700_000):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, word: str) -> bytes:
        value = self._compute(word)
        if len(self) < self._limit:
            self[word] = value
        return value

    def join(self, words: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, words))


#: A white-space character before a space: there, a word's own space is not the whole run.
BLANK_RUNS = [c + " " for c in map(chr, range(0x3001)) if c.isspace()]


def split_at_spaces(text: str) -> list[str] | None:
    """The text's words, each with the space before it; None if a run of white space holds more than that."""
    if "\0" in text or any(run in text for run in BLANK_RUNS):
        return None
    return text.replace(" ", "\0 ").split("\0")
