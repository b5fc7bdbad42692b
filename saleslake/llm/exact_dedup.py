"""Exact deduplication by splitting texts on successive bytes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import ROW, Workspace, number_rows

#: Bytes compared in the first round; each later round compares 16 times as many.
FIRST_BYTES = 256
GROWTH = 16


def one_space(text: Column) -> Column:
    """``text`` with each run of white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def equal_texts(rows: DataFrame, work: Workspace, first_bytes: int = FIRST_BYTES) -> DataFrame:
    """Group the numbered ``rows`` (``__row``, ``doc_id``, ``text``) by equal text.

    Radix partitioning from the front: all texts start in one group. Each round
    splits every group by its texts' next bytes. A text alone in its group is
    unique; texts that end in the same group are equal; only the rest goes on,
    with what is left of it. Later rounds compare longer stretches, so their
    number grows with the logarithm of the longest repeated text. The bytes
    themselves are compared, not a digest.

    Groups are counted before any text moves, and only groups of two or more
    are joined back. So a group may hold any share of the rows: no task gathers
    it, and adaptive execution can split its side of the join.

    Returns ``__row``, ``doc_id``, ``text_sha256``, ``first_id`` (smallest
    doc_id of the group), ``first_row`` (its row) and ``group_size``.
    """
    text = one_space(F.col("text"))
    level = rows.select(ROW, "doc_id", F.sha2(text, 256).alias("text_sha256"), F.lit(0).cast("long").alias("group"), F.encode(text, "UTF-8").alias("rest"))
    decided, width = [], first_bytes
    while True:
        head = level.withColumns({"head": F.substring("rest", 1, width), "ends": F.length("rest") <= width})
        key = ["group", "head", "ends"]
        first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW))
        counted = head.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), first.alias("first"))
        shared = work.store(counted.where("n > 1").select(*key, "n", "first"))
        joined = head.join(shared.hint("merge"), key, "left")  # the groups grow with the corpus: never broadcast them
        goes_on = F.col("n").isNotNull() & ~F.col("ends")
        own = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)
        split = work.store(
            joined.select(
                ROW, "doc_id", "text_sha256", F.coalesce("n", F.lit(1)).alias("group_size"), F.coalesce("first", own).alias("first"),
                F.when(goes_on, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
            )
        )
        decided.append(split.where("rest IS NULL").select(ROW, "doc_id", "text_sha256", F.col("first.doc_id").alias("first_id"), F.col(f"first.{ROW}").alias("first_row"), "group_size"))
        level = split.where("rest IS NOT NULL").select(ROW, "doc_id", "text_sha256", F.col(f"first.{ROW}").alias("group"), "rest")
        if level.isEmpty():
            return reduce(DataFrame.unionAll, decided)
        width *= GROWTH


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find documents whose texts are equal once runs of white space count as one space.

    Returns one row per document: ``doc_id``, ``keep_id`` (smallest doc_id among
    the equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text. A null text counts as empty. Of repeated rows with the
    smallest doc_id one is kept; a row without doc_id is kept only if no equal
    text has one. No documents give no rows; other columns are ignored.
    """
    work = Workspace(docs.sparkSession)
    found = equal_texts(work.store(number_rows(docs.select("doc_id", "text"))), work)
    return found.select("doc_id", F.col("first_id").alias("keep_id"), "group_size", (F.col(ROW) == F.col("first_row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that ``exact_duplicates`` keeps, with all their columns."""
    work = Workspace(docs.sparkSession)
    rows = work.store(number_rows(docs))
    dropped = equal_texts(rows.select(ROW, "doc_id", "text"), work).where(F.col(ROW) != F.col("first_row")).select(ROW)
    return rows.join(dropped, ROW, "left_anti").select(*docs.columns)
