"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept, as a stored table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from saleslake.llm.exact_dedup import drop_exact_duplicates
from saleslake.llm.line_quality import drop_bad_documents
from saleslake.llm.packing import pack_documents
from saleslake.llm.personal_data import redact_personal_data
from saleslake.llm.simhash import drop_near_duplicates
from saleslake.llm.tables import Workspace


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the line field scores as bad."""
    return drop_bad_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each set with equal text."""
    return drop_exact_duplicates(docs)


def keep_first_variants(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with close fingerprints."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens, with the ids, as the redacted texts aren't kept."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_first_copies),
    ("near dedup", keep_first_variants),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    work = Workspace(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir))
    return docs
