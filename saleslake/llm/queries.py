"""Queries that apply the corpus operators to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from saleslake.llm import (
    byte_bpe, exact_dedup, fill_in_middle, line_quality, minhash, outliers, packing, personal_data, prefix_tokens, secret_scan, shards, simhash, whitening,
)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _documents(spark, tables_dir).select("doc_id", "text")


def _tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens: where each piece of each document lies."""
    return packing.pack_documents(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(_documents(spark, tables_dir))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays among those with equal text."""
    return exact_dedup.exact_duplicates(_documents(spark, tables_dir))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, whether it exceeds 4096 tokens, and how much of it would fit."""
    return prefix_tokens.count_tokens(_texts(spark, tables_dir), _tokenizer("piece_bpe_32k.model"), keep_steps=False)


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and random strings in each document."""
    return secret_scan.scan_secrets(_texts(spark, tables_dir), _tokenizer("byte_bpe_50k.tiktoken"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document encoded to token ids and decoded again, as counts and digests."""
    return byte_bpe.encode_documents(_texts(spark, tables_dir), _tokenizer("byte_bpe_50k.json"), digests=True)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document, and whether it passes the quality rules of its language and source."""
    return outliers.judge_quality(_documents(spark, tables_dir))


def personal_data_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email and IP addresses, payment cards, phone numbers and similar numbers in each document."""
    return personal_data.find_personal_data(_documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document as learnt from the labelled ones."""
    return line_quality.score_quality(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to binary shards in training order: where each sequence lies and what it holds."""
    return shards.write_training_order(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.tiktoken"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All usable embeddings on their four largest principal components, with unit variance."""
    return whitening.whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def texts_to_fill_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's form for fill-in-the-middle training, as lengths and digests."""
    return fill_in_middle.fill_in_middle(_documents(spark, tables_dir), digests=True)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return minhash.similar_documents(_documents(spark, tables_dir))
