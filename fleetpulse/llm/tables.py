"""Helpers for reading the corpus tables and locating tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: ``doc_id`` and ``quality`` (0 or 1) for a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def assign_fold(num_folds: int) -> Column:
    """Assign each document deterministically to one of ``num_folds`` folds, using the CRC-32 of its id as a string."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
