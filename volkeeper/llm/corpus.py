"""Readers for the corpus tables, and helpers for identifying rows by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from volkeeper.operators.sieve import KeyBloomFilter
from volkeeper.sources.tables import file_name

# One or more characters other than ASCII whitespace.
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/{file_name('documents')}")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be held out of training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/{file_name('benchmark')}")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, and ``quality`` and ``toxic`` (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/{file_name('labels')}")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversation turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/{file_name('conversations')}")


def valid_text(name: str = "text") -> Column:
    """Sanitize text so Python can decode it: null becomes empty, invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(name), lit(""))).alias(name)


def row_id(*extra_cols: Column) -> Column:
    """Build a non-null key shared by rows with the same ``doc_id``, ``text`` and ``extra_cols``.

    The key is cast to the type it has when read back from a table. Otherwise a join with stored
    keys would add an implicit cast and reshuffle rows that are already partitioned by the key.
    """
    key = struct("doc_id", xxhash64("text", *extra_cols))
    return key.cast("struct<doc_id: bigint, content: bigint>").alias("row_id")


def pack_rows_with_id(documents_df: DataFrame) -> DataFrame:
    """Return ``row_id`` and all input columns nested in a ``row`` struct to avoid name clashes."""
    return documents_df.select(row_id(), struct("*").alias("row"))


def exclude_rows(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``row_id`` is not in the materialized table ``excluded_df``.

    Rows that a Bloom filter rules out as matches skip the anti join and are not shuffled.
    """
    packed_df = pack_rows_with_id(documents_df)
    keys_df = excluded_df.select("row_id").distinct()
    bloom_filter = KeyBloomFilter(keys_df, "row_id")
    false_positives_df = bloom_filter.caught(packed_df).join(keys_df, "row_id", "anti")
    return (
        bloom_filter.passed(packed_df).unionByName(false_positives_df).select("row.*")
    )
