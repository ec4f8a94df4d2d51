"""Corpus test data builders. All texts are synthetic."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    *(
        "row_id",
        "row",
        "row_key",
        "key",
        "count",
        "copies",
        "size",
        "score",
        "found",
        "start",
    ),
    *(
        "words",
        "tokens",
        "line",
        "term",
        "position",
        "rank",
        "lot",
        "n",
        "spans",
        "ids",
        "a.b",
    ),
)

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def make_document(doc_id, text, lang="en", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def generate_words(seed, n_words: int, vocabulary: int = 100_000) -> list[str]:
    """Sample alphabetic words uniformly from a vocabulary of the given size."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdklm")
    return [
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    ]


def make_edge_case_documents(long_words: int = 60_000) -> list[dict]:
    """Return documents covering nulls, empty, blank and long texts, and duplicate rows and ids."""
    long_text = " ".join(generate_words("long", long_words))
    return [
        make_document(9001, None),
        make_document(9002, ""),
        make_document(9003, " \t\r\n\x0b\x0c"),
        make_document(9004, "one"),
        make_document(9005, "ONE", lang=None, source=None),
        make_document(9006, "É é ß 日本語 𝔘𝔫𝔦 \x00 nul"),
        make_document(9007, long_text),
        make_document(9008, long_text + " and a little more"),
        *[make_document(9009, "this very row comes three times")] * 3,
        make_document(9010, "two texts under one id"),
        make_document(9010, "and this is the other of them"),
        make_document(None, "this very row comes three times"),
        make_document(None, "a text that has no id at all"),
        make_document(None, None, None, None),
        make_document(-(2**63), "the smallest id"),
        make_document(2**63 - 1, "the smallest id"),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[dict], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from the rows, adding all of ``CONFLICTING_COLUMNS``."""
    documents_df = spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    ).repartition(partitions)
    return documents_df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def items(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(BENCHMARK_SCHEMA.names, row)) for row in rows], BENCHMARK_SCHEMA
    )
    return spark.createDataFrame(table).withColumns({"words": lit(1), "doc_id": lit(2)})


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def split_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )
