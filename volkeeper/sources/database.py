"""JDBC reader for the service tables in a SQL database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from volkeeper.schemas import COLUMNS
from volkeeper.sources.tables import conform_to_schema

# Timestamps are stored as UTC without a time zone and must not be converted. Without a fetch size,
# some JDBC drivers buffer an entire partition in memory.
_READ_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str],
    num_partitions: int,
) -> DataFrame:
    """Read a table in parallel, partitioned by ``id`` range, and conform it to the current schema.

    Columns missing from the database's schema revision are filled with nulls.
    """
    columns = COLUMNS[table]
    properties = {**_READ_OPTIONS, **options}
    bounds_query = f"(SELECT min(id) AS low, max(id) AS high FROM {table}) bounds"
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=properties).first()
    df = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=min_id or 0,
        upperBound=(max_id or 0) + 1,
        numPartitions=num_partitions,
        properties=properties,
    )
    return conform_to_schema(df, columns)
