"""Readers for a data directory that stores each table as a ``NAME.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from volkeeper.schemas import COLUMNS, to_ddl


def file_name(table: str) -> str:
    return f"{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(to_ddl(COLUMNS[table])).parquet(
        f"{data_dir}/{file_name(table)}"
    )


def read_log_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read a log table from ``data_dir`` as a streaming file source."""
    reader = spark.readStream.schema(to_ddl(COLUMNS[table]))
    # By default, Spark ignores files more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{file_name(table)}}}")


def conform_to_schema(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select and cast exactly the given columns, filling missing ones with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in columns.items()
        )
    )


def empty_table(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    """Return an empty DataFrame with this schema. Joins and unions with it are optimized away."""
    return conform_to_schema(spark.range(0).limit(0), columns)
