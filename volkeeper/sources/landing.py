"""The landing zone for cloud listings: one directory of JSON Lines files per listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from volkeeper.schemas import COLUMNS, to_ddl

# Spark's default JSON timestamp format would truncate to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_listing(df: DataFrame, landing_dir: str, listing: str) -> None:
    """Write a listing to the landing directory, which must not already contain it."""
    df.write.option("timestampNTZFormat", _TIME_FORMAT).json(f"{landing_dir}/{listing}")


def read_listing(spark: SparkSession, landing_dir: str, listing: str) -> DataFrame:
    """Read a listing from the landing directory with its declared schema.

    A malformed record fails the read. Skipping it would make a backup or a server look deleted,
    and retention would act on that.
    """
    reader = spark.read.schema(to_ddl(COLUMNS[listing])).option("mode", "FAILFAST")
    return reader.json(f"{landing_dir}/{listing}")
