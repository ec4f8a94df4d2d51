"""Read tables written under older schema revisions, stored as ``TABLE/revision=N`` directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from volkeeper.operators.keyed import union_by_name
from volkeeper.schemas import COLUMNS, HISTORY, QUEUE, REPORT_TIMES, to_ddl
from volkeeper.sources.files import Folder
from volkeeper.sources.tables import empty_table

# The columns that each revision added. The last one added a whole table.
ADDED_COLUMNS: dict[int, dict[str, tuple[str, ...]]] = {
    1: {QUEUE: ("volume_name", "instance_name")},
    2: {QUEUE: ("incremental",), HISTORY: ("incremental",)},
    3: {QUEUE: ("reason",)},
    4: {REPORT_TIMES: tuple(COLUMNS[REPORT_TIMES])},
}
CURRENT_REVISION = max(ADDED_COLUMNS)


def get_columns_at_revision(table: str, revision: int) -> dict[str, str]:
    """Return a table's column names and types as of a schema revision."""
    later_columns = {
        name
        for added_in_revision, columns_by_table in ADDED_COLUMNS.items()
        if added_in_revision > revision
        for name in columns_by_table.get(table, ())
    }
    return {
        name: dtype
        for name, dtype in COLUMNS[table].items()
        if name not in later_columns
    }


def revision_folder(table: str, revision: int) -> str:
    return f"{table}/revision={revision}"


def read_all_revisions(spark: SparkSession, legacy_dir: str, table: str) -> DataFrame:
    """Read all revisions into the current schema plus ``from_revision``; added columns are null."""
    folder = Folder(spark, legacy_dir)
    dfs = [empty_table(spark, COLUMNS[table] | {"from_revision": "int"})]
    for revision in range(CURRENT_REVISION + 1):
        revision_dir = revision_folder(table, revision)
        if folder.exists(revision_dir):
            df = spark.read.schema(
                to_ddl(get_columns_at_revision(table, revision))
            ).parquet(folder.path(revision_dir))
            dfs.append(df.withColumn("from_revision", lit(revision)))
    return union_by_name(*dfs)
