"""Profile and diff snapshots of the service's tables, which have a unique ``id`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row with the table's row count, null count, ID range and latest ``created_at``."""
    nulls_per_row = " + ".join(f"int({name} IS NULL)" for name in df.columns)
    return df.selectExpr(
        "count(*) AS row_count",
        f"coalesce(sum({nulls_per_row}), 0) AS null_cells",
        "min(id) AS min_id",
        "max(id) AS max_id",
        "max(created_at) AS newest",
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``inserted``, ``updated`` and ``deleted`` rows with their latest values.

    For updated rows, ``changed_columns`` lists the columns that differ.
    """
    old_df = before.selectExpr("id", "struct(*) AS old")
    new_df = after.selectExpr("id", "struct(*) AS new")
    changed_columns = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in after.columns
    )
    return (
        old_df.join(new_df, "id", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new IS NULL THEN 'deleted'
                    ELSE 'updated' END AS change""",
            f"IF(change = 'updated', concat_ws(', ', {changed_columns}), NULL) AS changed_columns",
            "coalesce(new, old) AS last_values",
        )
        .select("change", "changed_columns", "last_values.*")
    )
