"""Stored history tables: typed loads and all-or-nothing replacement.

A history table is a catalog table over a folder of Parquet files.  Its
contents are replaced by writing the new rows to a new folder and then
pointing the table at that folder, a single catalog update, so readers see
either the old rows or the new ones, never a mix or an empty table, and the
old folder stays readable until then.  A job that stops before the switch
leaves the table as it was; rerunning it repeats the staging.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_table(spark: SparkSession, table: str, rows: DataFrame, path: str) -> None:
    """Writes ``rows`` to ``path`` and registers ``table`` over it."""
    rows.write.mode("errorifexists").parquet(path)
    spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{path}'")


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else ""


def replace_table(spark: SparkSession, table: str, rows: DataFrame, staging_root: str | None = None) -> str:
    """Replaces the contents of ``table`` with ``rows``; returns the new folder.

    ``rows`` may be computed from the table itself.  They are staged in a new
    folder under ``staging_root`` (default: beside the table's present folder),
    then the table is pointed at it.  The old folder stays, so readers that began
    before the switch can finish; removing it is up to the table's owner.
    """
    root = (staging_root or table_location(spark, table).rstrip("/").rpartition("/")[0]).rstrip("/")
    target = f"{root}/{table.replace('.', '_')}-{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").parquet(target)
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    return target

