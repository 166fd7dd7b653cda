"""Writing job outputs as Parquet tables.

Jobs write into an output root the caller names, one folder per table. A
table folder is written once and never replaced: rerunning a job into the same
root fails instead of deleting what is there, so each run takes a fresh root
(or a fresh snapshot folder under it). Appends add files beside earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write a new table; fails if the table folder already exists."""
    path = table_dir(root, name)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def append_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Append rows to a table, creating it when absent."""
    path = table_dir(root, name)
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
