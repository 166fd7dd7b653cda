"""Restart-safe sinks for micro-batches, built on plain Parquet folders.

Structured Streaming may re-run the last micro-batch after a failure. Both
sinks here are idempotent per batch id and never delete earlier output: a
batch folder that already holds a committed write (its `_SUCCESS` marker) is
left as it is, and a folder left by a failed attempt only ever holds
uncommitted temporary files, which readers ignore, so the retry appends the
batch's files next to them.

- `append_batch` writes each micro-batch to its own `batch=<id>` folder.
- `upsert_batch` keeps a keyed table as numbered snapshots `version=<id>`:
  the next snapshot is the latest earlier snapshot merged with the batch,
  the winning row per key chosen by an ordering. Readers take the newest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def numbered_children(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers of the `prefix=<n>` folders under root that hold a committed write."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix + "=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            try:
                out.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


def _write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    if committed(df.sparkSession, path):
        return
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_batch(df: DataFrame, batch_id: int, root: str, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to root/batch=<id> unless an earlier attempt already committed it."""
    _write_once(df, f"{root.rstrip('/')}/batch={batch_id}", partition_by)


def read_appended(spark: SparkSession, root: str, schema=None) -> DataFrame:
    batches = numbered_children(spark, root, "batch")
    reader = spark.read if schema is None else spark.read.schema(schema)
    paths = [f"{root.rstrip('/')}/batch={b}" for b in batches]
    return reader.option("basePath", root).parquet(*paths).drop("batch")


def latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    versions = [v for v in numbered_children(spark, root, "version") if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/version={versions[-1]}")


def upsert_batch(
    df: DataFrame, batch_id: int, root: str, keys: list[str], order: list[Column | str], keep: str = "max"
) -> None:
    """Merge a micro-batch into the keyed snapshot table; per key the greatest (or least) `order` wins."""
    spark = df.sparkSession
    target = f"{root.rstrip('/')}/version={batch_id}"
    if committed(spark, target):
        return
    prev = latest_snapshot(spark, root, before=batch_id)
    merged = df if prev is None else prev.unionByName(df.select(*prev.columns))
    cols = [c for c in merged.columns if c not in keys]
    pick = F.max_by if keep == "max" else F.min_by
    best = merged.groupBy(*keys).agg(pick(F.struct(*cols), F.struct(*order)).alias("_row")).select(*keys, "_row.*")
    _write_once(best, target)
