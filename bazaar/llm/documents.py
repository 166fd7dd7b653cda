"""What the document jobs share: reading the table, the fold of a document, rows kept beside computed columns."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import checkpoint_root


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def in_fold(divisor: int, remainder: int, doc_id: str = "doc_id") -> Column:
    """True where crc32 of the id, written as text, leaves this remainder. A null id is in no fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor == remainder, F.lit(False))


def whole_row(df: DataFrame) -> Column:
    """All columns of a row as one struct, so that computed columns can't clash with their names."""
    return F.struct(*[df[f"`{name}`"] for name in df.columns])


def settle(df: DataFrame) -> DataFrame:
    """Compute once and keep in the shared checkpoint folder, so that later steps survive lost executors.

    Only a session on one machine may go without that setting; it gets a temporary folder.
    """
    spark = df.sparkSession
    if checkpoint_root(spark) is None:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint()


def marked(rows: DataFrame, keys: DataFrame, seed: int = 0, bits: int = 24) -> DataFrame:
    """Adds `marked`: true for every row whose `key` is among the keys, and for a few others.

    The keys become a table of bits with at most 2 ** (bits - 6) rows, so it can be broadcast however many
    keys there are. A join that shuffles can then start from the marked rows instead of all.
    """
    place = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << bits)).alias("place")
    bit = F.expr("cast(place & 63 AS int)")
    table = keys.select(place).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    found = rows.select("*", place).join(F.broadcast(table), F.shiftright("place", 6) == F.col("at"), "left")
    return found.select(*rows.columns, F.coalesce(F.call_function("shiftright", "bits", bit).bitwiseAND(1) == 1, F.lit(False)).alias("marked"))
