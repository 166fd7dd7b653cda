"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC session time (all dates are UTC dates),
# adaptive execution for runtime join selection, partition coalescing and
# skew splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "bazaar") -> SparkSession:
    """A session for local runs; on a cluster use the cluster's own builder and call configure()."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return value
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute an intermediate result once and keep it in the shared checkpoint folder.

    Later steps read it back instead of recomputing a long chain, also after a
    lost executor. On a cluster `spark.checkpoint.dir` must name a folder that
    driver and executors share; a session on one machine may go without and
    gets a temporary folder.
    """
    spark = df.sparkSession
    if checkpoint_root(spark) is None:
        master = spark.sparkContext.master
        if not master.startswith("local") or "cluster" in master:
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint(eager=True)
