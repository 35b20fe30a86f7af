"""Session helpers: the shared folder, lookup joins and staged inputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below it, so every executor
    can read what another wrote. It is read from the session; a job never
    picks its own when the cluster names one. Only a local-mode session
    with no folder at all gets a fresh temporary one; on a cluster the
    missing setting is an error, since a machine-local folder would not be
    shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for job outputs and state."""
    return "/".join([checkpoint_root(spark), "riskloom", *parts])


def fresh_workspace(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared folder (one per run)."""
    return workspace(spark, *parts, uuid.uuid4().hex[:12])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a lookup table (an aggregate such as one row per distinct amount or file).

    No broadcast hint is given: with adaptive execution on, Spark measures the
    lookup's shuffle output at runtime and broadcasts it only when it is
    below ``spark.sql.adaptive.autoBroadcastJoinThreshold``; above that it
    stays a shuffle join whose skewed partitions are split. The size check
    therefore uses the real, materialised size and costs no extra pass.
    """
    return big.join(small, on, how)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as parquet below the shared folder and read it back.

    Operators that pass over the same input several times (statistics, then
    a join back, then a ranking) use this so the raw scan and de-duplication
    run once; reading parquet back also keeps column pruning for each pass.
    """
    path = fresh_workspace(df.sparkSession, "stage", label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
