"""Where jobs keep what they write, and how they cut long lineages.

Jobs write their intermediate and published tables under the shared folder
that the cluster names in ``spark.checkpoint.dir``; they never fall back to a
machine-local temporary folder on a cluster.  Only a local session without the
setting gets a fresh temporary folder, so that tests and single-machine runs
work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up if a local session lacks one."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        conf = tempfile.mkdtemp(prefix="scrubjay-")
    sc.setCheckpointDir(conf)
    return (sc.getCheckpointDir() or conf).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/scrubjay/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared folder and return it read back.

    Used for small intermediate tables that later rounds read, so their plans
    are neither recomputed nor allowed to grow, and survive the loss of an
    executor.  (A reliable ``checkpoint`` would compute an unpersisted plan
    twice: once to count it and once to write it.)
    """
    path = run_dir(df.sparkSession, "lineage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_and_read(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
