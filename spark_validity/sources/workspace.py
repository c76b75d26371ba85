"""Where jobs keep intermediate tables, checkpoints and staged outputs.

The folder is the one the cluster names in ``spark.checkpoint.dir`` (a shared
file system), so staged data survives the loss of an executor.  On a local
session without that setting a fresh temporary folder is created and set, which
is what tests and single-machine runs need; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local temporary folder if unset on a local master."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for staged data and checkpoints")
    root = tempfile.mkdtemp(prefix="spark-validity-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and returns it read back from a table below the checkpoint folder.

    Used where a plan would otherwise recompute a shared intermediate (and its
    whole input) once per consumer.  Each consumer reads only the columns it
    needs, and a lost executor costs a re-read instead of a recomputation.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
