"""Session settings and the shared working folder.

Jobs that save models or tables, or cut lineage, need a folder every
executor can reach.  That folder is the cluster's ``spark.checkpoint.dir``.
It is read from the session and never invented on a cluster.  Only in local
mode, where the machine is the whole cluster, is a private temporary folder
made when the setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the folder set with
    ``SparkContext.setCheckpointDir``).  In local mode, when neither is set, a
    fresh temporary folder is made and set; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="leadlens-checkpoint-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's outputs under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/runs/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new run folder and read it back.

    Used for results that several reports start from: they then read the files
    instead of computing the inputs again, and a lost executor costs no re-run.
    """
    path = f"{run_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
