"""Where jobs keep intermediate and stored tables.

Intermediate results are cut from their lineage by writing them as Parquet tables to the
folder the cluster names in `spark.checkpoint.dir`: a shared folder that outlives a lost
executor. When a local test session has no such
folder, one is created for it once; a cluster session without one is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set up a private one only when none is named."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        named = tempfile.mkdtemp(prefix="flightscore-checkpoints-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as a Parquet table under the checkpoint folder and continue from the
    written copy.

    This cuts the lineage in one job (an RDD checkpoint of an unpersisted plan would
    compute it twice), values computed while writing (such as row ids) are fixed from
    then on, and the re-read table carries file sizes that adaptive execution uses to
    choose join strategies.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, inside the checkpoint folder's parent tree."""
    base = checkpoint_dir(spark)
    path = os.path.join(base, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path
