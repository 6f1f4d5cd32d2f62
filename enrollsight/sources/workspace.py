"""Where jobs put their side outputs, checkpoints and saved models.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the directory set with
``SparkContext.setCheckpointDir``), so it survives the loss of any executor.
Each run takes a fresh sub-folder; nothing here deletes files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``).  A local-mode
    session, where every task runs on this machine, gets a new temporary
    folder as its checkpoint folder when none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder path for one run of ``job``."""
    return f"{shared_root(spark)}/enrollsight/{job}/{uuid.uuid4().hex}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps then neither repeat its work nor depend on any executor.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
