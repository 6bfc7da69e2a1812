"""Where jobs keep the tables and models they write.

Jobs that must survive lost executors or restarts write their intermediate and final tables
under the shared folder the cluster names in ``spark.checkpoint.dir``.  A job never invents a
machine-local folder: when the setting is missing it fails and asks for one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tablelearn/{name}/{uuid.uuid4().hex}"


def fixed_folder(spark: SparkSession, name: str) -> str:
    """A stable folder for ``name`` that reruns reuse (and overwrite)."""
    return f"{checkpoint_root(spark)}/tablelearn/{name}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then survive lost executors and do not repeat the work above.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
