"""Session helpers: where durable intermediate results and outputs go.

Lineage is cut with ``DataFrame.checkpoint()`` or with tables written to the
shared folder named by the session setting ``spark.checkpoint.dir``; a
cluster sets it to storage every executor can reach.  Only a local-mode
session without the setting falls back to a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster, raises ``RuntimeError`` when the session names none, because
    iterative jobs and written outputs must survive the loss of an executor
    and a machine-local folder would not.  A local-mode session, whose one
    machine is the whole cluster, gets a fresh temporary folder instead,
    recorded in the session so later calls reuse it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cadenza-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return str(root).rstrip("/")


def ensure_checkpointing(spark: SparkSession) -> str:
    """Point the SparkContext's checkpoint directory at the session setting."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession, job: str) -> str:
    """Default output folder of a job: a sub-folder of the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cadenza-output/{job}"


def shared_folder(df: DataFrame, name: str) -> str:
    """A new folder name under the folder that ``spark.checkpoint.dir`` names."""
    return f"{checkpoint_root(df.sparkSession)}/cadenza-stored/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Cuts lineage: later jobs read the files, so neither the loss of an
    executor nor a second use of the result repeats the work behind it.
    """
    path = shared_folder(df, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
