"""Where jobs write their tables, models and stream checkpoints.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir`` (or the one set with ``SparkContext.setCheckpointDir``),
so that written tables and checkpoints survive the loss of any executor.
On a cluster a session without that setting is an error; only in local
mode is a scratch folder made for it.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster the folder must be configured.  In local mode, where driver
    and executors are one process on one machine, a scratch folder is created
    and set as the checkpoint folder when none is configured.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    try:
        current = sc.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="upvote-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir (a folder every executor can reach) before "
        "running jobs that write tables, models or stream checkpoints")


def job_dir(spark: SparkSession, job: str) -> str:
    """Folder of one job's outputs inside the shared folder."""
    return f"{shared_dir(spark)}/upvote/{job}"
