"""Write-once output folders: every write goes to a new folder, nothing is deleted.

A job that replaces its previous output writes a new ``run=<id>`` folder and
readers take the latest; a stream batch that is replayed writes a new
``attempt=<id>`` folder under its batch and readers take one committed
attempt per batch.  Run ids sort by time, so "latest" is the greatest id.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"


def new_id() -> str:
    """A time-ordered unique id such as ``20270110T110500123456-1a2b3c4d``."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sorted names of the sub-folders of ``path`` starting with ``prefix``."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def committed(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, f"{path}/{SUCCESS}")
    return bool(fs.exists(p))


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def fresh_run(base: str) -> str:
    """A new run folder under ``base``."""
    return f"{base.rstrip('/')}/run={new_id()}"


def latest_run(spark: SparkSession, base: str, part: str | None = None) -> str | None:
    """The newest run folder of ``base`` whose ``part`` (or itself) is committed."""
    for name in reversed(children(spark, base, "run=")):
        folder = f"{base.rstrip('/')}/{name}"
        if committed(spark, f"{folder}/{part}" if part else folder):
            return folder
    return None


def write_attempt(df: DataFrame, batch_folder: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new attempt of one batch; returns the attempt folder."""
    target = f"{batch_folder.rstrip('/')}/attempt={new_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    return target


def batch_attempts(spark: SparkSession, path: str, one_per_batch: bool) -> list[str]:
    """Committed attempt folders of every batch under ``path``.

    With ``one_per_batch`` only the first committed attempt of each batch is
    kept, which makes an append-only output exactly-once across replays.
    """
    out = []
    for batch in children(spark, path, "batch="):
        folder = f"{path.rstrip('/')}/{batch}"
        done = [f"{folder}/{a}" for a in children(spark, folder, "attempt=")
                if committed(spark, f"{folder}/{a}")]
        out.extend(done[:1] if one_per_batch else done)
    return out


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 one_per_batch: bool = True) -> DataFrame:
    """The rows of the committed batches under ``path`` (empty when there are none)."""
    folders = batch_attempts(spark, path, one_per_batch)
    if not folders:
        return spark.createDataFrame([], schema)
    cols = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(*folders).select(*cols)
