"""Row keys, shared checkpoints and checked broadcasts."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upvote.workspace import job_dir, shared_dir

BROADCAST_ROWS = 1_000_000


def row_key(id_col: str, text_col: str) -> Column:
    """The row's id, or a hash of its text where the id is null."""
    return F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, behind as many underscores as tell it from the table's columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def spread(hashed: Column) -> Column:
    """Number from 0 to below 1 for a hash, in steps fine enough to pick a small sample of any table."""
    return (F.pmod(hashed, F.lit(1_000_000)) + F.pmod(F.xxhash64(hashed), F.lit(1_000_000)) / 1e6) / 1e6


def persisted(df: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it from there.

    Later steps neither repeat its work nor depend on the executors that made it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def free_shuffle_files(spark: SparkSession) -> None:
    """Have Spark remove the shuffle files behind tables that are stored by now and whose plans nothing refers to.

    Spark does so once its driver has collected those plans, which can take half an hour.  Python's tables refer
    to them until collected too, and Spark itself keeps the last job's plan, hence the small job.
    """
    gc.collect()
    spark.range(1).groupBy("id").count().collect()
    spark.sparkContext._jvm.System.gc()


class Stored:
    """A table written as Parquet to the shared folder, smaller there than a checkpoint.

    ``rows`` reads it; ``drop`` removes it once nothing needs it any more.
    """

    def __init__(self, df: DataFrame):
        self.spark, self._path = df.sparkSession, f"{job_dir(df.sparkSession, 'stored')}/{uuid.uuid4().hex}"
        df.write.parquet(self._path)
        free_shuffle_files(self.spark)
        self.rows = self.spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow table of at most a million rows; leave a larger one to a shuffle join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
