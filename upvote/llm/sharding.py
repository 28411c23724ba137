"""Uniform shuffle of a table into shards of exact size, by a hypergeometric count matrix.

A shuffled table of N rows is cut into runs of slots, one or more runs to a
shard.  How many rows of an input partition land in each run follows a
multivariate hypergeometric law.  Drawing these counts first, and only then
which rows they are, gives every order of the table the same chance while each
shard gets exactly its rows.  So: count the rows of every partition, draw its
counts, deal its rows out at random by them, exchange, and shuffle each run.

The matrix of partitions by runs is never built.  It is drawn along a binary
tree over the partitions, with a seed for each node, so a task draws only the
row of its own partition and a task that is run again draws the same one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_ROWS = 250_000
# numpy draws from urns of up to this many balls.
URN = 10 ** 9


def split_counts(rng: np.random.Generator, counts: np.ndarray, drawn: int) -> np.ndarray:
    """Counts by run of ``drawn`` rows taken at random from ``counts`` rows by run.

    From a large urn each row is first taken on its own with the right chance;
    then as many rows as are too many or too few, chosen at random, change sides.
    """
    total = int(counts.sum())
    if total < URN:
        return rng.multivariate_hypergeometric(counts, drawn, method="marginals")
    taken = rng.binomial(counts, drawn / total)
    over = int(taken.sum()) - drawn
    pool = np.cumsum(taken if over > 0 else counts - taken)
    chosen = np.zeros(0, np.int64)
    while len(chosen) < abs(over):
        more = np.concatenate((chosen, rng.integers(0, pool[-1], 2 * abs(over))))
        chosen = more[np.sort(np.unique(more, return_index=True)[1])]
    changed = np.bincount(np.searchsorted(pool, chosen[:abs(over)], side="right"), minlength=len(counts))
    return taken - np.sign(over) * changed


def partition_counts(rows: Sequence[int], runs: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """Row ``partition`` of the count matrix: how many of its rows go to each run.

    ``rows`` are the rows of every partition and ``runs`` those of every run; both have the same sum.
    """
    upto = np.concatenate(([0], np.cumsum(np.asarray(rows, dtype=np.int64))))
    low, high, counts = 0, len(rows), np.asarray(runs, dtype=np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = split_counts(rng, counts, int(upto[middle] - upto[low]))
        counts, low, high = (left, low, middle) if partition < middle else (counts - left, middle, high)
    return counts


def run_sizes(total: int, shards: int, run_rows: int = RUN_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size, shard and first slot of every run; shards differ by at most one row, and so do a shard's runs."""
    shard_rows = total // shards + (np.arange(shards) < total % shards)
    runs = max(1, -(-int(shard_rows[0]) // run_rows))
    sizes = shard_rows[:, None] // runs + (np.arange(runs) < (shard_rows % runs)[:, None])
    first = np.cumsum(sizes, axis=1) - sizes
    return sizes.ravel(), np.repeat(np.arange(shards), runs), first.ravel()


def _deal(rows: Sequence[int], total: int, shards: int, run_rows: int, seed: int):
    def deal(batches):
        sizes, shard, first = run_sizes(total, shards, run_rows)
        partition = TaskContext.get().partitionId()
        expected = rows[partition] if partition < len(rows) else 0
        targets, at = None, 0
        for batch in batches:
            if targets is None:
                counts = partition_counts(rows, sizes, partition, seed)
                rng = np.random.default_rng([seed, partition])
                targets = rng.permutation(np.repeat(np.arange(len(sizes), dtype=np.int32), counts))
            run = targets[at:at + batch.num_rows]
            at += batch.num_rows
            if at > expected:
                break
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(run), pa.array(shard[run], pa.int32()), pa.array(first[run], pa.int64()),
                 pa.array(rng.integers(-2 ** 63, 2 ** 63, len(run)))], names=["row", "run", "shard", "first", "place"])
        if at != expected:
            raise RuntimeError(f"partition {partition} had {expected} rows when counted and has others now; pass a stored table")
    return deal


def shuffle_into_shards(table: DataFrame, shards: int, seed: int = 11, run_rows: int = RUN_ROWS) -> DataFrame:
    """Every row of ``table`` with its ``shard`` (from 0) and its ``slot`` there (from 0, without gaps).

    Shard sizes differ by at most one row, and every order of the rows is
    equally likely.  A row is dealt out whatever it holds, so nulls, repeated
    rows and long texts need no care, and copies spread evenly; no rows give no
    rows.  Input columns named ``shard`` or ``slot`` are replaced.

    The table is read twice, once for its rows by partition, and must give the
    same partitions each time, as stored and checkpointed tables do; the job
    fails if it doesn't.  No task holds more than ``run_rows`` rows of a shard.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    found = dict(table.groupBy(F.spark_partition_id().alias("p")).count().collect())
    rows = [found.get(p, 0) for p in range(max(found, default=-1) + 1)]
    kept = [F.col(f"`{c}`") for c in table.columns if c not in ("shard", "slot")]
    packed = table.select(F.struct(*kept).alias("row"))
    schema = T.StructType([packed.schema["row"], *(T.StructField(n, t) for n, t in (
        ("run", T.IntegerType()), ("shard", T.IntegerType()), ("first", T.LongType()), ("place", T.LongType())))])
    dealt = packed.mapInArrow(_deal(rows, sum(rows), shards, run_rows, seed), schema)
    slot = F.col("first") + F.row_number().over(Window.partitionBy("run").orderBy("place")) - 1
    return dealt.withColumn("slot", slot).select("row.*", "shard", "slot")
