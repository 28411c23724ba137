"""Nearest neighbours by randomly rotated one-bit codes with error bounds.

Every vector is centred, scaled to length one and rotated by a random matrix;
one sign bit per dimension is kept, with the vector's length and how well its
bits fit it.  From these a query's inner product with the vector is estimated
within a bound that holds with high probability.  Only vectors whose least
possible distance beats the k-th greatest possible one are measured exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOUND = 4.0
QUERY_ROWS = 512


def _vectors(column: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors as doubles, and which rows they are."""
    values, rows = [], []
    for i, v in enumerate(column.to_numpy(zero_copy_only=False)):
        if v is not None and len(v) == dim:
            v = np.asarray(v, dtype=np.float64)
            if np.isfinite(v).all() and v.any():
                values.append(v)
                rows.append(i)
    return np.array(values).reshape(-1, dim), np.array(rows, dtype=np.int64)


def _packed(dim: int, most: int | None = None):
    """Blocks of usable vectors: their ids and values, each as one run of bytes."""
    def pack(batches):
        for batch in batches:
            x, rows = _vectors(batch.column("v"), dim)
            ids = batch.column("id").to_numpy(zero_copy_only=False)[rows].astype(np.int64)
            step = most or max(len(ids), 1)
            for i in range(0, len(ids), step):
                yield pa.RecordBatch.from_arrays([pa.array([ids[i:i + step].tobytes()]), pa.array([x[i:i + step].tobytes()])],
                                                 names=["ids", "vectors"])
    return pack


def _coded(center: np.ndarray, rotation: np.ndarray):
    def code(batches):
        for batch in batches:
            bits, norms, fits = [], [], []
            for raw in batch.column("vectors").to_pylist():
                x = np.frombuffer(raw).reshape(-1, len(center)) - center
                norm = np.linalg.norm(x, axis=1)
                turned = (x / np.maximum(norm, 1e-300)[:, None]) @ rotation
                bits.append(np.packbits(turned > 0, axis=1).tobytes())
                norms.append(norm.tobytes())
                fits.append(np.maximum(np.abs(turned).sum(axis=1) / np.sqrt(len(center)), 1e-9).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("ids"), batch.column("vectors"), pa.array(bits, pa.binary()),
                                              pa.array(norms, pa.binary()), pa.array(fits, pa.binary())],
                                             names=["ids", "vectors", "bits", "norms", "fits"])
    return code


def _search(center: np.ndarray, rotation: np.ndarray, k: int):
    dim = len(center)

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, x = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"]).reshape(-1, dim)
                query_ids, queries = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["queries"]).reshape(-1, dim)
                norm, fit = np.frombuffer(row["norms"]), np.frombuffer(row["fits"])
                signs = np.unpackbits(np.frombuffer(row["bits"], np.uint8).reshape(len(ids), -1), axis=1, count=dim) * 2.0 - 1
                q = queries - center
                q_norm = np.linalg.norm(q, axis=1)
                unit = (q / np.maximum(q_norm, 1e-300)[:, None]) @ rotation
                product = unit @ signs.T / np.sqrt(dim) / fit
                error = BOUND * np.sqrt(np.maximum(1 - fit ** 2, 0)) / fit / np.sqrt(max(dim - 1, 1))
                base, scale = q_norm[:, None] ** 2 + norm ** 2, 2 * q_norm[:, None] * norm
                least, greatest = base - scale * (product + error), base - scale * (product - error)
                # An id that is repeated counts once among the k nearest.
                order = np.argsort(ids, kind="stable")
                names, heads = np.unique(ids[order], return_index=True)
                most = np.minimum.reduceat(greatest[:, order], heads, axis=1)
                out = []
                for i, query in enumerate(query_ids):
                    others = ids != query
                    high = most[i][names != query]
                    limit = np.partition(high, k - 1)[k - 1] if len(high) > k else np.inf
                    near = np.flatnonzero(others & (least[i] <= limit + 1e-9))
                    exact = np.sqrt(((x[near] - queries[i]) ** 2).sum(axis=1))
                    seen = set()
                    for j in np.lexsort((ids[near], exact)):
                        if len(seen) == k:
                            break
                        if ids[near[j]] not in seen:
                            seen.add(ids[near[j]])
                            out.append((query, ids[near[j]], exact[j]))
                if out:
                    a, b, c = zip(*out)
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.float64())],
                                                     names=["query_id", "vec_id", "score"])
    return search


def nearest_neighbors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                      vector_col: str = "embedding", seed: int = 7) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each query, by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the exact
    distance in double precision); ties go to the smaller id.  Rows with the
    query's own id are no candidates.  Vectors that are null, zero, not finite
    or of another length than most take no part, nor do rows without an id.
    Every query block meets every block of vectors once.
    """
    def usable(df):
        return df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))

    common = vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    dim = common["dim"] if common else 1

    def add_up(batches):
        for batch in batches:
            x, _ = _vectors(batch.column("v"), dim)
            yield pa.RecordBatch.from_arrays([pa.array([len(x)], pa.int64()), pa.array([x.sum(axis=0)], pa.list_(pa.float64()))], names=["n", "total"])

    sums = (usable(vectors).mapInArrow(add_up, "n long, total array<double>")
            .select("n", F.posexplode("total").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x"), F.sum("n").alias("n")).collect())
    center = np.zeros(dim)
    for r in sums:
        center[r["i"]] = r["x"] / max(r["n"], 1)
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))[0]

    blocks = usable(vectors).mapInArrow(_packed(dim), "ids binary, vectors binary")
    coded = blocks.mapInArrow(_coded(center, rotation), "ids binary, vectors binary, bits binary, norms binary, fits binary")
    asked = usable(queries).mapInArrow(_packed(dim, QUERY_ROWS), "ids binary, vectors binary")
    found = (coded.crossJoin(asked.toDF("query_ids", "queries"))
             .mapInArrow(_search(center, rotation, k), "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    return (found.selectExpr("query_id", "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank", "vec_id", "score")
            .where(F.col("rank") <= k))
