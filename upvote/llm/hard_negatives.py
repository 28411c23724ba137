"""Hard negatives by an exact search in a multiway hyperplane tree.

A hard negative of an anchor looks like its positives but has another label: its
inner product with the anchor lies in a window below that of a positive.  One
more component makes all vectors equally long, so that such a window is a ring
around the anchor.  Every node of the tree has split points; a row belongs to the
nearest one.  For each split point the node knows within what distances every
sibling's rows lie, and a sibling is skipped when no such row can be in the ring.
What is left are leaves, kept in blocks of rows that are compared exactly.

The split points come from a bounded sample; every row is in a leaf.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upvote.llm.rows import persisted, spread

SAMPLE_ROWS = 20_000
WAYS = 12
LEAF_ROWS = 4096
QUERY_ROWS = 512
NO_LIMIT = float(1 << 60)


@dataclass
class Node:
    """Split points of one node, its subtrees by split point (a number is a leaf), and their distances from every split point."""

    number: int
    points: np.ndarray
    below: list = field(default_factory=list)
    least: np.ndarray | None = None
    greatest: np.ndarray | None = None


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * x @ points.T, 0))


def _grow(sample: np.ndarray, share: float, nodes: list[Node], leaves: list[int]) -> Node | int:
    """Split a sample, each row of which stands for ``share`` rows, until its parts are small enough for leaves."""
    if len(sample) * share > LEAF_ROWS and len(sample) > WAYS:
        chosen = [0]
        near = _distances(sample, sample[:1])[:, 0]
        while len(chosen) < WAYS and near.max() > 1e-6:
            chosen.append(int(near.argmax()))
            near = np.minimum(near, _distances(sample, sample[chosen[-1:]])[:, 0])
        if len(chosen) > 1:
            node = Node(len(nodes), sample[chosen])
            nodes.append(node)
            side = _distances(sample, node.points).argmin(1)
            node.below = [_grow(sample[side == j], share, nodes, leaves) for j in range(len(chosen))]
            node.least = np.full((len(chosen),) * 2, np.inf)
            node.greatest = np.full((len(chosen),) * 2, -np.inf)
            return node
    leaves.append(len(leaves))
    return leaves[-1]


def _descend(tree, x: np.ndarray, seen=None) -> np.ndarray:
    """Leaf of every row; ``seen`` is told each node's distances and the side every row takes."""
    if isinstance(tree, int):
        return np.full(len(x), tree)
    d = _distances(x, tree.points)
    side, out = d.argmin(1), np.zeros(len(x), np.int64)
    if seen:
        seen(tree, d, side)
    for j, below in enumerate(tree.below):
        rows = side == j
        if rows.any():
            out[rows] = _descend(below, x[rows], seen)
    return out


def _survivors(tree, x: np.ndarray, near: np.ndarray, far: np.ndarray, rows: np.ndarray):
    """Leaves that may hold a row between ``near`` and ``far`` of a query, with the queries that must look there."""
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows
        return
    d = _distances(x[rows], tree.points)
    for j, below in enumerate(tree.below):
        closest = np.maximum(tree.least[:, j] - d, d - tree.greatest[:, j])
        furthest = d + tree.greatest[:, j]
        slack = 1e-6 * (1 + d)
        open_ = ((closest <= far[rows, None] + slack) & (furthest >= near[rows, None] - slack)).all(1)
        yield from _survivors(below, x, near, far, rows[open_])


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Rows with one more component that gives all of them the squared length ``longest``."""
    return np.column_stack((x, np.sqrt(np.maximum(longest - (x ** 2).sum(1), 0))))


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def _sample(rows: DataFrame, total: int, dim: int) -> np.ndarray:
    """About ``SAMPLE_ROWS`` of the vectors, or all of fewer, picked by a hash of their ids.

    Every task picks its own share, so that no more than the sample reaches the driver from any number of tasks.
    """
    picked = rows.where(spread(F.xxhash64("id")) < SAMPLE_ROWS / max(total, 1)).select("v").toArrow()
    return _matrix(picked.column("v").combine_chunks(), dim)


def _pack(dim: int):
    """Runs of rows of one leaf and part, each as one row."""
    def pack(batches):
        for batch in batches:
            leaf, part = batch.column("leaf").to_numpy(), batch.column("part").to_numpy()
            ids, labels, v = batch.column("id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch.column("v"), dim)
            starts = np.flatnonzero(np.diff(leaf, prepend=-1) | np.diff(part, prepend=-1))
            runs = list(zip(starts.tolist(), [*starts[1:].tolist(), len(leaf)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf[starts]), pa.array(part[starts]), *(pa.array([c[a:b].tobytes() for a, b in runs], pa.binary()) for c in (ids, labels, v))],
                names=["leaf", "part", "ids", "labels", "vectors"])
    return pack


class HyperplaneTree:
    """Rows of ``id``, ``label`` and ``v`` in the leaves of a tree, ready for searches."""

    def __init__(self, rows: DataFrame, dim: int):
        self.dim = dim
        norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
        total, longest = rows.agg(F.count("*"), F.max(norm)).first()
        self.longest = longest or 0.0
        sample = _sample(rows, total, dim)
        self.nodes, leaves = [], []
        self.root = _grow(_lifted(sample, self.longest), total / max(len(sample), 1), self.nodes, leaves)
        placed = self._placed(rows)
        self.parts = {leaf: -(-n // LEAF_ROWS) for leaf, n in placed.groupBy("leaf").count().collect()}
        parts = rows.sparkSession.createDataFrame(list(self.parts.items()), "leaf int, parts long")
        self.blocks = persisted(placed.join(F.broadcast(parts), "leaf").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
                                .repartition("leaf", "part").sortWithinPartitions("leaf", "part").select("leaf", "part", "id", "label", "v")
                                .mapInArrow(_pack(dim), "leaf int, part int, ids binary, labels binary, vectors binary"))
        self._measure()

    def _placed(self, rows: DataFrame) -> DataFrame:
        root, longest, dim = self.root, self.longest, self.dim

        def place(batches):
            for batch in batches:
                leaf = _descend(root, _lifted(_matrix(batch.column("v"), dim), longest))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], names=["id", "label", "v", "leaf"])
        return rows.select("id", "label", "v").mapInArrow(place, "id long, label long, v array<double>, leaf int")

    def _measure(self) -> None:
        """Fill in within what distances of each split point every subtree's rows lie."""
        root, longest, dim = self.root, self.longest, self.dim

        def measure(batches):
            for batch in batches:
                out = []

                def note(node, d, side):
                    for j in np.unique(side).tolist():
                        low, high = d[side == j].min(0), d[side == j].max(0)
                        out.extend((node.number, i, j, a, b) for i, (a, b) in enumerate(zip(low.tolist(), high.tolist())))

                for v in batch.column("vectors").to_pylist():
                    _descend(root, _lifted(np.frombuffer(v).reshape(-1, dim), longest), note)
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["node", "i", "j", "low", "high"])

        found = (self.blocks.select("vectors").mapInArrow(measure, "node long, i long, j long, low double, high double")
                 .groupBy("node", "i", "j").agg(F.min("low"), F.max("high")).collect())
        for node, i, j, low, high in found:
            self.nodes[node].least[i, j], self.nodes[node].greatest[i, j] = low, high

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """The ``k`` rows with the highest inner products for every query.

        A query has ``anchor``, ``case``, ``label``, ``same`` (whether rows must
        have its label or another), ``low`` and ``high`` (what the product may be)
        and ``v``.  Its own leaf is searched first; where that gives ``k`` rows,
        only better ones are looked for elsewhere.
        """
        first = self._visit(queries, k, own=True).groupBy("anchor", "case").agg(F.count("*").alias("n"), F.min("score").alias("found"))
        better = (queries.join(first.where(F.col("n") >= k), ["anchor", "case"], "left")
                  .withColumn("low", F.greatest("low", F.coalesce("found", F.lit(-NO_LIMIT)))).select(queries.columns))
        return self._visit(better, k, own=False)

    def _visit(self, queries: DataFrame, k: int, own: bool) -> DataFrame:
        root, parts, dim, longest = self.root, self.parts, self.dim, self.longest

        def send(batches):
            for batch in batches:
                for start in range(0, batch.num_rows, QUERY_ROWS):
                    part = batch.slice(start, QUERY_ROWS)
                    v = _matrix(part.column("v"), dim)
                    low, high = part.column("low").to_numpy(), part.column("high").to_numpy()
                    x, size = np.column_stack((v, np.zeros(len(v)))), (v ** 2).sum(1) + longest
                    if own:
                        home = _descend(root, x)
                        visits = ((j, np.flatnonzero(home == j)) for j in np.unique(home).tolist())
                    else:
                        near, far = np.sqrt(np.maximum(size - 2 * high, 0)), np.sqrt(np.maximum(size - 2 * low, 0))
                        visits = _survivors(root, x, near, far, np.flatnonzero(low <= high))
                    for leaf, rows in visits:
                        asked = part.take(pa.array(rows))
                        asked = pa.RecordBatch.from_arrays([*asked.columns[:-1], pa.array([r.tobytes() for r in v[rows]], pa.binary())], names=asked.schema.names)
                        sink = pa.BufferOutputStream()
                        with pa.ipc.new_stream(sink, asked.schema) as writer:
                            writer.write_batch(asked)
                        n = parts.get(leaf, 0)
                        yield pa.RecordBatch.from_arrays([pa.array([leaf] * n, pa.int32()), pa.array(range(n), pa.int32()),
                                                          pa.array([sink.getvalue().to_pybytes()] * n, pa.binary())], names=["leaf", "part", "queries"])

        def compare(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
                    x, asked = np.frombuffer(row["vectors"]).reshape(-1, dim), pa.ipc.open_stream(row["queries"]).read_all()
                    anchor, case, label, same, low, high, v = (asked.column(c).to_pylist() for c in ("anchor", "case", "label", "same", "low", "high", "v"))
                    products = np.array([np.frombuffer(q) for q in v]) @ x.T
                    out = []
                    for i, score in enumerate(products):
                        fit = np.flatnonzero(((labels == label[i]) == same[i]) & (score >= low[i]) & (score <= high[i]) & (ids != anchor[i]))
                        best = fit[np.lexsort((ids[fit], -score[fit]))[:k]]
                        out.extend((anchor[i], case[i], int(ids[j]), float(score[j])) for j in best)
                    if out:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["anchor", "case", "id", "score"])

        sent = queries.select("anchor", "case", "label", "same", "low", "high", "v").mapInArrow(send, "leaf int, part int, queries binary")
        best = Window.partitionBy("anchor", "case").orderBy(F.desc("score"), "id")
        return (sent.join(self.blocks, ["leaf", "part"]).select("queries", "ids", "labels", "vectors")
                .mapInArrow(compare, "anchor long, case long, id long, score double")
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                        positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor's most similar rows of its label, the most similar rows of other labels within a window.

    Similarity is the inner product.  A negative's must lie between the two
    percentages of ``window`` of the positive's.  Higher products come first,
    ties by smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` from
    1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, label or vector, with a component that is null or not
    finite, or of another length than most take no part; of rows sharing an id
    one does.  Anchors without positives or negatives, as in an empty table, give no rows.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), v.alias("v"), is_anchor.alias("asked"))
              .where("id IS NOT NULL AND label IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))")
              .groupBy("id").agg(F.max(F.struct("label", "v", "asked")).alias("row")).select("id", "row.*"))
    usable = persisted(usable)
    common = usable.groupBy(F.size("v").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    rows = usable.where(F.size("v") == (common["dim"] if common else 1))
    tree = HyperplaneTree(rows, common["dim"] if common else 1)
    anchors = rows.where("asked").select(F.col("id").alias("anchor"), "label", "v")
    alike = persisted(tree.search(anchors.selectExpr("anchor", "0L AS case", "label", "true AS same", f"double({-NO_LIMIT}) AS low", f"double({NO_LIMIT}) AS high", "v"), positives)
                      .select("anchor", F.col("id").alias("case"), F.col("score").alias("positive_score")))
    low, high = (F.col("positive_score") * share / 100 for share in window)
    slack = F.abs("positive_score") * 1e-12
    asked = alike.join(anchors, "anchor").select("anchor", "case", "label", F.lit(False).alias("same"), (low - slack).alias("low"), (high + slack).alias("high"), "v")
    return (tree.search(asked, negatives).join(alike, ["anchor", "case"])
            .select(F.col("anchor").alias("anchor_id"), F.col("case").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
