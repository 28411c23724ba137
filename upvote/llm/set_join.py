"""Exact Jaccard join of documents as sets of word shingles, down to linked groups.

Two documents link when their sets of five-word shingles have a similarity of
at least 0.8.  Equal sets are joined once.  Of every other set only a prefix is
indexed: its rarest shingles, as many as a partner could lack and one more, so
that two linked sets always meet in an index list.  Lists are searched with
skipping:

* blocks of sets whose size or place in the list rules a link out are passed over;
* a few pivot sets are compared with the sets of their list first.  Sets similar to
  one pivot are in one group by that answer, and need no comparison with each other;
* sets still apart are dropped if too many of their shingles stand in no other such set;
* sets still apart after some pivots are compared one by one, except where
  their known overlaps with a shared pivot already bound their own too low.

A group of n near copies costs comparisons in proportion to n as long as its sets
are similar to some pivot.  Sets that link with few others are compared one by
one, so that no link between groups is lost; many of them in one list are slow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upvote.llm import hashing
from upvote.llm.bitmaps import bitmap_of, in_bitmap
from upvote.llm.components import connected_components
from upvote.llm.rows import Stored, broadcast_small, free_shuffle_files, persisted, row_key

PERCENT = 80
COMMON_FROM = 16
COMMON_TERMS = 500_000
BUFFERED_SHINGLES = 2_000_000
PAIRS_PER_ROW = 4
PIVOTS = 8
SLOW = 0.7
MARK_RANGES = 1024
BUFFERED_MARKS = 4_000_000


def shingle_sets(part: pa.RecordBatch) -> list[np.ndarray]:
    shingles, rows = hashing.shingle_hashes(*hashing.word_hashes(part.column("text")))
    return [np.unique(shingles[a:b]) for a, b in zip(rows[:-1], rows[1:])]


def set_key(shingles: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal numbers."""
    if not len(shingles):
        return 0
    both = np.array([shingles.sum(), np.bitwise_xor.reduce(hashing.mix(shingles))], dtype=np.uint64)
    return int(hashing.mix(both + np.arange(2, dtype=np.uint64)).sum(dtype=np.uint64).view(np.int64))


def packed_sets(shingles: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, one row after the other, and where each row starts and ends; quick for many short rows."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    own = shingles ^ hashing.mix(row.astype(np.uint64))
    order = np.argsort(own)
    own = own[order]
    new = np.ones(len(row), dtype=bool)
    new[order[1:][own[1:] == own[:-1]]] = False
    return shingles[new], np.concatenate(([0], np.cumsum(new)))[offsets]


def packed_keys(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``set_key`` of each packed set."""
    held = np.flatnonzero(np.diff(offsets))
    keys = np.zeros(len(offsets) - 1, dtype=np.int64)
    if len(held):
        sums = np.add.reduceat(shingles, offsets[held])
        mixed = np.bitwise_xor.reduceat(hashing.mix(shingles), offsets[held])
        keys[held] = (hashing.mix(sums) + hashing.mix(mixed + np.uint64(1))).view(np.int64)
    return keys


def set_marks(shingles: np.ndarray) -> bytes:
    """A set as sorted 32-bit numbers."""
    return np.sort((shingles >> np.uint64(32)).astype(np.uint32)).tobytes()


def _survey(batches):
    """A row for each text's set, and one for each shingle that stands in more than one set of a stretch of the input."""
    held, size = [], 0

    def rows(**columns):
        n = len(columns["n"])
        return pa.RecordBatch.from_arrays([pa.array(columns[c], pa.int64()) if c in columns else pa.nulls(n, pa.int64())
                                           for c in ("key", "n", "set", "shingle")], names=["key", "n", "set", "shingle"])

    def counted():
        terms, counts = np.unique(np.concatenate(held), return_counts=True)
        many = counts > 1
        return rows(n=counts[many], shingle=terms[many].view(np.int64))

    for batch in batches:
        for part in hashing.slices(batch):
            sets = shingle_sets(part)
            yield rows(key=part.column("key"), n=[len(s) for s in sets], set=[set_key(s) for s in sets])
            held.extend(sets)
            size += sum(map(len, sets))
            if size > BUFFERED_SHINGLES:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def common_shingles(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles known to stand in many sets, sorted, and their counts.

    They only set the order in which shingles are indexed; any order gives the
    same links, so the list may be cut at a fixed length.
    """
    rows = (counts.groupBy("shingle").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= COMMON_FROM).orderBy(F.desc("n"), "shingle").limit(COMMON_TERMS).toArrow())
    terms = rows.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return terms[order], rows.column("n").to_numpy()[order]


def _prefixes(common: tuple[np.ndarray, np.ndarray]):
    terms, counts = common

    def index(batches):
        for batch in batches:
            for part in hashing.slices(batch):
                shingles, keys, sizes, places, seen = [], [], [], [], set()
                for s in shingle_sets(part):
                    key = set_key(s)
                    if not len(s) or key in seen:
                        continue
                    seen.add(key)
                    if len(terms):
                        at = np.searchsorted(terms, s)
                        at[at == len(terms)] = 0
                        s = s[np.argsort(np.where(terms[at] == s, counts[at], 0), kind="stable")]
                    indexed = len(s) - -(-PERCENT * len(s) // 100) + 1
                    shingles.append(s[:indexed])
                    keys.append(np.full(indexed, key))
                    sizes.append(np.full(indexed, len(s), dtype=np.int32))
                    places.append(np.arange(indexed, dtype=np.int32))
                if keys:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(shingles).view(np.int64)), *(pa.array(np.concatenate(c)) for c in (keys, sizes, places))],
                        names=["shingle", "set", "n", "place"])

    return index


def _fingerprints(batches):
    """Each set as its sorted 32-bit marks; two sets of a thousand share a mark by chance once in 4000 pairs."""
    for batch in batches:
        for part in hashing.slices(batch):
            sets = shingle_sets(part)
            yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in sets], pa.int64()), pa.array(map(set_marks, sets), pa.binary())],
                                             names=["set", "marks"])


def _overlaps(batches):
    for batch in batches:
        shared = [len(np.intersect1d(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)))
                  for a, b in zip(batch.column("marks_a").to_pylist(), batch.column("marks_b").to_pylist())]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b", "n_a", "n_b")), pa.array(shared, pa.int64())],
                                         names=["a", "b", "n_a", "n_b", "shared"])


def marks_of_texts(texts: DataFrame, members: DataFrame):
    """Function that gives the marks of wanted sets, each from one text that has it.

    ``members`` has the ``set`` of each ``key``, and ``texts`` the ``text`` of each key.
    Each call removes the table that the call before gave, so that only one is on disk.
    """
    last: list[Stored] = []

    def marks(wanted: DataFrame) -> DataFrame:
        while last:
            last.pop().drop()
        chosen = persisted(members.join(wanted, "set", "left_semi").groupBy("set").agg(F.min("key").alias("key")).select("key"))
        last.append(Stored(texts.join(broadcast_small(chosen), "key", "left_semi").select("text").mapInArrow(_fingerprints, "set long, marks binary")))
        return last[0].rows
    return marks


def _compare(pairs: DataFrame, marks) -> DataFrame:
    """Exact overlap of each pair of sets."""
    pairs = persisted(pairs)
    sets = marks(pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct())
    free_shuffle_files(pairs.sparkSession)
    a = sets.select(F.col("set").alias("a"), F.col("marks").alias("marks_a"))
    b = sets.select(F.col("set").alias("b"), F.col("marks").alias("marks_b"))
    return persisted(pairs.join(a, "a").join(b, "b").select("a", "b", "n_a", "n_b", "marks_a", "marks_b")
                     .mapInArrow(_overlaps, "a long, b long, n_a int, n_b int, shared long"))


_NEEDED = f"{PERCENT} * (n_a + n_b) <= {100 + PERCENT} * shared"
_POSSIBLE = (f"a <> b AND {PERCENT} * greatest(n_a, n_b) <= 100 * least(n_a, n_b) "
             f"AND {PERCENT} * (n_a + n_b) <= {100 + PERCENT} * least(n_a - place_a, n_b - place_b)")


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair once, whichever way round it was found."""
    swap = F.col("a") > F.col("b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                        F.when(swap, F.col("n_b")).otherwise(F.col("n_a")).alias("n_a"),
                        F.when(swap, F.col("n_a")).otherwise(F.col("n_b")).alias("n_b")).distinct()


def _side(df: DataFrame, name: str) -> DataFrame:
    return df.select("shingle", F.col("set").alias(name), F.col("n").alias(f"n_{name}"), F.col("place").alias(f"place_{name}"),
                     F.col("component").alias(f"component_{name}"))


def _near_groups(links: DataFrame) -> DataFrame:
    """A set reachable from each linked set, by two looks at its neighbours.

    Sets with the same answer are in one component.  Most sets link with the
    pivot that comes first by hash, so nearly all of a component agree on it.
    """
    first = F.struct(F.xxhash64("b", F.lit(0)), F.col("b").alias("set"))
    both = links.select("a", "b").union(links.select("b", "a")).union(links.selectExpr("a", "a")).union(links.selectExpr("b", "b"))
    seen = both.groupBy("a").agg(F.min(first).alias("seen"))
    return (both.join(seen.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("seen").alias("seen"))
            .select(F.col("a").alias("node"), F.col("seen.set").alias("component")))


def _open_lists(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists that hold sets of more than one group, with each set's group and the list's largest group."""
    state = (lists.join(groups.withColumnRenamed("node", "set"), "set", "left")
             .withColumn("component", F.coalesce("component", "set")))
    still = (state.groupBy("shingle", "component").agg(F.count("*").alias("n_same"))
             .groupBy("shingle").agg(F.sum("n_same").alias("n_all"), F.max("n_same").alias("n_most"),
                                     F.max_by("component", F.struct("n_same", "component")).alias("most"))
             .where("n_most < n_all"))
    return persisted(state.join(still, "shingle"))


def _unpacked(batch: pa.RecordBatch, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of a batch's sets whose numbers a bitmap holds, and each one's row; a bitmap can't hold 0, so set 0 always counts."""
    sets = batch.column("set").to_numpy().view(np.uint64)
    rows = np.flatnonzero(in_bitmap(wanted, sets) | (sets == 0))
    marks = batch.column("marks").take(pa.array(rows)).to_pylist()
    return np.frombuffer(b"".join(marks), np.uint32), np.repeat(rows, [len(m) // 4 for m in marks])


def _for_bitmap(marks: np.ndarray) -> np.ndarray:
    """Marks as 64-bit numbers that a bitmap can hold."""
    return marks.astype(np.uint64) << np.uint64(3) | np.uint64(1)


def _mark_ranges(wanted: np.ndarray):
    """The sets' marks by range, many to a row, which takes a fraction of the disk that a row each would."""
    def packed(held):
        marks = np.sort(np.concatenate(held))
        marks = marks[np.append([True, True], marks[2:] != marks[:-2])[:len(marks)]]
        ends = np.searchsorted(marks, np.arange(1, MARK_RANGES, dtype=np.uint32) * np.uint32((1 << 32) // MARK_RANGES))
        parts = [(i, part.tobytes()) for i, part in enumerate(np.split(marks, ends)) if len(part)]
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()), pa.array([m for _, m in parts], pa.binary())], names=["range", "marks"])

    def ranges(batches):
        held, size = [], 0
        for batch in batches:
            held.append(_unpacked(batch, wanted)[0])
            size += len(held[-1])
            if size > BUFFERED_MARKS:
                yield packed(held)
                held, size = [], 0
        if size:
            yield packed(held)
    return ranges


def _repeated_marks(part: pa.Table) -> pa.Table:
    """The marks that stand more than once in a range."""
    marks = np.sort(np.frombuffer(b"".join(part.column("marks").to_pylist()), np.uint32))
    return pa.table({"mark": _for_bitmap(np.unique(marks[1:][marks[1:] == marks[:-1]])).view(np.int64)})


def _lone_marks(wanted: np.ndarray, repeated: np.ndarray):
    """Each wanted set with the number of its marks that are not in a bitmap."""
    def count(batches):
        for batch in batches:
            marks, row = _unpacked(batch, wanted)
            lone = np.bincount(row[~in_bitmap(repeated, _for_bitmap(marks))], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("set"), pa.array(lone, pa.int32())], names=["set", "n_alone"])
    return count


def _linkable(lists: DataFrame, marks) -> DataFrame:
    """The lists less the sets that can link with no other in them.

    A shingle that no other of these sets has is in no overlap.  Sets with too many such
    shingles are dropped, and the number bounds the overlaps of the others as ``place`` does.
    """
    wanted = persisted(lists.select("set").distinct())
    held, among = marks(wanted), bitmap_of(wanted, "set")
    repeated = persisted(held.mapInArrow(_mark_ranges(among), "range int, marks binary").groupBy("range").applyInArrow(_repeated_marks, "mark long"))
    alone = persisted(held.mapInArrow(_lone_marks(among, bitmap_of(repeated, "mark")), "set long, n_alone int")
                      .groupBy("set").agg(F.min("n_alone").alias("n_alone")))
    free_shuffle_files(lists.sparkSession)
    return (lists.join(alone, "set", "left").withColumn("place", F.greatest("place", "n_alone"))
            .where(f"100 * (n - place) >= {PERCENT} * n").select("shingle", "set", "n", "place"))


def link_sets(lists: DataFrame, marks) -> DataFrame:
    """Components of the sets that the index lists bring together.

    ``lists`` has ``shingle``, ``set``, ``n`` and ``place``; ``marks`` gives a table of
    wanted sets' ``set`` and ``marks``, their shingles as sorted 32-bit numbers.
    """
    state, compared, work = lists.withColumn("component", F.col("set")), None, None
    while True:
        last = work is not None and work <= PAIRS_PER_ROW * rows
        if last:
            left = _side(state.where("component <> most"), "a")
        else:
            block = F.floor(F.log("n") / F.log(F.lit(100 / PERCENT)))
            order = F.xxhash64("set", F.lit(work or 0))
            pivot = (state.groupBy("shingle", block.alias("block"), F.pmod(order, F.lit(PIVOTS)).alias("slot"))
                     .agg(F.min_by(F.struct("set", "n", "place", "component"), order).alias("p")))
            left = _side(pivot.select("shingle", "p.*"), "a")
        pairs = _ordered(left.join(_side(state, "b"), "shingle").where("component_a <> component_b").where(_POSSIBLE))
        if compared is not None:
            pairs = _without_bounded(pairs.join(compared, ["a", "b"], "left_anti"), compared)
        found, pairs = _compare(pairs, marks), None
        free_shuffle_files(found.sparkSession)
        compared = found if compared is None else compared.union(found)
        if last:
            break
        groups = persisted(_near_groups(compared.where(_NEEDED)))
        state = _open_lists(state.select("shingle", "set", "n", "place"), groups)
        if work is None:
            state = _open_lists(_linkable(state, marks), groups)
        before = work
        rows, work = state.agg(F.count("*"), F.coalesce(F.sum(F.col("n_all") - F.col("n_most")), F.lit(0))).first()
        if not rows:
            break
        if before is not None and work > SLOW * before:
            work = 0
    return persisted(connected_components(compared.where(_NEEDED)))


def _without_bounded(pairs: DataFrame, compared: DataFrame) -> DataFrame:
    """Drop pairs that cannot link, by their overlaps with a set that both were compared with."""
    answers = (compared.select(F.col("a").alias("set"), F.col("b").alias("pivot"), "shared")
               .union(compared.select("b", "a", "shared"))
               .groupBy("set").agg(F.max_by(F.struct("pivot", "shared"), F.xxhash64("pivot")).alias("answer")))
    a, b = (answers.select(F.col("set").alias(s), F.col("answer").alias(f"answer_{s}")) for s in "ab")
    most = "least(answer_a.shared + n_b - answer_b.shared, answer_b.shared + n_a - answer_a.shared)"
    return (pairs.join(a, "a", "left").join(b, "b", "left")
            .where(f"NOT coalesce(answer_a.pivot = answer_b.pivot AND {PERCENT} * (n_a + n_b) > {100 + PERCENT} * {most}, false)")
            .select("a", "b", "n_a", "n_b"))


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shingle count and linked group of every document.

    Returns ``key``, ``n_shingles`` and ``component``, one row per input row.  The
    key is the integer id, or a hash of the text where the id is null; the
    component is the smallest key reachable by links.  A text of fewer than
    five words is one shingle; a null, empty or blank text has none and is
    linked with nothing.
    """
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    survey = persisted(texts.mapInArrow(_survey, "key long, n long, set long, shingle long"))
    members = survey.where("shingle IS NULL").select("key", "n", "set")
    common = common_shingles(survey.where("shingle IS NOT NULL"))
    index = texts.select("text").mapInArrow(_prefixes(common), "shingle long, set long, n int, place int")
    near = "PARTITION BY shingle ORDER BY n, set"
    lists = persisted(index.selectExpr("*", f"lag(n) OVER ({near}) AS smaller", f"lead(n) OVER ({near}) AS larger")
                      .where(f"{PERCENT} * n <= 100 * smaller OR {PERCENT} * larger <= 100 * n")
                      .select("shingle", "set", "n", "place").distinct())
    free_shuffle_files(docs.sparkSession)
    groups = link_sets(lists, marks_of_texts(texts, members)).select(F.col("node").alias("set"), F.col("component").alias("class"))
    classed = persisted(members.where("n > 0").join(groups, "set", "left").withColumn("class", F.coalesce("class", "set")))
    least = classed.groupBy("class").agg(F.min("key").alias("component"))
    return (classed.join(least, "class").select("key", F.col("n").alias("n_shingles"), "component")
            .union(members.where("n = 0").select("key", "n", F.col("key"))))
