"""Collocations: phrases whose words occur together far more often than their parts foretell.

Frequent phrases are mined by sampling.  A sample of the places where phrases
start, counted with a lower limit, proposes phrases.  A pass over all texts then counts exactly the proposed
phrases and their negative border: phrases that were not proposed although both
their beginning and their end, one word shorter, were.  Where a border phrase
turns out to be frequent the sample had missed something; it joins the proposed
ones, and another pass counts the border that this opens.  When no border phrase
is frequent, no phrase that was never counted can be, so all are found.

The proposed phrases travel as a bitmap of bounded size.  A phrase taken for a
proposed one by chance is only counted needlessly, so a bitmap that fills up
costs time and changes no result.  Phrases are told apart by 61-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upvote.llm.bitmaps import bitmap_bits, bitmap_of, in_bitmap
from upvote.llm.hashing import mix, running_sums, slices, span_hashes, text_bytes, word_spans
from upvote.llm.rows import broadcast_small, persisted

MOST_WORDS = 5
SAMPLE = 0.2
# The sample proposes phrases that occur there a quarter as often as one just frequent enough would on average.
SAMPLE_SHARE = 0.25
SLICE_BYTES = 1 << 20
MOST_TALLIES = 1_000_000

TALLY = "phrase long, n long"
HEADS = [f"head{k}" for k in range(1, MOST_WORDS)]
TAILS = [f"tail{k}" for k in range(1, MOST_WORDS)]

_STEP = np.uint64(0xD6E8FEB86659FD93)
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[*b" \t"]] = True


class _Words:
    """Words of a run of texts, with the hash of every phrase that starts at each of them.

    The last three bits of a phrase's hash are its number of words.
    """

    def __init__(self, texts: pa.Array, spaces: np.ndarray):
        self.raw, rows = text_bytes(texts)
        self.starts, self.ends, offsets = word_spans(self.raw, rows, _BETWEEN)
        self.hashes = span_hashes(running_sums(self.raw), self.starts, self.ends)
        self.row = np.repeat(np.arange(len(texts)), np.diff(offsets))
        self.space = spaces.astype(np.uint64)[self.row]
        breaks = np.concatenate(([0], np.cumsum(_BREAK[self.raw])))
        self.piece = breaks[self.starts] + self.row

    def joined(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """All words in small letters with one blank after each, and where they start and end there."""
        size = self.ends - self.starts + 1
        ends = np.cumsum(size)
        out = np.full(int(ends[-1]) if len(ends) else 0, ord(" "), np.uint8)
        at = np.arange(len(out)) - np.repeat(ends - size - self.starts, size)
        inside = np.ones(len(out), bool)
        inside[ends - 1] = False
        out[inside] = self.raw[at[inside]]
        return out.tobytes().lower(), ends - size, ends - 1

    def phrases(self, most: int) -> list[np.ndarray]:
        """For every number of words up to ``most``, the hashes of the phrases by first word, 0 where a piece ends before."""
        out, sums = [mix(self.space) & ~np.uint64(7)], np.zeros(len(self.hashes), np.uint64)
        for n in range(1, most + 1):
            sums = sums[:len(self.hashes) - n + 1] * _STEP + self.hashes[n - 1:]
            whole = self.piece[:len(sums)] == self.piece[n - 1:]
            out.append(np.where(whole, mix(sums + self.space[:len(sums)]) & ~np.uint64(7) | np.uint64(n), np.uint64(0)))
        return out


class _Tallies:
    """Numbers of phrases, added up over a task's texts and handed on whenever there are many."""

    def __init__(self):
        self.phrases, self.numbers, self.held = [], [], 0

    def add(self, found: list[np.ndarray]) -> bool:
        phrases, numbers = np.unique(np.concatenate(found), return_counts=True)
        self.phrases.append(phrases)
        self.numbers.append(numbers)
        self.held += len(phrases)
        return self.held > MOST_TALLIES

    def take(self) -> pa.RecordBatch:
        phrases, at = np.unique(np.concatenate([np.zeros(1, np.uint64), *self.phrases]), return_inverse=True)
        numbers = np.bincount(at, np.concatenate([[0], *self.numbers]), len(phrases)).astype(np.int64)
        self.__init__()
        return pa.RecordBatch.from_arrays([pa.array(phrases[1:].view(np.int64)), pa.array(numbers[1:])], names=["phrase", "n"])


def _words(batches):
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            yield part, _Words(part.column("text"), part.column("space").to_numpy(zero_copy_only=False))


def _counter(choose):
    """Tallies of the phrases that ``choose`` picks from each run of texts."""
    def count(batches):
        tallies = _Tallies()
        for _, words in _words(batches):
            if tallies.add(choose(words)):
                yield tallies.take()
        yield tallies.take()
    return count


def _sampled(sample: float, seed: int):
    """Phrases that can begin or end a longer one, at a share of the places where a word starts."""
    def choose(words):
        rng = np.random.default_rng([seed, len(words.hashes), len(words.raw)])
        picked = np.flatnonzero(rng.random(len(words.hashes)) < sample)
        return [h[picked[:np.searchsorted(picked, len(h))]] for h in words.phrases(MOST_WORDS - 1)[1:]]
    return _counter(choose)


def _count_border(bitmap: np.ndarray, before: np.ndarray | None):
    """Tallies of the phrases whose beginning and end are in ``bitmap``, less those that ``before`` had counted.

    The first pass counts all words as well, and their number under the phrase of no words.
    """
    def choose(words):
        hashes = words.phrases(MOST_WORDS)
        found = [] if before is not None else hashes[:2]
        for shorter, longer in zip(hashes[1:], hashes[2:]):
            known = in_bitmap(bitmap, shorter)
            wanted = known[:-1] & known[1:]
            if before is not None:
                known = in_bitmap(before, shorter)
                wanted &= ~(known[:-1] & known[1:])
            found.append(longer[wanted[:len(longer)]])
        return found
    return _counter(choose)


def _new(words: _Words, bitmap: np.ndarray, seen: list[np.ndarray]):
    """Hashes of all phrases, and for each number of words where those in ``bitmap`` start that the task hasn't ``seen``."""
    hashes = words.phrases(MOST_WORDS)
    for n in range(2, MOST_WORDS + 1):
        at = np.flatnonzero(in_bitmap(bitmap, hashes[n]))
        new, first = np.unique(hashes[n][at], return_index=True)
        fresh = ~np.isin(new, seen[n])
        seen[n] = np.concatenate((seen[n], new[fresh]))
        yield hashes, n, at[first[fresh]]


def _cut(bitmap: np.ndarray):
    """The phrases in ``bitmap``, each once a task, with what they begin and end with at every cut, 0 beyond the last."""
    def cut(batches):
        seen = [np.zeros(0, np.uint64)] * (MOST_WORDS + 1)
        for _, words in _words(batches):
            for hashes, n, at in _new(words, bitmap, seen):
                none = np.zeros(len(at), np.uint64)
                columns = [hashes[n][at], hashes[0][at], *(hashes[k][at] if k < n else none for k in range(1, MOST_WORDS)),
                           *(hashes[n - k][at + k] if k < n else none for k in range(1, MOST_WORDS))]
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=["phrase", "everything", *HEADS, *TAILS])
    return cut


def _spell(bitmap: np.ndarray):
    """Language and words of the phrases in ``bitmap``, each once a task."""
    def spell(batches):
        seen = [np.zeros(0, np.uint64)] * (MOST_WORDS + 1)
        for part, words in _words(batches):
            joined, starts, ends = words.joined()
            for hashes, n, at in _new(words, bitmap, seen):
                texts = [joined[a:b] for a, b in zip(starts[at].tolist(), ends[at + n - 1].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[n][at].view(np.int64)), part.column("lang").take(pa.array(words.row[at])),
                                                  pa.array(texts, pa.binary()).cast(pa.string())], names=["phrase", "lang", "text"])
    return spell


def _not_in(bitmap: np.ndarray):
    def missing(batches):
        for batch in batches:
            yield batch.filter(pa.array(~in_bitmap(bitmap, batch.column("phrase").to_numpy().view(np.uint64))))
    return missing


def _frequent(rows: DataFrame, count, least: int) -> DataFrame:
    return rows.mapInArrow(count, TALLY).groupBy("phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.expr("phrase & 7") == 0))


def frequent_phrases(rows: DataFrame, least: int, sample: float = SAMPLE, seed: int = 13) -> tuple[DataFrame, int]:
    """``phrase`` (hash) and ``n`` of every phrase with ``least`` occurrences or more, and the passes this took.

    ``rows`` holds ``text`` and ``space``, a hash of what phrases are counted apart by.
    """
    proposed = persisted(_frequent(rows, _sampled(sample, seed), max(1, int(least * sample * SAMPLE_SHARE))))
    bits = bitmap_bits(proposed)
    bitmap, before = bitmap_of(proposed, "phrase", bits), None
    found, passes = None, 0
    while True:
        new = persisted(_frequent(rows, _count_border(bitmap, before), least))
        found, passes = new if found is None else found.union(new), passes + 1
        missed = new.where(f"phrase & 7 BETWEEN 1 AND {MOST_WORDS - 1}").mapInArrow(_not_in(bitmap), TALLY)
        added = bitmap_of(missed, "phrase", bits)
        if not added.any():
            return found, passes
        bitmap, before = bitmap | added, bitmap


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang",
                 sample: float = SAMPLE) -> DataFrame:
    """The ``top`` best-scored phrases of two to five words of every language.

    Texts are cut at ``. , ; : ! ?`` and line ends, A-Z lower-cased, and words
    split at blanks and tabs.  A phrase needs ``least`` occurrences.  Cut in two
    it has the score 1000 * a * n / (l * r), rounded down, of its own count a,
    those of its parts, l and r, and all n words of the language; the cut with
    the lowest score counts, the earliest of equal ones.  A phrase that always
    stands inside one and the same longer phrase is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``; ties go to the more frequent phrase, then by the bytes of the
    text.  A null language counts as ``und``.  Null, empty and blank texts hold
    no phrase; repeated rows count each time; no rows give no rows.
    """
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    rows = docs.select(F.col(text_col).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("space")).where("text IS NOT NULL")
    counts, _ = frequent_phrases(rows.select("text", "space"), least, sample)
    candidates = counts.where("phrase & 7 > 1")
    columns = ["everything", *HEADS, *TAILS]
    cut = (rows.mapInArrow(_cut(bitmap_of(candidates, "phrase")), ", ".join(f"{c} long" for c in ("phrase", *columns)))
           .groupBy("phrase").agg(*(F.max(c).alias(c) for c in columns)))
    known = persisted(cut.join(candidates.withColumnRenamed("n", "a"), "phrase"))

    last = F.expr("phrase & 7").cast("int")
    shorter = F.array(F.element_at(F.array(F.lit(0), F.lit(0), *HEADS[1:]), last), F.when(last > 2, F.col("tail1")))
    inside = known.select(F.explode(shorter).alias("phrase"), "a").distinct()
    apart = known.join(inside, ["phrase", "a"], "left_anti")
    totals, sizes = broadcast_small(counts.where("phrase & 7 = 0").toDF("everything", "n")), broadcast_small(counts.where("phrase & 7 > 0"))
    parts = F.array(*(F.struct(F.lit(k + 1).alias("k"), F.col(h).alias("head"), F.col(t).alias("tail")) for k, (h, t) in enumerate(zip(HEADS, TAILS))))
    cuts = (apart.select("phrase", "a", "everything", F.inline(parts)).where("head <> 0")
            .join(sizes.toDF("head", "l"), "head").join(sizes.toDF("tail", "r"), "tail").join(totals, "everything"))
    big = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    score = F.call_function("div", big["a"] * big["n"] * 1000, big["l"] * big["r"])
    scored = (cuts.withColumn("score", score).groupBy("everything", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r", "n")).alias("low")).select("everything", "phrase", "a", "low.*"))
    order = [F.desc("score"), F.desc("a")]
    best = persisted(scored.withColumn("place", F.rank().over(Window.partitionBy("everything").orderBy(*order))).where(F.col("place") <= top))
    texts = rows.mapInArrow(_spell(bitmap_of(best, "phrase")), "phrase long, lang string, text string").groupBy("phrase").agg(F.max("lang").alias("lang"), F.max("text").alias("text"))
    return (best.join(texts, "phrase").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "text"))).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))
