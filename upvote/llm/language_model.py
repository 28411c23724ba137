"""A hierarchical Pitman-Yor language model of words, learned and applied on Spark.

Every word of the vocabulary is a context with a restaurant of its own, in which
the words that follow it are customers; all restaurants share one parent, whose
customers are their tables.  The seatings of all restaurants stand in one Spark
table with a row for each pair of neighbouring words, which grows with the
corpus.  Gibbs sweeps draw the tables of each pair in parallel, given the sums
of the sweep before; only those sums, one for each word of the vocabulary,
pass through the driver.  Predictions are averaged over several seatings.

The vocabulary holds the most frequent words, up to a bound.  Rarer words share
one dish and one context; which of them it is follows from a Pitman-Yor process
over their exact counts, which are joined to the texts' words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upvote.llm import hashing
from upvote.llm.bitmaps import bitmap_of, in_bitmap
from upvote.llm.rows import Stored, persisted, row_key

VOCABULARY = 500_000
SENT_PAIRS = 1_000_000
DISCOUNT, STRENGTH = 0.75, 10.0
BURN_IN, SEATINGS = 2, 3
DRAWN_WHOLE = 64

_END = hashing.mix(np.array([0x656E64], dtype=np.uint64))[0]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and each text's offsets."""
    words, rows = hashing.word_hashes(texts)
    return np.insert(words, rows[1:], _END), rows + np.arange(len(rows))


def _count(batches):
    for batch in batches:
        for part in hashing.slices(batch, most=2 * hashing.BATCH_BYTES):
            words, counts = np.unique(_tokens(part.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def most_frequent(counts: DataFrame, bound: int) -> DataFrame:
    """Rows with the largest ``n``, at most ``bound`` of them, rows of equal ``n`` all or none."""
    level = F.floor(F.log2("n") * 64)
    left, least = bound, None
    for at, rows in sorted(counts.groupBy(level).count().collect(), reverse=True):
        left -= rows
        if left < 0:
            break
        least = at
    return counts.where(F.lit(False) if least is None else level >= least)


class Vocabulary:
    """Words with places by falling count; all other words share the place after the last."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int):
        place = np.empty(len(words), np.int64)
        place[np.lexsort((words, -counts))] = np.arange(len(words))
        order = np.argsort(words)
        self.words, self.place = words[order], place[order].astype(np.int32)
        self.size = len(words) + 1
        self.customers = np.append(-np.sort(-counts), total - counts.sum())

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0: not among them) and place of each word."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        at = np.searchsorted(self.words, words)
        at[at == len(self.words)] = 0
        known = self.words[at] == words
        place = np.where(known, self.place[at], self.size - 1).astype(np.int64)
        return np.where(known, self.customers[place], 0), place

    def pairs(self, place: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Number of each token's pair with the word before it; a text's first word follows an end."""
        before = np.roll(place, 1)
        before[rows[:-1]] = place[rows[1:] - 1]
        return before * self.size + place


def _count_pairs(vocabulary: Vocabulary):
    """Occurrences of each pair in training texts, and whether another text holds it."""
    def count(batches):
        for batch in batches:
            for part in hashing.slices(batch, most=2 * hashing.BATCH_BYTES):
                words, rows = _tokens(part.column("text"))
                taught = np.repeat(part.column("training").to_numpy(zero_copy_only=False), np.diff(rows))
                pairs, at = np.unique(vocabulary.pairs(vocabulary.find(words)[1], rows), return_inverse=True)
                n = np.bincount(at[taught], minlength=len(pairs))
                asked = np.bincount(at[~taught], minlength=len(pairs)) > 0
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n), pa.array(asked)], names=["pair", "n", "asked"])
    return count


def _log_arrangements() -> np.ndarray:
    """Log weight of seating c customers at t tables (row c, column t), summed over all arrangements."""
    out = np.full((DRAWN_WHOLE + 1, DRAWN_WHOLE + 1), -np.inf)
    out[0, 0] = 0.0
    for c in range(1, DRAWN_WHOLE + 1):
        joined = np.arange(1, c) * -DISCOUNT + c - 1
        out[c, 1:c + 1] = out[c - 1, :c]
        out[c, 1:c] = np.logaddexp(out[c, 1:c], out[c - 1, 1:c] + np.log(joined))
    return out


_ARRANGEMENTS = _log_arrangements()


def draw_tables(customers: np.ndarray, new_table: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers take up, given the weight of opening one more for the dish.

    Up to ``DRAWN_WHOLE`` customers are seated by one draw from the exact
    conditional distribution.  Any further ones join them in parties of a twentieth of those seated.
    """
    tables = np.minimum(customers, 1).astype(float)
    first = np.minimum(customers, DRAWN_WHOLE)
    order = np.argsort(first, kind="stable")
    ends = np.searchsorted(first[order], np.arange(DRAWN_WHOLE + 2))
    for c in range(2, DRAWN_WHOLE + 1):
        rows = order[ends[c]:ends[c + 1]]
        if len(rows):
            weight = _ARRANGEMENTS[c, 1:c + 1] + np.log(new_table[rows])[:, None] * np.arange(1, c + 1)
            chance = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            tables[rows] = 1 + (chance < rng.random(len(rows))[:, None] * chance[:, -1:]).sum(axis=1)
    seated = DRAWN_WHOLE
    left = np.flatnonzero(customers > seated)
    while len(left):
        size = np.minimum(max(1, seated // 20), customers[left] - seated)
        opened = new_table[left] / (new_table[left] + seated - DISCOUNT * tables[left])
        tables[left] += rng.binomial(size, opened)
        seated += max(1, seated // 20)
        left = left[customers[left] > seated]
    return tables


class Sums:
    """What a sweep needs of the one before: each context's weight for new tables, each dish's parent probability."""

    def __init__(self, by_context: np.ndarray, by_dish: np.ndarray, rng: np.random.Generator):
        size = len(by_dish)
        top = draw_tables(by_dish.astype(np.int64), np.full(size, (STRENGTH + DISCOUNT * np.count_nonzero(by_dish)) / size), rng)
        self.back = (STRENGTH + DISCOUNT * by_context).astype(np.float32)
        parent = (by_dish - DISCOUNT * top + (STRENGTH + DISCOUNT * top.sum()) / size) / (by_dish.sum() + STRENGTH)
        self.parent = parent.astype(np.float32)

    def new_table(self, context: np.ndarray, dish: np.ndarray) -> np.ndarray:
        """Weight of opening a table for each dish in the restaurant of its context."""
        return self.back[context].astype(float) * self.parent[dish]


def _draw(n: np.ndarray, context: np.ndarray, dish: np.ndarray, sums: Sums | None, sweep: int) -> np.ndarray:
    """Tables of a batch of pairs; the same in every pass over it.  Without sums, one for each pair."""
    if sums is None or not len(n):
        return np.minimum(n, 1).astype(float)
    return draw_tables(n, sums.new_table(context, dish), np.random.default_rng([sweep, int(context[0]), int(dish[0])]))


def _sweep(size: int, sums: Sums | None, sweep: int):
    """Tables by context and by dish, summed over each task's pairs."""
    def seat(batches):
        total = np.zeros((2, size))
        for batch in batches:
            places = np.divmod(batch.column("pair").to_numpy(), size)
            tables = _draw(batch.column("n").to_numpy(), *places, sums, sweep)
            for side, place in enumerate(places):
                np.add.at(total[side], place, tables)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[:, used])], names=["place", "context", "dish"])
    return seat


def _tables_by_word(pairs: DataFrame, size: int, sums: Sums | None = None, sweep: int = 0) -> np.ndarray:
    got = (pairs.select("pair", "n").mapInArrow(_sweep(size, sums, sweep), "place long, context double, dish double")
           .groupBy("place").agg(F.sum("context").alias("context"), F.sum("dish").alias("dish")).toArrow())
    total = np.zeros((2, size))
    total[:, got.column("place").to_numpy()] = got.column("context").to_numpy(), got.column("dish").to_numpy()
    return total


def sample_seatings(pairs: DataFrame, size: int, seed: int = 11) -> list[Sums]:
    """Run the Gibbs sweeps; returns the sums before the first kept seating and after each one.

    A pair seen once always has one table, so the sweeps visit only the others.
    """
    rng = np.random.default_rng(seed)
    once = _tables_by_word(pairs.where("n = 1"), size)
    states = [None]
    for sweep in range(BURN_IN + SEATINGS):
        states.append(Sums(*(once + _tables_by_word(pairs.where("n > 1"), size, states[-1], sweep)), rng))
    return states[-SEATINGS - 1:]


def _backing(states: list[Sums], context: np.ndarray, dish: np.ndarray) -> np.ndarray:
    """What the parent adds to each pair's customers, averaged over the seatings."""
    return sum(s.new_table(context, dish) for s in states[1:]) / SEATINGS


def _gains(states: list[Sums]):
    def gain(batches):
        for batch in batches:
            places, n = np.divmod(batch.column("pair").to_numpy(), len(states[-1].parent)), batch.column("n").to_numpy()
            tables = sum(_draw(n, *places, s, BURN_IN + i) for i, s in enumerate(states[:-1])) / SEATINGS
            never = _backing(states, *places)
            found = np.log10(n - DISCOUNT * tables + never)
            yield pa.RecordBatch.from_arrays(
                [batch.column("pair"), batch.column("n"), pa.array((found - np.log10(1 - DISCOUNT + never)).astype(np.float32)),
                 pa.array((found - np.log10(never)).astype(np.float32))], names=["pair", "n", "over_once", "over_never"])
    return gain


def pair_gains(pairs: DataFrame, states: list[Sums]) -> DataFrame:
    """Log10 gain of each pair's averaged probability over that of a pair seen once, and never.

    A pair seen once has a row only if a text outside the training asks for it.
    """
    often, once = (pairs.where(which).select("pair", "n").mapInArrow(_gains(states), "pair long, n long, over_once float, over_never float")
                   for which in ("n > 1", "n = 1 AND asked"))
    return often.union(once)


def _marks(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(hashing.mix(batch.column("pair").to_numpy().view(np.uint64)).view(np.int64))], names=["mark"])


class FrequentPairs:
    """Gains of the most frequent pairs."""

    def __init__(self, rows: pa.Table):
        order = np.argsort(rows.column("pair").to_numpy())
        self.pairs = rows.column("pair").to_numpy()[order]
        self.gains = np.stack([rows.column(c).to_numpy()[order] for c in ("over_never", "over_once")]).astype(np.float32)

    def find(self, pairs: np.ndarray, taught: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each pair is among them, and its gain (0 if not)."""
        if not len(self.pairs):
            return np.zeros(len(pairs), bool), np.zeros(len(pairs))
        at = np.searchsorted(self.pairs, pairs)
        at[at == len(self.pairs)] = 0
        found = self.pairs[at] == pairs
        return found, np.where(found, self.gains[taught.astype(np.int64), at], 0.0)


def _score_known(vocabulary: Vocabulary, states: list[Sums], frequent: FrequentPairs, base_total: float):
    """Per text: tokens, and sums that need no more than the words and pairs sent to the task."""
    def score(batches):
        for batch in batches:
            for part in hashing.slices(batch):
                words, rows = _tokens(part.column("text"))
                taught = np.repeat(part.column("training").to_numpy(zero_copy_only=False), np.diff(rows))
                count, place = vocabulary.find(words)
                pairs = vocabulary.pairs(place, rows)
                context = pairs // vocabulary.size
                # A pair of a training text was seen once at least; what more is known of it is added as a gain.
                chance = np.log10((_backing(states, context, place) + taught * (1 - DISCOUNT)) / (vocabulary.customers[context] + STRENGTH))
                known = count > 0
                base = np.where(known, np.log10((count + 0.1) / base_total), 0.0)
                sums = [np.add.reduceat(x, rows[:-1]) for x in (known.astype(np.int64), (~known).astype(np.int64), base, chance + frequent.find(pairs, taught)[1])]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(np.diff(rows)), *map(pa.array, sums)],
                                                 names=["key", "n_tokens", "n_known", "n_rare", "base", "score"])
    return score


def _other_pairs(vocabulary: Vocabulary, frequent: FrequentPairs, held: np.ndarray):
    """Per text: the pairs whose gain was not sent to the task."""
    def find(batches):
        for batch in batches:
            for part in hashing.slices(batch):
                words, rows = _tokens(part.column("text"))
                row = np.repeat(np.arange(part.num_rows), np.diff(rows))
                taught = part.column("training").to_numpy(zero_copy_only=False)[row]
                pairs = vocabulary.pairs(vocabulary.find(words)[1], rows)
                other = ~frequent.find(pairs, taught)[0] & in_bitmap(held, hashing.mix(pairs.view(np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array(part.column("key").to_numpy()[row[other]]), pa.array(pairs[other]), pa.array(taught[other])],
                                                 names=["key", "pair", "taught"])
    return find


def _other_words(vocabulary: Vocabulary):
    """Per text: the words whose count was not sent to the task."""
    def find(batches):
        for batch in batches:
            for part in hashing.slices(batch):
                words, rows = _tokens(part.column("text"))
                row = np.repeat(np.arange(part.num_rows), np.diff(rows))
                other = vocabulary.find(words)[0] == 0
                key = part.column("key").to_numpy()[row[other]]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(words[other].view(np.int64))], names=["key", "word"])
    return find


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", vocabulary_size: int = VOCABULARY) -> DataFrame:
    """Score every whole text by a model learned from the rows where ``training`` holds.

    Returns ``key`` (see ``row_key``), ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under smoothed word counts) and ``score`` (that of the model),
    one row per distinct id and text.  A null text counts as empty.  Words never
    seen in training share one probability.
    """
    rows = docs.select(row_key(id_col, text_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    counts = persisted(rows.where("training").select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    sent = most_frequent(counts, vocabulary_size).toArrow()
    vocabulary = Vocabulary(sent.column("word").to_numpy().view(np.uint64), sent.column("n").to_numpy(), n)
    base_total = n + 0.1 * (v + 1)
    n_rare, v_rare = int(vocabulary.customers[-1]), v - len(vocabulary.words)
    # What the discounts leave over goes in equal parts to every rare word and to one word never seen.
    share = (STRENGTH + DISCOUNT * v_rare) / (v_rare + 1)

    pairs = Stored(rows.select("text", "training").mapInArrow(_count_pairs(vocabulary), "pair long, n long, asked boolean")
                   .groupBy("pair").agg(F.sum("n").alias("n"), F.max("asked").alias("asked")).where("n > 0"))
    states = sample_seatings(pairs.rows, vocabulary.size)
    gains = Stored(pair_gains(pairs.rows, states))
    pairs.drop()
    frequent = FrequentPairs(most_frequent(gains.rows, SENT_PAIRS).toArrow())
    held = bitmap_of(gains.rows.select("pair").mapInArrow(_marks, "mark long"), "mark")

    keyed = rows.select(F.xxhash64("id", "text").alias("key"), "id", "text", "training")
    copies = keyed.groupBy("key").agg(F.first("id").alias("id"), F.count("*").alias("copies"))
    texts = keyed.select("key", "text", "training")
    known = texts.mapInArrow(_score_known(vocabulary, states, frequent, base_total),
                             "key long, n_tokens long, n_known long, n_rare long, base double, score double").dropDuplicates(["key"])
    paired = (texts.mapInArrow(_other_pairs(vocabulary, frequent, held), "key long, pair long, taught boolean").join(gains.rows, "pair")
              .groupBy("key").agg(F.sum(F.when(F.col("taught"), F.col("over_once")).otherwise(F.col("over_never"))).alias("pair_score")))
    found = (texts.mapInArrow(_other_words(vocabulary), "key long, word long").groupBy("key", "word").agg(F.count("*").alias("times"))
             .join(counts, "word", "left").groupBy("key")
             .agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
                  F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / base_total)).alias("more_base"),
                  F.sum(F.col("times") * F.log10(F.coalesce(F.col("n") - DISCOUNT, F.lit(0.0)) + share)).alias("more_score")))
    more = {c: F.coalesce(F.col(c) / F.col("copies"), F.lit(0.0)) for c in ("more_known", "more_base", "more_score", "pair_score")}
    return (copies.join(known, "key").join(found, "key", "left").join(paired, "key", "left")
            .select(F.col("id").alias("key"), "n_tokens", (F.col("n_known") + more["more_known"]).cast("long").alias("n_known"),
                    F.lit(n).cast("long").alias("train_tokens"), (F.col("base") + more["more_base"]).alias("base_score"),
                    (F.col("score") + more["pair_score"] + more["more_score"] - F.col("n_rare") * F.log10(F.lit(float(n_rare + STRENGTH)))).alias("score")))
