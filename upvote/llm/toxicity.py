"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

Words get a symbol each: insult, threat, target (second person), negation,
reported speech, end of a clause, or anything else.  Three small transducers,
composed into one machine, rewrite the symbols of a clause: an insult after a
negation is weakened, one after a verb of saying is marked as quoted, one after
a second person as aimed.  A fourth reads the clause backwards and marks threats
whose target follows.  A text's score is a logistic function of the weights
that its rewritten clauses collect.

Insults are learned: words and word beginnings whose presence in labelled
texts goes with the label, so inflected forms count without being listed.
The other word classes are short fixed lists.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upvote.llm import hashing
from upvote.llm.rows import persisted, spread

NEGATIONS = "not never no nobody isn't aren't nicht kein keine pas jamais nunca ningún"
TARGETS = "you your yours yourself du dich dir dein tu toi vous votre tú usted eres"
THREATS = "kill hurt destroy beat burn punish töten schlagen tuer frapper matar golpear"
REPORTS = "said says wrote called quoted sagte schrieb nannte dit écrit dijo escribió"

SAMPLE_ROWS = 9000
PREFIXES = range(4, 9)
LEXICON_TERMS = 4000
LEAST_GAIN = 16
LEAST_SHARE = 0.1
_GROUPS = ("clean_0", "toxic_0", "clean_1", "toxic_1")

_LETTER_GAP = np.ones(256, dtype=bool)
_LETTER_GAP[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), ord("'"), *range(128, 256)]] = False
_CLAUSE_END = np.zeros(256, dtype=np.int64)
_CLAUSE_END[[ord(c) for c in ".!?;\n"]] = 1
_WHOLE = np.uint64(0xA0761D6478BD642F)


class Transducer:
    """A deterministic machine that rewrites one symbol at a time.

    ``arcs`` maps (state, symbol) to (next state, output); a missing arc copies
    the symbol and goes to the state that ``otherwise`` names, or stays.
    """

    def __init__(self, arcs: dict, otherwise: dict | None = None):
        self.arcs, self.otherwise = arcs, otherwise or {}

    def step(self, state, symbol):
        return self.arcs.get((state, symbol)) or (self.otherwise.get(state, state), symbol)

    def rewrite(self, symbols: str) -> str:
        state, out = 0, []
        for symbol in symbols:
            state, written = self.step(state, symbol)
            out.append(written)
        return "".join(out)


class Composed(Transducer):
    """Feeds each machine's output to the next; its state is the tuple of theirs."""

    def __init__(self, *machines: Transducer):
        self.machines, self.known = machines, {}

    def step(self, state, symbol):
        if (state, symbol) not in self.known:
            states, written = [], symbol
            for machine, at in zip(self.machines, state or (0,) * len(self.machines)):
                at, written = machine.step(at, written)
                states.append(at)
            self.known[state, symbol] = tuple(states), written
        return self.known[state, symbol]


def within(opener: str, reach: int, changes: dict[str, str]) -> Transducer:
    """After ``opener``, apply ``changes`` to the next ``reach`` symbols."""
    arcs = {(state, opener): (reach, opener) for state in range(reach + 1)}
    for state in range(1, reach + 1):
        arcs.update({(state, a): (state - 1, b) for a, b in changes.items()})
    return Transducer(arcs, {state: state - 1 for state in range(1, reach + 1)})


# I insult, H threat, T target, N negation, R reported speech, x other words.
# Rewritten: n negated, q quoted, A insult aimed at someone, K threat aimed at someone.
GRAMMAR = Composed(
    within("N", 3, {"I": "n", "H": "n"}),
    within("R", 12, {"I": "q", "H": "q"}),
    within("T", 4, {"I": "A", "H": "K"}),
)
OBJECTS = within("T", 4, {"H": "K"})
OUTCOMES = "IAKnq"


def rewrite_clause(symbols: str) -> str:
    """The clause as the grammar rewrites it, forwards and then backwards."""
    return OBJECTS.rewrite(GRAMMAR.rewrite(symbols)[::-1])[::-1]


@dataclass
class ToxicityModel:
    """Insult terms with their weights, and the logistic weights of each clause outcome."""

    terms: np.ndarray
    weights: np.ndarray
    coefficients: np.ndarray

    def __post_init__(self):
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[(self.terms >> np.uint64(48)).astype(np.int64)] = True
        self.classes = {s: np.sort(_listed(words)) for s, words in
                        (("N", NEGATIONS), ("T", TARGETS), ("H", THREATS), ("R", REPORTS))}

    def features(self, texts: pa.Array) -> np.ndarray:
        """Weight collected by each clause outcome, log-scaled, for every text."""
        raw, rows, starts, ends, words = _letter_words(texts)
        out = np.zeros((len(texts), len(OUTCOMES)))
        if not len(starts) or not len(self.terms):
            return out
        strength = np.zeros(len(starts))
        for at, keys in _terms(raw, starts, ends):
            near = np.flatnonzero(self.maybe[(keys >> np.uint64(48)).astype(np.int64)])
            found = np.searchsorted(self.terms, keys[near])
            found[found == len(self.terms)] = 0
            real = self.terms[found] == keys[near]
            np.maximum.at(strength, at[near[real]], self.weights[found[real]])
        threats = _member(_whole_words(raw, starts, ends), self.classes["H"])
        hits = np.flatnonzero((strength > 0) | threats)
        if not len(hits):
            return out
        ended = np.concatenate(([0], np.cumsum(_CLAUSE_END[raw])))[starts]
        row = np.searchsorted(words, hits, side="right") - 1
        clause = np.stack((row, ended[hits]), axis=1)
        first = np.flatnonzero(np.concatenate(([True], (clause[1:] != clause[:-1]).any(axis=1))))
        for i, h in enumerate(first):
            group = hits[h:first[i + 1] if i + 1 < len(first) else len(hits)]
            lo = max(words[row[h]], np.searchsorted(ended, ended[group[0]]), group[0] - 12)
            hi = min(words[row[h] + 1], np.searchsorted(ended, ended[group[0]], side="right"), group[-1] + 5)
            keys = _whole_words(raw, starts[lo:hi], ends[lo:hi])
            symbols = np.full(hi - lo, "x")
            for s, known in self.classes.items():
                symbols[_member(keys, known)] = s
            symbols[strength[lo:hi] > 0] = "I"
            written = rewrite_clause("".join(symbols))
            for j in group:
                if (k := OUTCOMES.find(written[j - lo])) >= 0:
                    out[row[h], k] += max(strength[j], 1.0)
        return np.log1p(out)

    def score(self, texts: pa.Array) -> np.ndarray:
        z = self.coefficients[0] + self.features(texts) @ self.coefficients[1:]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _letter_words(texts: pa.Array):
    raw, rows = hashing.text_bytes(texts)
    raw = raw.copy()
    accented = np.flatnonzero((raw[1:] >= 0x80) & (raw[1:] <= 0x9E) & (raw[:-1] == 0xC3)) + 1
    raw[accented] += 0x20
    return raw, rows, *hashing.word_spans(raw, rows, _LETTER_GAP)


def _whole_words(raw, starts, ends) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.uint64)
    base = starts[0]
    return hashing.span_hashes(hashing.running_sums(raw[base:ends[-1]]), starts - base, ends - base) ^ _WHOLE


def _terms(raw, starts, ends):
    """Every word as a whole, then every word's beginnings: word numbers and keys."""
    sums = hashing.running_sums(raw)
    long = np.flatnonzero(ends - starts >= 3)
    yield long, hashing.span_hashes(sums, starts[long], ends[long]) ^ _WHOLE
    for size in PREFIXES:
        long = np.flatnonzero(ends - starts > size)
        yield long, hashing.span_hashes(sums, starts[long], starts[long] + size)


def _listed(words: str) -> np.ndarray:
    raw, _, starts, ends, _ = _letter_words(pa.array([words]))
    return _whole_words(raw, starts, ends)


def _member(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    return np.isin(keys, known)


def _count_terms(batches):
    """Per slice of labelled texts: in how many of each group (label + 2 * half) every term stands."""
    for batch in batches:
        for part in hashing.slices(batch):
            raw, _, starts, ends, words = _letter_words(part.column("text"))
            group = part.column("part").to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(part.num_rows), np.diff(words))
            found = [(row[at], keys) for at, keys in _terms(raw, starts, ends)]
            row, keys = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((row, keys))
            row, keys = row[order], keys[order]
            new = np.ones(len(keys), dtype=bool)
            new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
            terms, at = np.unique(keys[new], return_inverse=True)
            seen = np.bincount(at * 4 + group[row[new]], minlength=4 * len(terms)).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), *(pa.array(seen[:, i]) for i in range(4))],
                                             names=["term", *_GROUPS])


def _best_terms(counts: DataFrame, toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> tuple[np.ndarray, np.ndarray]:
    """The terms that go with the toxic label far beyond chance, sorted, and their log odds."""
    if not n_toxic or not n_clean:
        return np.zeros(0, np.uint64), np.zeros(0)
    rate = n_toxic / (n_toxic + n_clean)
    odds = F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((clean + 0.5) / (n_clean + 1))
    gain = 2 * (toxic * F.log(toxic / ((toxic + clean) * rate))
                + F.when(clean > 0, clean * F.log(clean / ((toxic + clean) * (1 - rate)))).otherwise(0.0))
    best = (counts.where(toxic >= 4).select("term", odds.alias("odds"), gain.alias("gain")).where(f"odds > 2 AND gain > {LEAST_GAIN}")
            .orderBy(F.desc("gain"), "term").limit(LEXICON_TERMS).collect())
    best = [r for r in best if r["gain"] >= LEAST_SHARE * best[0]["gain"]]
    terms = np.array([r["term"] for r in best], dtype=np.int64).view(np.uint64)
    order = np.argsort(terms)
    return terms[order], np.array([r["odds"] for r in best], dtype=float)[order]


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    x = np.column_stack((np.ones(len(x)), x))
    beta = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        beta += np.linalg.solve(hessian, x.T @ (y - p) - ridge * beta)
    return beta


def fit_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn insult terms and clause weights from labelled texts.

    The fit reads at most about ``sample_rows`` of the labelled rows, chosen by a hash
    of their id, each with its whole text.  Rows without a label or text are
    left out.  The clause weights are set on one half with terms found in the
    other, then the terms are found again in both.  If
    the rows carry only one label, every text gets that label's rate as its score.
    """
    rows = (labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.xxhash64(F.col(id_col)).alias("h"), F.col(text_col).alias("text"),
                    F.col(label_col).cast("int").alias("label")))
    total = rows.count()
    share = min(1.0, sample_rows / max(total, 1))
    rows = rows.where(spread(F.col("h")) < share)
    half = F.pmod(F.floor(F.col("h") / 1_000_000), F.lit(2)).cast("int")
    rows = rows.select("text", "label", (F.col("label") + 2 * half).alias("part"))
    n = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
    n = [n.get(i, 0) for i in range(4)]
    counts = persisted(rows.mapInArrow(_count_terms, "term long, " + ", ".join(f"{g} long" for g in _GROUPS))
                       .groupBy("term").agg(*(F.sum(g).alias(g) for g in _GROUPS)).where("toxic_0 + toxic_1 >= 4"))
    model = ToxicityModel(*_best_terms(counts, F.col("toxic_0"), F.col("clean_0"), n[1], n[0]), np.zeros(1 + len(OUTCOMES)))

    def measure(batches):
        for batch in batches:
            for part in hashing.slices(batch):
                seen = model.features(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("label").cast(pa.int32()), pa.array(list(seen), pa.list_(pa.float64()))], names=["label", "seen"])

    seen = rows.where("part >= 2").mapInArrow(measure, "label int, seen array<double>").collect()
    if seen:
        model.coefficients = _fit_logistic(np.array([r["seen"] for r in seen]),
                                           np.array([r["label"] for r in seen], dtype=float))
    both = _best_terms(counts, F.col("toxic_0") + F.col("toxic_1"), F.col("clean_0") + F.col("clean_1"), n[1] + n[3], n[0] + n[2])
    return ToxicityModel(*both, model.coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "toxicity") -> DataFrame:
    """Add the toxicity, 0 to 1, of every whole text to all columns of ``docs``.

    Null and empty texts collect no weight and get the lowest score.  An
    existing column of the score's name is replaced.
    """
    docs = docs.drop(score_col)
    schema = docs.select("*", F.lit(0.0).alias(score_col)).schema

    def add(batches):
        for batch in batches:
            for part in hashing.slices(batch, text_col):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(part.column(text_col)))],
                                                 names=[*part.schema.names, score_col])

    return docs.mapInArrow(add, schema)
