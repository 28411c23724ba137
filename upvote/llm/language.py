"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``MAX_ORDER`` bytes with the
bytes seen after them.  A text's code length under a language is the sum over
its bytes of the cost in the longest known context, plus an escape for every
longer context in which the byte was never seen.  The counts are frozen after
training, so the cost of a byte depends only on the few bytes before it: the
trees of all languages are compiled into one table from byte runs to costs,
and whole columns of text are looked up at once.  The shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upvote.llm import hashing
from upvote.llm.rows import spread

MAX_ORDER = 3
SAMPLE_ROWS = 3000
UNKNOWN = "und"
_SCORED_BYTES = 16

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[ord("A"):ord("Z") + 1] += 32


def _runs(texts: pa.Array, order: int):
    """For each context length up to ``order``: the byte runs ending at each place, as numbers.

    A run is a context and the byte after it; its length stands in its top
    byte.  ``fits`` tells where a run lies within one text.
    """
    raw, rows = hashing.text_bytes(texts)
    codes = _FOLD[raw]
    place = np.arange(len(raw)) - np.repeat(rows[:-1], np.diff(rows))
    run, out = codes.copy(), []
    for length in range(order + 1):
        if length:
            run = run.copy()
            run[length:] |= codes[:-length] << np.uint64(8 * length)
        out.append(run | np.uint64((length + 1) << 56))
    return out, place, rows


def _context(runs: np.ndarray, order: int) -> np.ndarray:
    """The runs without their last byte."""
    return ((runs & np.uint64((1 << 56) - 1)) >> np.uint64(8)) | np.uint64(order << 56)


def _suffix(runs: np.ndarray, order: int) -> np.ndarray:
    """The runs without their first byte."""
    return (runs & np.uint64((1 << (8 * order)) - 1)) | np.uint64(order << 56)


class CostTable:
    """Rows of costs, one column per language, found by byte run."""

    def __init__(self, keys: np.ndarray, costs: np.ndarray):
        self.keys, self.costs = keys, costs

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row number of each run, and whether it is in the table."""
        if not len(self.keys):
            return np.zeros(len(runs), np.int64), np.zeros(len(runs), bool)
        at = np.searchsorted(self.keys, runs)
        at[at == len(self.keys)] = 0
        return at, self.keys[at] == runs


@dataclass
class LanguageModel:
    """Frozen costs in bits of byte runs and of escapes from contexts."""

    languages: list[str]
    runs: list[CostTable]
    escapes: list[CostTable]

    def bits(self, runs: list[np.ndarray], order: int) -> np.ndarray:
        """Cost of the last byte of each run in every language; ``runs`` by context length."""
        at, known = self.runs[order].find(runs[order])
        out = np.empty((len(at), len(self.languages)))
        out[known] = self.runs[order].costs[at[known]]
        rest = np.flatnonzero(~known)
        if len(rest):
            lower = (np.full((len(rest), len(self.languages)), 8.0) if order == 0
                     else self.bits([r[rest] for r in runs[:order]], order - 1))
            at, known = self.escapes[order].find(_context(runs[order][rest], order))
            lower[known] += self.escapes[order].costs[at[known]]
            out[rest] = lower
        return out

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language needs for each text."""
        top = len(self.runs) - 1
        runs, place, rows = _runs(texts, top)
        cost = np.zeros((len(place) + 1, len(self.languages)))
        full = np.flatnonzero(place >= top)
        cost[full + 1] = self.bits([r[full] for r in runs], top)
        for order in range(top):
            start = np.flatnonzero(place == order)
            cost[start + 1] = self.bits([r[start] for r in runs[:order + 1]], order)
        sums = np.cumsum(cost, axis=0)
        return sums[rows[1:]] - sums[rows[:-1]]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Most likely language of each text, and how clearly it leads, 0 to 1."""
        bits = self.code_lengths(texts)
        _, rows = hashing.text_bytes(texts)
        each = bits / np.maximum(np.diff(rows), 1)[:, None]
        best = each.argmin(axis=1)
        odds = np.exp2((each.min(axis=1, keepdims=True) - each) * _SCORED_BYTES)
        return np.array(self.languages, dtype=object)[best], 1 / odds.sum(axis=1)


def _count_runs(batches):
    for batch in batches:
        for part in hashing.slices(batch):
            language = np.array(part.column("language").to_pylist(), dtype=object)
            for name in set(language):
                texts = part.column("text").filter(pa.array(language == name))
                runs, place, _ = _runs(texts, MAX_ORDER)
                for order, found in enumerate(runs):
                    keys, counts = np.unique(found[place >= order], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)],
                        names=["language", "run", "n"])


def _compile(languages: list[str], found: list) -> LanguageModel:
    """Costs of every run seen in any language, from the shortest contexts up."""
    key = np.array([r["run"] for r in found], dtype=np.int64).view(np.uint64)
    column = np.array([languages.index(r["language"]) for r in found], dtype=np.int64)
    count = np.array([r["n"] for r in found], dtype=float)
    model = LanguageModel(languages, [], [])
    for order in range(MAX_ORDER + 1):
        here = (key >> np.uint64(56)) == order + 1
        runs, at = np.unique(key[here], return_inverse=True)
        seen = np.zeros((len(runs), len(languages)))
        seen[at, column[here]] = count[here]
        contexts, of = np.unique(_context(runs, order), return_inverse=True)
        total = np.zeros((len(contexts), len(languages)))
        kinds = np.zeros_like(total)
        np.add.at(total, of, seen)
        np.add.at(kinds, of, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
            direct = -np.log2(seen / (total + kinds)[of])
        if order == 0:
            lower = np.full(seen.shape, 8.0)
        else:
            below, known = model.runs[-1].find(_suffix(runs, order))
            lower = np.where(known[:, None], model.runs[-1].costs[below], 8.0)
        model.runs.append(CostTable(runs, np.where(seen > 0, direct, escape[of] + lower)))
        model.escapes.append(CostTable(contexts, escape))
    return model


def fit_languages(labelled: DataFrame, text_col: str = "text", language_col: str = "lang",
                  id_col: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Count byte contexts per language in labelled texts and freeze their costs.

    The fit reads at most about ``sample_rows`` rows, chosen by a hash of their id, each with
    its whole text.  Rows without a text or language are left out.
    """
    rows = (labelled.where(F.col(text_col).isNotNull() & F.col(language_col).isNotNull())
            .select(spread(F.xxhash64(F.col(id_col))).alias("h"),
                    F.col(text_col).alias("text"), F.col(language_col).cast("string").alias("language")))
    share = min(1.0, sample_rows / max(rows.count(), 1))
    found = (rows.where(F.col("h") < share).select("text", "language")
             .mapInArrow(_count_runs, "language string, run long, n long")
             .groupBy("language", "run").agg(F.sum("n").alias("n")).where("n > 1").collect())
    return _compile(sorted({r["language"] for r in found}), found)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      language_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add each whole text's language and a score from 0 to 1 to all columns of ``docs``.

    A text that is null, empty or without a letter is ``und`` with score 0, and
    so is every text if the model knows no language.  Existing columns of the
    added names are replaced.
    """
    docs = docs.drop(language_col, score_col)
    schema = docs.select("*", F.lit("").alias(language_col), F.lit(0.0).alias(score_col)).schema

    def add(batches):
        for batch in batches:
            for part in hashing.slices(batch, text_col):
                names = np.full(part.num_rows, UNKNOWN, dtype=object)
                scores = np.zeros(part.num_rows)
                if model.languages:
                    names, scores = model.predict(part.column(text_col))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores)],
                                                 names=[*part.schema.names, language_col, score_col])

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return (docs.mapInArrow(add, schema)
            .withColumns({language_col: F.when(lettered, F.col(language_col)).otherwise(UNKNOWN),
                          score_col: F.when(lettered, F.col(score_col)).otherwise(0.0)}))
