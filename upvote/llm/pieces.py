"""Sampled SentencePiece segmentations without replacement, and their decoding.

The pieces of a SentencePiece vocabulary that match a text form a lattice; a
path through it is a segmentation.  Its probability is the product of its
pieces' weights, normalised over all paths.  The ``k`` paths with the largest
Gumbel-perturbed log probabilities are a sample without replacement.  They are
found best first: every place where a path could have turned off is kept under
the perturbed maximum of the paths that do, drawn top-down, and the best such
place is opened next, so only paths that are returned are ever walked.  Draws
are seeded by the row's key and the place in its text.

All texts of a batch are searched at once: each distinct word has one lattice,
and every step is a few array passes over all words or all texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upvote.llm import hashing
from upvote.llm.rows import free_name, row_key

SEGMENTATIONS = 2
UNKNOWN = -20.0
_SPACE, _NEWLINE = 0x20, 0x0A
_BYTES = hashing.mix(np.arange(1001, 1257, dtype=np.uint64))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of every pair, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _best(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest value of each run of ``values``, and its first place."""
    most = np.maximum.reduceat(values, starts)
    run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(values))))
    hits = np.flatnonzero(values == most[run])
    return most, hits[np.searchsorted(run[hits], np.arange(len(starts)))]


class Vocabulary:
    """Pieces by text, with a space for the word mark, and the ids of single bytes."""

    def __init__(self, ids: dict[str, int], byte_ids: list[int]):
        self.byte_ids = np.array(byte_ids)
        self.spelled = {i: bytes([b]) for b, i in enumerate(byte_ids)} | {i: p.encode() for p, i in ids.items()}
        raw, rows = hashing.text_bytes(pa.array(list(ids), pa.string()))
        sums = hashing.running_sums(raw, _BYTES)
        hashes = hashing.span_hashes(sums, rows[:-1], rows[1:])
        order = np.argsort(hashes)
        self.hashes, self.codes = np.append(hashes[order], np.uint64(2 ** 64 - 1)), np.append(np.array(list(ids.values()))[order], 0)
        heads = np.bincount((hashes >> np.uint64(44)).astype(np.int64), minlength=1 << 20)
        self.heads, self.crowd = np.cumsum(heads) - heads, int(heads.max())
        self.longest = int(np.diff(rows).max())
        self.whole = heads > 0
        self.begun = np.zeros(1 << 20, dtype=bool)
        for size in range(1, self.longest):
            longer = rows[:-1][np.diff(rows) > size]
            self.begun[hashing.span_hashes(sums, longer, longer + size) >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are those of pieces, and the pieces' ids."""
        maybe = np.flatnonzero(self.whole[hashes >> np.uint64(44)])
        wanted = hashes[maybe]
        place = self.heads[wanted >> np.uint64(44)]
        for _ in range(self.crowd):
            place += self.hashes[place] < wanted
        hit = self.hashes[place] == wanted
        return maybe[hit], self.codes[place[hit]]

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids, byte_ids = {}, [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                ids[piece.replace("▁", " ")] = i
        return cls(ids, byte_ids)

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces spell; control pieces and unknown ids spell nothing."""
        return b"".join(self.spelled.get(i, b"") for i in ids).decode(errors="replace")[1:]


@dataclass
class _Found:
    """One path of each of some texts: its arcs and their words, and what was drawn for its turnings."""

    texts: np.ndarray
    arcs: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    turned: np.ndarray
    barred: np.ndarray
    log_prob: np.ndarray
    ceilings: np.ndarray


class Lattices:
    """The lattices of some texts, each seeded by its key."""

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, keys: np.ndarray, seed: int = 0):
        self.seeds = hashing.mix(keys.astype(np.int64).view(np.uint64) ^ hashing.mix(np.array([seed + 1], dtype=np.uint64)))
        raw, rows = hashing.text_bytes(pc.binary_join_element_wise(" ", texts, ""))
        first = np.zeros(len(raw), dtype=bool)
        space, line = raw == _SPACE, raw == _NEWLINE
        first[1:] = line[1:] | line[:-1] | (space[1:] & ~space[:-1])
        first[rows[:-1]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(raw))
        hashes = hashing.span_hashes(hashing.running_sums(raw, _BYTES), starts, ends)
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        sizes = (ends - starts)[one]
        self._build(vocabulary, raw[_ranges(starts[one], sizes)], sizes)
        self.text_words = np.searchsorted(starts, rows)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.text_words))
        self.nodes = (np.cumsum(sizes) - sizes)[which]
        self.shift = starts - rows[self.text_of] - self.nodes

    def _build(self, vocabulary: Vocabulary, raw: np.ndarray, sizes: np.ndarray) -> None:
        """Arcs leaving every byte of the distinct words, with their chances.

        A piece's weight falls with its rank in the vocabulary.  A character
        outside the vocabulary is spelled by its bytes, at a low weight.
        """
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(raw))
        sums = hashing.running_sums(raw, _BYTES)
        tail = (raw & 0xC0) == 0x80
        width = 1 + (raw >= 0xC0) + (raw >= 0xE0) + (raw >= 0xF0)
        known = np.zeros(len(raw), dtype=bool)
        nodes, targets, codes, weights = [], [], [], []
        open_at = np.flatnonzero(~tail)
        for size in range(1, vocabulary.longest + 1):
            hashes = hashing.span_hashes(sums, open_at, open_at + size)
            hit, code = vocabulary.find(hashes)
            at = open_at[hit]
            known[at[width[at] == size]] = True
            nodes.append(at)
            targets.append(at + size)
            codes.append(code)
            weights.append(-np.log(code + 1.0))
            open_at = open_at[vocabulary.begun[hashes >> np.uint64(44)] & (left[open_at] > size)]
        spelled = np.flatnonzero(~known)
        nodes, targets = np.concatenate([*nodes, spelled]), np.concatenate([*targets, spelled + 1])
        codes = np.concatenate([*codes, vocabulary.byte_ids[raw[spelled]]])
        weights = np.concatenate([*weights, np.where(tail[spelled], 0.0, UNKNOWN)])

        order = np.argsort(nodes, kind="stable")
        self.node, self.code, targets, weights = nodes[order], codes[order], targets[order], weights[order]
        self.first = np.searchsorted(self.node, np.arange(len(raw) + 1))
        self.next = np.where(left[self.node] == targets - self.node, -1, targets)
        far = left[self.node]
        order = np.argsort(far.astype(np.uint16) if far.max() < 1 << 16 else far, kind="stable")
        at, to, total = self.node[order], self.next[order], weights[order]
        steps = np.searchsorted(far[order], np.arange(1, sizes.max() + 2))
        mass = np.zeros(len(raw) + 1)
        for a, b in zip(steps[:-1], steps[1:]):
            total[a:b] += mass[to[a:b]]
            runs = np.flatnonzero(np.diff(at[a:b], prepend=-1))
            mass[at[a:b][runs]] = np.logaddexp.reduceat(total[a:b], runs)
        self.chance = np.empty(len(order))
        self.chance[order] = np.minimum(total - mass[at], 0.0)
        sums = np.cumsum(np.exp(self.chance))
        self.sums = sums - np.concatenate(([0.0], sums))[self.first[self.node]]
        self.sums[self.first[1:] - 1] = 1.0

    def _uniform(self, texts: np.ndarray, places: np.ndarray, stream: int) -> np.ndarray:
        """A number between 0 and 1 for each place of a text, the same in every run."""
        x = hashing.mix(self.seeds[texts] + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(stream << 40))
        return ((x >> np.uint64(12)).astype(np.float64) + 0.5) / 2 ** 52

    def _walk(self, words: np.ndarray, at: np.ndarray, stream: int) -> tuple[list, list]:
        """Draw arcs from a node of each word to the word's end, step by step."""
        arcs, of = [], []
        while len(words := words[at >= 0]):
            at = at[at >= 0]
            chance = self._uniform(self.text_of[words], self.shift[words] + at, stream)
            drawn = self.first[at]
            beyond = np.flatnonzero(self.sums[drawn] < chance)
            while len(beyond):
                drawn[beyond] += 1
                beyond = beyond[self.sums[drawn[beyond]] < chance[beyond]]
            arcs.append(drawn)
            of.append(words)
            at = self.next[drawn]
        return arcs, of

    def _path(self, texts, arcs, words, turned, barred, value, stream) -> _Found:
        """Put the parts of each text's path in order, and draw the best value behind each of its turnings."""
        arcs, words = np.concatenate(arcs), np.concatenate(words)
        order = np.argsort(words, kind="stable")
        arcs, words = arcs[order], words[order]
        starts = np.searchsorted(self.text_of[words], texts)
        sizes = np.diff(np.append(starts, len(arcs)))
        chance = self.chance[arcs]
        before = np.cumsum(chance) - chance
        before -= np.repeat(before[starts], sizes)
        left = -np.expm1(chance)
        left[starts + turned] -= np.where(barred >= 0, np.exp(self.chance[barred]), 0.0).sum(axis=1)
        drawn = self._uniform(self.text_of[words], self.shift[words] + self.node[arcs], stream)
        with np.errstate(divide="ignore"):
            mass = before + np.log(np.where(left > 1e-12, left, 0.0))
            ceilings = -np.logaddexp(-np.repeat(value, sizes), np.log(-np.log(drawn)) - mass)
        ceilings[np.arange(len(arcs)) < np.repeat(starts + turned, sizes)] = -np.inf
        return _Found(texts, arcs, words, starts, turned, barred, np.add.reduceat(chance, starts), ceilings)

    def _open(self, found: list[_Found]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each text: the best value behind any turning left, the path it leaves and the place there."""
        most = np.full((len(found), len(self.seeds)), -np.inf)
        place = np.zeros(most.shape, dtype=np.int64)
        for i, f in enumerate(found):
            most[i, f.texts], place[i, f.texts] = _best(f.ceilings, f.starts)
        path, texts = most.argmax(axis=0), np.arange(len(self.seeds))
        return most[path, texts], path, place[path, texts]

    def _turn(self, found: list[_Found], k: int, stream: int) -> _Found | None:
        """The next best path of every text that has one."""
        value, path, place = self._open(found)
        texts = np.flatnonzero(value > -np.inf)
        if not len(texts):
            return None
        arcs, words, turned = [], [], np.zeros(len(value), dtype=np.int64)
        barred = np.full((len(value), k), -1)
        node, word = np.zeros((2, len(value)), dtype=np.int64)
        for i, f in enumerate(found):
            mine = np.flatnonzero(path[f.texts] == i)
            mine = mine[value[f.texts[mine]] > -np.inf]
            t, at = f.texts[mine], place[f.texts[mine]]
            turned[t], node[t], word[t] = at - f.starts[mine], self.node[f.arcs[at]], f.words[at]
            again = turned[t] == f.turned[mine]
            barred[t[again]] = f.barred[mine[again]]
            barred[t, i] = f.arcs[at]
            kept = _ranges(f.starts[mine], turned[t])
            arcs.append(f.arcs[kept])
            words.append(f.words[kept])
            f.ceilings[at] = -np.inf
        turned, barred, node, word = turned[texts], barred[texts], node[texts], word[texts]
        sizes = self.first[node + 1] - self.first[node]
        choice, of = _ranges(self.first[node], sizes), np.repeat(np.arange(len(texts)), sizes)
        score = self.chance[choice] - np.log(-np.log(self._uniform(texts[of], self.code[choice], stream)))
        score[(choice[:, None] == barred[of]).any(axis=1)] = -np.inf
        arc = choice[_best(score, np.cumsum(sizes) - sizes)[1]]
        later = _ranges(word + 1, self.text_words[texts + 1] - word - 1)
        rest, rest_of = self._walk(np.concatenate((word, later)), np.concatenate((self.next[arc], self.nodes[later])), stream + 1)
        return self._path(texts, [*arcs, arc, *rest], [*words, word, *rest_of], turned, barred, value[texts], stream + 2)

    def sample(self, k: int) -> pa.Array:
        """Up to ``k`` distinct paths of each text, in the order drawn."""
        texts, n = np.arange(len(self.seeds)), len(self.seeds)
        value = -np.log(-np.log(self._uniform(texts, texts * 0, 1)))
        arcs, words = self._walk(np.arange(len(self.nodes)), self.nodes, 2)
        found = [self._path(texts, arcs, words, texts * 0, np.full((n, k), -1), value, 3)]
        while len(found) < k and (path := self._turn(found, k, 3 * len(found) + 1)):
            found.append(path)
        limit = self._open(found)[0]
        of = np.concatenate([f.texts for f in found])
        log_prob = np.concatenate([f.log_prob for f in found])
        ids = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *(s for f in found for s in np.diff(np.append(f.starts, len(f.arcs))))]), pa.int32()),
            pa.array(self.code[np.concatenate([f.arcs for f in found])], pa.int32()))
        order = np.argsort(of, kind="stable")
        each = pa.StructArray.from_arrays([ids, pa.array(log_prob), pa.array(_log_included(log_prob - limit[of]))],
                                          names=["ids", "log_prob", "log_inclusion"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(of[order], np.arange(n + 1)), pa.int32()), each.take(pa.array(order)))


def _log_included(x: np.ndarray) -> np.ndarray:
    """log(1 - exp(-exp(x))), also where it underflows."""
    with np.errstate(divide="ignore"):
        return np.where(x < -30, x, np.log(-np.expm1(-np.exp(np.clip(x, -30, 700)))))


_RESULT = "array<struct<ids:array<int>,log_prob:double,log_inclusion:double>>"


def sample_segmentations(docs: DataFrame, model_file: str, k: int = SEGMENTATIONS, seed: int = 0, id_col: str = "doc_id",
                         text_col: str = "text", out_col: str = "segmentations") -> DataFrame:
    """Add up to ``k`` distinct sampled segmentations of each whole text to all columns of ``docs``.

    Each has its piece ids, log probability and log inclusion score (the
    chance that a sample of ``k`` holds it).  A text with fewer segmentations
    gives all of them, with score 0.  A null text gives null; an empty one has
    the word mark alone.  Equal rows get equal samples.  An existing column of
    the added name is replaced.
    """
    vocabulary = Vocabulary.load(model_file)
    docs = docs.drop(out_col)
    schema = docs.select("*", F.lit(None).cast(_RESULT).alias(out_col)).schema
    key = free_name(docs, "seed")

    def add(batches):
        for batch in batches:
            for part in hashing.slices(batch, text_col):
                texts = part.column(text_col)
                paths = Lattices(vocabulary, texts.fill_null(""), part.column(key).to_numpy(), seed).sample(k)
                columns = part.drop_columns([key])
                yield pa.RecordBatch.from_arrays([*columns.columns, pc.if_else(texts.is_null(), None, paths)],
                                                 names=[*columns.schema.names, out_col])

    return docs.withColumn(key, row_key(id_col, text_col)).mapInArrow(add, schema)


def decode_pieces(df: DataFrame, model_file: str, ids: str | Column, out_col: str = "text") -> DataFrame:
    """Add the text that each row's piece ids spell; null ids give null.

    An existing column of the added name is replaced.
    """
    vocabulary = Vocabulary.load(model_file)

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: None if row is None else vocabulary.decode(row.tolist()))

    return df.withColumn(out_col, decoded(ids))
