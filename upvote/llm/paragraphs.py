"""Remove passages that repeat across documents, exactly or nearly.

A line of enough words is a passage, and so is a run of shorter lines.  Both
are also cut into smaller passages at ends of sentences or short lines.  Where to
cut follows from the words nearby alone, so a text is cut alike wherever it
stands.  The MinHash bands of a passage are tuned for recall: two passages with a
similarity of 0.8 share at least one of the bands in all but five cases in a
million.  Passages that share a band are compared by the exact similarity of
their five-word shingles, and linked ones form components.  The first passage
of each component stays; whole lines and smaller passages are counted apart.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from upvote.llm import hashing
from upvote.llm.bitmaps import bitmap_of, in_bitmap
from upvote.llm.rows import Stored, broadcast_small, free_shuffle_files, persisted, row_key
from upvote.llm.set_join import link_sets, packed_keys, packed_sets, set_marks

LEAST_WORDS = 25
BANDS = 12
BAND_ROWS = 2
BANDS_AT_ONCE = 4

_SALTS = hashing.mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)

_STOP = np.isin(np.arange(256), [ord(c) for c in ".!?"])
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_WIDE_STOPS = [np.frombuffer(c.encode(), np.uint8) for c in "\u3002\uff01\uff1f"]


def _piece_edges(raw: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where pieces of the texts start, and the end of the last: texts are cut before and after line ends, and after sentences."""
    cut = np.zeros(len(raw) + 3, dtype=bool)
    line = raw == 10
    cut[:len(raw)] = line
    cut[1:len(raw) + 1] |= line
    stop = _STOP[raw[:-1]] & _BLANK[raw[1:]]
    stop[rows[(rows > 0) & (rows < len(raw))] - 1] = False
    cut[2:len(stop) + 2] |= stop
    lead = np.flatnonzero(raw >= 0xE3)
    lead = lead[lead + 2 < len(raw)]
    for mark in _WIDE_STOPS:
        cut[lead[(raw[lead] == mark[0]) & (raw[lead + 1] == mark[1]) & (raw[lead + 2] == mark[2])] + 3] = True
    cut[rows] = True
    return np.flatnonzero(cut[:len(raw) + 1])


def _cuts(block: np.ndarray, words: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether a passage ends after each piece: its value is the least within the passage length, and its block goes on."""
    end = np.cumsum(words)
    last = np.append(block[1:] != block[:-1], True)
    edges = np.flatnonzero(last)
    size = np.diff(edges, prepend=-1)
    stop = np.repeat(end[edges], size)
    start = np.repeat(np.concatenate(([0], end[edges][:-1])), size)
    cut = (end - start >= LEAST_WORDS) & (stop - end >= LEAST_WORDS)
    rival = cut.copy()
    for k in range(1, min(LEAST_WORDS, len(end))):
        near = (end[k:] - end[:-k] < LEAST_WORDS) & (block[k:] == block[:-k]) & rival[k:] & rival[:-k]
        cut[k:] &= ~(near & (values[:-k] <= values[k:]))
        cut[:-k] &= ~(near & (values[k:] < values[:-k]))
    return cut | last


def _passages(batches):
    """Passages of each text and their shingle sets, as in ``packed_sets``.

    A passage has its first and last piece, whether it is a whole line and whether it is one not cut further.
    """
    for batch in batches:
        for part in hashing.slices(batch):
            raw, rows = hashing.text_bytes(part.column("text"))
            if not len(raw):
                continue
            edges = _piece_edges(raw, rows)
            row = np.searchsorted(rows, edges[:-1], side="right") - 1
            place = np.arange(len(row)) - np.searchsorted(row, row)
            starts, ends, upto = hashing.word_spans(raw, edges)
            hashes = hashing.span_hashes(hashing.running_sums(raw), starts, ends)
            words = np.diff(upto)
            held = np.flatnonzero(words)
            if not len(held):
                continue
            newline = raw[edges[:-1]] == 10
            line = np.cumsum(newline | (place == 0))[held]
            long = np.bincount(line, words[held])[line] >= LEAST_WORDS
            fresh = np.append(True, (row[held][1:] != row[held][:-1]) | (line[1:] != line[:-1]) & (long[1:] | long[:-1]))
            block = np.cumsum(fresh) - 1
            enough = np.bincount(block, words[held])[block] >= LEAST_WORDS
            held, block, long = held[enough], block[enough], long[enough]
            if not len(held):
                continue
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes)))
            ends = np.flatnonzero(_cuts(block, words[held], hashing.mix(sums[upto[held + 1]] - sums[upto[held]])))
            starts = np.concatenate(([0], ends[:-1] + 1))
            tails = np.flatnonzero(np.append(block[1:] != block[:-1], True))
            heads = np.concatenate(([0], tails[:-1] + 1))
            single = np.isin(starts, heads) & np.isin(ends, tails)
            more = long[heads] & ~np.isin(heads, starts[single])
            first = held[np.concatenate((starts, heads[more]))]
            last = held[np.concatenate((ends, tails[more]))]
            whole = np.concatenate((single & long[starts], np.ones(more.sum(), bool)))
            small = np.concatenate((np.ones(len(starts), bool), np.zeros(more.sum(), bool)))
            shingles, _ = hashing.shingle_hashes(hashes, np.array([0, len(hashes)]))
            size = upto[last + 1] - upto[first] - hashing.SHINGLE_WORDS + 1
            offsets = np.concatenate(([0], np.cumsum(size)))
            sets = packed_sets(shingles[np.arange(offsets[-1]) + np.repeat(upto[first] - offsets[:-1], size)], offsets)
            after = np.minimum(last + 1, len(row) - 1)
            opens = (place[first] == 0) | newline[first - 1]
            last = np.where(opens & newline[after] & (row[after] == row[last]), after, last)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c).take(pa.array(row[first])) for c in ("doc", "version")), pa.array(place[first].astype(np.int32)), pa.array(place[last].astype(np.int32)),
                 pa.array(whole), pa.array(small)], names=["doc", "version", "place", "last", "whole", "small"]), *sets


def _bands(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash bands of each set, one row per set; no set is empty."""
    bands = np.zeros((len(starts), BANDS), dtype=np.uint64)
    for i, salt in enumerate(_SALTS):
        low = np.minimum.reduceat(shingles * salt, starts)
        bands[:, i // BAND_ROWS] = hashing.mix(bands[:, i // BAND_ROWS] + low + np.uint64(i))
    return bands


_MEMBERS = "doc long, version long, place int, last int, whole boolean, small boolean, set long, n int, bands array<long>"


def _describe(batches):
    """Passages with their shingle set's number and size; its bands stand at one passage of those nearby that share it."""
    for part, shingles, offsets in _passages(batches):
        keys = packed_keys(shingles, offsets)
        held = np.zeros(len(keys), dtype=np.int32)
        held[np.unique(keys, return_index=True)[1]] = BANDS
        bands = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(held))), pa.int32()),
                                         pa.array(_bands(shingles, offsets[:-1])[held > 0].ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(keys), pa.array(np.diff(offsets), pa.int32()), bands],
                                         names=[*part.schema.names, "set", "n", "bands"])


def _marks(wanted: np.ndarray):
    """Marks of the sets in a bitmap, each once a task."""
    def marks(batches):
        seen = set()
        for _, shingles, offsets in _passages(batches):
            keys = packed_keys(shingles, offsets)
            held = np.flatnonzero(in_bitmap(wanted, keys.view(np.uint64)))
            new = {k: i for k, i in zip(keys[held].tolist(), held.tolist()) if k not in seen}
            seen.update(new)
            yield pa.RecordBatch.from_arrays([pa.array(list(new), pa.int64()), pa.array([set_marks(shingles[offsets[i]:offsets[i + 1]]) for i in new.values()], pa.binary())],
                                             names=["set", "marks"])
    return marks


def _shared_bands(described: DataFrame, start: int) -> DataFrame:
    """Index lists of the bands from ``start`` on that unequal sets of like sizes share; a few bands at once need less disk."""
    near = "PARTITION BY shingle ORDER BY n, set"
    lists = persisted(described.select(F.explode(F.slice("bands", start + 1, BANDS_AT_ONCE)).alias("shingle"), "set", "n")
                      .selectExpr("*", f"lag(n) OVER ({near}) AS smaller", f"lead(n) OVER ({near}) AS larger",
                                  "min(set) OVER (PARTITION BY shingle) AS low", "max(set) OVER (PARTITION BY shingle) AS high")
                      .where("low <> high AND (80 * n <= 100 * smaller OR 80 * larger <= 100 * n)")
                      .select("shingle", "set", "n", F.lit(0).alias("place")).distinct())
    free_shuffle_files(described.sparkSession)
    return lists


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages to remove: ``doc`` (see ``row_key``), ``version`` (a hash of the text), ``place`` and ``last``, the numbers of its first and last piece."""
    texts = (docs.where(F.length(text_col) >= 2 * LEAST_WORDS - 1)
             .select(row_key(id_col, text_col).alias("doc"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text")))
    described = Stored(texts.mapInArrow(_describe, _MEMBERS))
    lists = reduce(DataFrame.union, [_shared_bands(described.rows, at) for at in range(0, BANDS, BANDS_AT_ONCE)])
    members = Stored(described.rows.drop("bands", "n"))
    described.drop()
    candidates = persisted(lists.select("set").distinct())
    marks = Stored(texts.mapInArrow(_marks(bitmap_of(candidates, "set")), "set long, marks binary").dropDuplicates(["set"]))
    groups = link_sets(lists, lambda wanted: marks.rows)
    marks.drop()
    classed = persisted(members.rows.join(groups.select(F.col("node").alias("set"), F.col("component").alias("class")), "set", "left")
                        .select("doc", "version", "place", "last", F.coalesce("class", "set").alias("class"),
                                F.explode(F.array_compact(F.array(F.when(F.col("whole"), 1), F.when(F.col("small"), 0)))).alias("level")))
    members.drop()
    where = F.struct("doc", "version", "place")
    first = classed.groupBy("class", "level").agg(F.min(where).alias("first"), F.max(where).alias("final")).where("first <> final")
    return classed.join(first, ["class", "level"]).where(where != F.col("first")).select("doc", "version", "place", "last").distinct()


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", T.IntegerType())]))
def _without_places(whole: pd.Series, places: pd.Series) -> pd.DataFrame:
    """Texts less their pieces at some places; a text that lost its last line doesn't end in a line end."""
    texts, removed = [], []
    for text, gone in zip(whole, places):
        if text is None:
            texts.append(None)
            removed.append(0)
            continue
        data = text.encode()
        raw = np.frombuffer(data, np.uint8)
        edges = _piece_edges(raw, np.array([0, len(raw)]))
        kept = np.ones(len(edges) - 1, dtype=bool)
        kept[gone] = False
        left = b"".join([data[edges[i]:edges[i + 1]] for i in np.flatnonzero(kept)]).decode()
        texts.append(left if kept[-1] or text.endswith("\n") else left.removesuffix("\n"))
        removed.append(int((~kept & (raw[edges[:-1]] != 10)).sum()))
    return pd.DataFrame({"text": texts, "removed": removed})


def drop_repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             removed_col: str = "n_removed") -> DataFrame:
    """``docs`` with every passage that repeats an earlier one taken out of the text.

    Documents are in the order of their ids.  All rows stay, in all columns, with the
    number of sentences and lines removed added (an existing column of that name is
    replaced); a text of nothing but repeats becomes empty.  Null, empty and
    short texts are unchanged.  Rows that repeat both id and text count as one, and
    different texts with one id as different documents.
    """
    places = (persisted(repeated_paragraphs(docs, id_col, text_col)).groupBy("doc", "version")
              .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("place", "last")))).alias("places")))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != removed_col]).alias("row"), row_key(id_col, text_col).alias("doc"),
                         F.xxhash64(text_col).alias("version"))
    text = F.col("row")[text_col]
    cut = (packed.join(broadcast_small(places), ["doc", "version"], "left")
           .withColumn("left", _without_places(F.when(F.col("places").isNotNull(), text), "places")))
    kept = F.when(F.col("places").isNull(), text).otherwise(F.col("left.text"))
    return cut.select(*[kept.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != removed_col],
                      F.coalesce("left.removed", F.lit(0)).alias(removed_col))
