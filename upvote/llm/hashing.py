"""Vectorised hashes of words and word shingles for whole Arrow columns.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z folded to
lower case.  Every word of a batch is hashed at once: a polynomial over its
bytes is read off one running sum, so the cost is a few array passes, with no
Python step per word.  Hashes depend only on the bytes, never on the batch,
the task or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BATCH_BYTES = 1 << 20

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """One random-looking 64-bit value per byte, equal for a letter and its capital."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _RADIX)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_BYTES = _byte_values()
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the radix and of its inverse modulo 2^64."""
    if len(_powers["up"]) < n:
        size = max(n, BATCH_BYTES + 1)
        for name, base in (("up", int(_RADIX)), ("down", pow(int(_RADIX), -1, 1 << 64))):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows in them; null rows are empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        kind = np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def word_spans(raw: np.ndarray, rows: np.ndarray,
               between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the offsets of each row's words among them.

    ``between`` marks the byte values that separate words; the ends of a row do so too.
    """
    if not len(raw):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(rows), np.int64)
    inside = ~between[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = rows[(rows > 0) & (rows < len(raw))]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, rows)


def running_sums(raw: np.ndarray, values: np.ndarray = _BYTES) -> np.ndarray:
    """Sums from which ``span_hashes`` reads the hash of any span of the bytes, given a value for each byte."""
    up, _ = _powers_to(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(values[raw] * up[:len(raw)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers_to(len(sums))[1][starts])


def word_hashes(texts: pa.Array, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the column, and the offsets of each row's words among them."""
    raw, rows = text_bytes(texts)
    starts, ends, words = word_spans(raw, rows, between)
    return span_hashes(running_sums(raw), starts, ends), words


def shingle_hashes(words: np.ndarray, rows: np.ndarray,
                   size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a row, and each row's offsets.

    A row with fewer words gives one shingle of all its words; a row without
    words gives none.
    """
    counts = np.diff(rows)
    each = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(each)))
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    rolled = padded[:len(words)].copy()
    for j in range(1, size):
        rolled = rolled * _STEP + padded[j:j + len(words)]
    at = np.arange(offsets[-1]) + np.repeat(rows[:-1] - offsets[:-1], each)
    out = rolled[at]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = counts[i:i + 1].astype(np.uint64)
        for j in range(rows[i], rows[i + 1]):
            value = value * _STEP + words[j:j + 1]
        out[offsets[i]] = value[0]
    return mix(out), offsets


def slices(batch: pa.RecordBatch, column: str = "text",
           most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text, never splitting a row."""
    _, rows = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(rows, rows[start] + most, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end
