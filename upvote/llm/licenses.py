"""Find license texts and notices in documents.

Each document is cut into overlapping windows of words, sized for the notices
sought.  A window and a notice that share the smallest shingle under any of a
number of hash functions (MinHash bands of one row) become a candidate; the
number of bands is set so that a window holding enough of a notice is missed
at most once in a million.  Candidates are verified by exact shingle
containment, and by the words that tell a license from its relatives.
Documents without enough of a notice's shingles are left out beforehand.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from upvote.llm import hashing

CONTAINMENT = 0.8
MISS_RATE = 1e-6

_FREE = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation"
_VERSION = ", either version {} of the License, or (at your option) any later version."
_CC = "This work is licensed under a Creative Commons {} 4.0 International License."

# Notices as their licenses ask for them to be given.  Phrases after a notice must
# stand in full: they tell it from the notices of other versions and relatives.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                      "and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "ISC-permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "the Apache License, Version 2.0"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License, v. 2.0"),
    "GPL-notice": (_FREE.format(""), "the GNU General Public License"),
    "LGPL-notice": (_FREE.format("Lesser"), "GNU Lesser General Public License"),
    "AGPL-notice": (_FREE.format("Affero"), "GNU Affero General Public License"),
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "BSD-3-Clause": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "under CC BY-NC 4.0"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "under CC BY 4.0"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "under CC BY-SA 4.0"),
    "All-rights-reserved": "All rights reserved.",
}
for _name, _kind, _versions in (("GPL", "", "23"), ("LGPL", "Lesser", ("2.1", "3")), ("AGPL", "Affero", "3")):
    for _v in _versions:
        _full = _v if "." in _v else f"{_v}.0"
        _title = f"GNU {_kind} General Public License, version {_v}"
        NOTICES[f"{_name}-{_full}"] = (f"This work is licensed under the {_title}.", _title)
        NOTICES[f"{_name}-{_full}-or-later"] = (_FREE.format(_kind) + _VERSION.format(_v), f"the GNU {_kind} General Public License", f"either version {_v} of the License")
for _name, _kind in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    NOTICES[f"CC-{_name}-4.0-notice"] = (_CC.format(_kind), f"Creative Commons {_kind} 4.0 International")
for _name in ("MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0",
              "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0"):
    NOTICES[f"SPDX-{_name}"] = (f"SPDX-License-Identifier: {_name}",) * 2

# Titles that tell full texts from those of other versions.
_TITLES = {
    "GPL-1.0": "GNU General Public License Version 1", "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3", "LGPL-2.0": "GNU Library General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1", "LGPL-3.0": "GNU Lesser General Public License Version 3",
}


def license_texts() -> dict[str, tuple[str, ...]]:
    """Full texts of licenses, each with the title that must stand in it."""
    files = (resources.files("upvote.llm") / "license_texts").iterdir()
    names = {f.name.removesuffix(".txt"): f for f in files if f.name.endswith(".txt")}
    return {f"{name}-text": (f.read_text("utf-8"), *([_TITLES[name]] if name in _TITLES else [])) for name, f in sorted(names.items())}


_PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


_SLOTS = 1 << 20


def _words(texts: Sequence[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words without their punctuation, and each text's offsets among them."""
    return hashing.word_hashes(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), _PUNCTUATION)


class WindowIndex:
    """MinHash bands of the notices of one shingle length whose shingle counts fit one window size."""

    def __init__(self, size: int, block: int, notices: dict[str, np.ndarray], required: dict[str, np.ndarray]):
        self.size, self.block, self.notices, self.required = size, block, notices, required
        self.least = least = min(len(s) for s in notices.values())
        overlap = CONTAINMENT * least / (2 * block + (1 - CONTAINMENT) * least)
        bands = math.ceil(math.log(MISS_RATE) / math.log(1 - overlap))
        self.salts = hashing.mix(np.arange(1, bands + 1, dtype=np.uint64))
        self.names = list(notices)
        self.minima = [np.array([hashing.mix(s ^ salt).min() for s in notices.values()]) for salt in self.salts]

    def candidates(self, shingles: np.ndarray, rows: np.ndarray):
        """Windows (first shingle, last shingle + 1, row) that share a band with a notice, and its name."""
        counts = np.diff(rows)
        blocks = -(-counts // self.block)
        row = np.repeat(np.arange(len(counts)), blocks)
        first = np.concatenate(([0], np.cumsum(blocks)))
        start = rows[row] + (np.arange(first[-1]) - first[row]) * self.block
        joined = np.append(row[1:] == row[:-1], False)
        end = np.minimum(start + 2 * self.block, rows[row + 1])
        found = set()
        for salt, minima in zip(self.salts, self.minima):
            low = np.minimum.reduceat(hashing.mix(shingles ^ salt), start)
            low[:-1][joined[:-1]] = np.minimum(low[:-1], low[1:])[joined[:-1]]
            for i, value in enumerate(minima):
                found.update((int(w), i) for w in np.flatnonzero(low == value))
        for w, i in sorted(found):
            yield start[w], end[w], row[w], self.names[i]


def _indexes(notices: Mapping[str, str | Sequence[str]]) -> list[WindowIndex]:
    """One index for each shingle length and doubling of notice size."""
    sizes: dict[tuple[int, int], dict] = {}
    required = {}
    for name, notice in notices.items():
        text, *phrases = [notice] if isinstance(notice, str) else notice
        words = _words([text])
        if len(words[0]):
            size = min(hashing.SHINGLE_WORDS, len(words[0]))
            shingles = np.unique(hashing.shingle_hashes(*words, size)[0])
            required[name] = hashing.shingle_hashes(*_words(phrases), size)[0]
            sizes.setdefault((size, 1 << max(0, math.ceil(math.log2(len(shingles))))), {})[name] = shingles
    return [WindowIndex(size, block, group, required) for (size, block), group in sorted(sizes.items())]


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(_SLOTS - 1)).astype(np.int64)


def _filters(indexes: list[WindowIndex]) -> dict[int, np.ndarray]:
    """For each shingle length, a table of which indexes may know a shingle, one bit each."""
    tables: dict[int, np.ndarray] = {}
    for i, index in enumerate(indexes):
        table = tables.setdefault(index.size, np.zeros(_SLOTS, np.uint64))
        table[_slots(np.concatenate(list(index.notices.values())))] |= np.uint64(1 << i)
    return tables


def _likely(indexes: list[WindowIndex], filters: dict[int, np.ndarray], texts: pa.Array):
    """Each index with the shingles of the rows that may hold one of its notices, their offsets and the rows."""
    words = _words(texts)
    for size, table in filters.items():
        shingles, offsets = hashing.shingle_hashes(*words, size)
        flags = table[_slots(shingles)]
        hits = np.flatnonzero(flags)
        flags, row = flags[hits], np.searchsorted(offsets, hits, side="right") - 1
        for i, index in enumerate(indexes):
            if index.size == size:
                held = np.bincount(row[(flags >> np.uint64(i) & np.uint64(1)).astype(bool)], minlength=len(texts))
                rows = np.flatnonzero(held >= max(1, CONTAINMENT * index.least))
                if len(rows):
                    kept = np.concatenate([shingles[offsets[r]:offsets[r + 1]] for r in rows])
                    yield index, kept, np.concatenate(([0], np.cumsum(np.diff(offsets)[rows]))), rows


def scan_licenses(docs: DataFrame, notices: Mapping[str, str | Sequence[str]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document and notice found: ``doc_id``, ``license``, ``containment``, ``n_windows``, ``first_word``.

    ``notices`` maps names to texts, or to a text and phrases that must stand near it in full;
    by default ``NOTICES`` and the full texts of ``license_texts`` are sought.
    ``containment`` is the largest share of the notice's distinct five-word
    shingles in one window, at least 0.8 (a shorter notice is one shingle of
    its own length); ``first_word`` is where the first such window begins.  Texts are read whole.  Null and empty texts hold no
    notice; repeated rows are each reported; without notices the result is empty.
    """
    indexes = _indexes(NOTICES | license_texts() if notices is None else notices)
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))

    def scan(batches):
        filters = _filters(indexes)
        for batch in batches:
            for part in hashing.slices(batch):
                best: dict = {}
                for index, shingles, offsets, rows_of in _likely(indexes, filters, part.column("text")):
                    for start, end, at, name in index.candidates(shingles, offsets):
                        window, row = shingles[start:end], rows_of[at]
                        share = np.isin(index.notices[name], window).mean()
                        if share >= CONTAINMENT and np.isin(index.required[name], window).all():
                            old = best.get((row, name), (0.0, 0, start - offsets[at]))
                            best[row, name] = max(old[0], share), old[1] + 1, min(old[2], start - offsets[at])
                if best:
                    at = pa.array([row for row, _ in best])
                    share, windows, first = zip(*best.values())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(at), pa.array([name for _, name in best]), pa.array(share, pa.float64()),
                         pa.array(windows, pa.int64()), pa.array(first, pa.int64())],
                        names=["doc_id", "license", "containment", "n_windows", "first_word"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, license string, containment double, n_windows long, first_word long")
