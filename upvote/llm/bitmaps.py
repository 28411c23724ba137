"""Bitmaps of 64-bit hashes, small enough to send to every task.

A bitmap holds every hash it was made from, and by chance some others.  Its size
is bounded, so users must bear false answers that grow more frequent with the
number of hashes.  The last three bits of a hash are not looked at.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 28


def bitmap_bits(hashes: DataFrame) -> int:
    """Size of a bitmap with 64 bits or more for each row, as far as the bound allows."""
    return 1 << min(max(hashes.count() * 64, 1 << 24) - 1, MOST_BITS - 1).bit_length()


def bitmap_of(hashes: DataFrame, column: str, bits: int | None = None) -> np.ndarray:
    """Bitmap of the hashes in a column, put together by Spark in parts of 4 kB."""
    bits = bits or bitmap_bits(hashes)
    at = F.shiftrightunsigned(column, 3).bitwiseAND(F.lit(bits - 1)) + 1
    parts = (hashes.groupBy(F.bitmap_bucket_number(at).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect())
    out = np.zeros(bits // 8, np.uint8)
    for part, held in parts:
        out[(part - 1) * len(held):part * len(held)] = np.frombuffer(held, np.uint8)
    return out


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes, as unsigned numbers, the bitmap holds; 0 stands for none and is never held."""
    at = (hashes >> np.uint64(3)) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool) & (hashes != 0)
