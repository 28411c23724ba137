"""Find short benchmark items inside long documents.

Items are put into partitions by size.  An item's MinHash signature is its k
smallest shingle hashes, with k set for the largest item of its partition so
that a document holding enough of the item holds one of the k.  Documents are
searched for signature shingles only; the pairs found are then checked by
exact shingle containment.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upvote.llm.rows import broadcast_small, row_key

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MOST_MINIMA = 24

_BLANKS = r" \t\n\x0B\f\r"


def _shingles(rows: DataFrame, keys: list[str], text: str) -> DataFrame:
    """One row per shingle of each text, repeats included, keeping ``keys``.

    A text with fewer than five words is one shingle; one without words has none.
    """
    words = F.split(F.regexp_replace(F.lower(text), rf"^[{_BLANKS}]+|[{_BLANKS}]+$", ""), rf"[{_BLANKS}]+")
    n = F.size("words")
    return (rows.where(F.col(text).rlike(rf"[^{_BLANKS}]")).select(*keys, words.alias("words"))
            .select(*keys, "words", F.explode(F.sequence(F.lit(0), F.greatest(n - SHINGLE_WORDS, F.lit(0)))).alias("i"))
            .select(*keys, F.xxhash64(*(F.get("words", F.col("i") + j) for j in range(SHINGLE_WORDS))).alias("shingle")))


def find_benchmark_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text",
                         containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and an item of whose shingles it holds at least ``containment``.

    Returns ``key`` (see ``row_key``), ``doc_id``, ``item_id``, ``n_shingles``
    (the item's distinct shingles), ``n_found`` and ``containment``.  Repeated
    documents with one id are judged together and repeated items once; null
    and empty texts match nothing.  An item shorter than five words is found
    only in a document that consists of just those words.
    """
    item_rows = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    shingles = (_shingles(item_rows.withColumn("item", F.xxhash64("item_id", "text")), ["item", "item_id"], "text")
                .distinct())
    sizes = shingles.groupBy("item").agg(F.count("*").alias("n_shingles"))
    ranked = shingles.join(sizes, "item").selectExpr(
        "*", "row_number() OVER (PARTITION BY item ORDER BY shingle) AS place",
        "shiftleft(1L, CAST(ceil(log2(n_shingles)) AS INT)) AS partition_size")
    minima = F.least(F.floor((1 - containment) * F.col("partition_size") + 1e-9) + 1, F.lit(MOST_MINIMA))
    signatures = ranked.where(F.col("place") <= minima).select("shingle", "item")

    rows = docs.select(row_key(id_col, text_col).alias("key"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    candidates = (_shingles(rows, ["key"], "text").join(broadcast_small(signatures), "shingle")
                  .select("key", "item").distinct())
    of_items = ranked.select("item", "item_id", "n_shingles", "shingle")
    held = (_shingles(rows.join(candidates.select("key").distinct(), "key", "left_semi"), ["key", "doc_id"], "text")
            .join(broadcast_small(of_items), "shingle")
            .groupBy("key", "doc_id", "item", "item_id", "n_shingles").agg(F.countDistinct("shingle").alias("n_found")))
    return (held.join(candidates, ["key", "item"], "left_semi")
            .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
            .where(F.col("containment") >= containment)
            .select("key", "doc_id", "item_id", "n_shingles", "n_found", "containment"))
