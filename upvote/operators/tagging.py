"""Part-of-speech tags and counts as a Spark join against a tag lexicon.

Each review's non-empty tokens are exploded with their position and the
previous token attached inside the array first, so no window over tokens is
needed.  Tags come from a (broadcast) lexicon join; words missing from the
lexicon get a suffix rule, else ``NN``; a noun right after ``to`` becomes a
verb.  This is the lexicon-and-rules scheme of Brill (1992).

Counting groups the tagged tokens by the review key.  When the input is
already hash-partitioned by that key (as the output of ``latest_versions``
is), neither aggregation adds a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upvote.functions.text import with_previous

# Suffix rules for words missing from the lexicon, checked in this order.
SUFFIX_TAGS = (("ly", "RB"), ("ing", "VBG"), ("ed", "VBD"), ("ble", "JJ"))
DEFAULT_TAG = "NN"
# A token tagged with one of these right after the word "to" becomes a verb.
NOUN_TAGS_AFTER_TO = ("NN", "NNS")
TO_WORD = "to"
TO_TAG = "VB"

# Coarse classes counted per review: tag prefix -> class code.
TAG_CLASSES = (("JJ", 1, "adj"), ("NN", 2, "noun"), ("VB", 3, "verb"), ("RB", 4, "adv"))


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def explode_tokens(df: DataFrame, key, words: str = "words") -> DataFrame:
    """One row per token: ``key..., pos, word, prev`` (``prev`` null at position 0)."""
    keys = _keys(key)
    zipped = with_previous(words, 1)
    # The outer explode keeps Spark from pushing a "non-empty array" filter
    # below this step, which would evaluate the text pipeline twice.
    return (df.select(*keys, F.posexplode_outer(zipped).alias("pos", "_z"))
              .filter(F.col("_z").isNotNull())
              .select(*keys, "pos", F.col("_z.word").alias("word"), F.col("_z.p1").alias("prev")))


def tag_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``tag`` to exploded tokens (columns ``word`` and ``prev`` required)."""
    suffix = F.lit(DEFAULT_TAG)
    for ending, tag in reversed(SUFFIX_TAGS):
        suffix = F.when(F.col("word").endswith(ending), tag).otherwise(suffix)
    lex = lexicon.select(F.col("word").alias("_lw"), F.col("tag").alias("_lt"))
    base = F.coalesce(F.col("_lt"), suffix)
    tag = (F.when(base.isin(*NOUN_TAGS_AFTER_TO) & (F.col("prev") == TO_WORD), TO_TAG)
           .otherwise(base))
    joined = tokens.join(lex, tokens["word"] == lex["_lw"], "left")
    return joined.withColumn("tag", tag).drop("_lw", "_lt")


def pos_tags(df: DataFrame, key, lexicon: DataFrame, words: str = "words") -> DataFrame:
    """``key..., pos, word, tag`` for every non-empty token; tokenless rows give nothing."""
    tagged = tag_tokens(explode_tokens(df, key, words), lexicon)
    return tagged.select(*_keys(key), "pos", "word", "tag")


def tag_class(tag) -> F.Column:
    """Class code of a tag: 1 adjective, 2 noun, 3 verb, 4 adverb, 0 other."""
    t = F.col(tag) if isinstance(tag, str) else tag
    out = F.lit(0)
    for prefix, code, _ in reversed(TAG_CLASSES):
        out = F.when(t.startswith(prefix), code).otherwise(out)
    return out


def pos_counts_from_tags(tagged: DataFrame, key) -> DataFrame:
    """Distinct adjectives, nouns, verbs and adverbs per key from ``(key, pos, word, tag)``.

    Every distinct word counts once, with the tag at its last position.  The
    tag is reduced to a small integer class first so that both aggregations
    run as hash aggregates with fixed-width buffers.
    """
    keys = _keys(key)
    last = (tagged.groupBy(*keys, "word")
                  .agg(F.max_by(tag_class("tag"), F.col("pos")).alias("cls")))
    return last.groupBy(*keys).agg(*[
        F.count_if(F.col("cls") == code).cast("int").alias(name)
        for _, code, name in TAG_CLASSES
    ])


def with_pos_counts(df: DataFrame, key, lexicon: DataFrame, words: str = "words",
                    columns: Sequence[str] = ("adj", "noun", "verb", "adv")) -> DataFrame:
    """Append ``adj, noun, verb, adv`` to every row of ``df``; rows without tokens get zeros.

    ``key`` must identify the rows of ``df``.
    """
    keys = _keys(key)
    counts = pos_counts_from_tags(pos_tags(df, keys, lexicon, words), keys)
    out = df.join(counts, keys, "left")
    names = [name for _, _, name in TAG_CLASSES]
    return out.select(*df.columns, *[
        F.coalesce(F.col(n), F.lit(0)).alias(c) for n, c in zip(names, columns)])
