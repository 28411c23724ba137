"""Lexicon sentiment scores (negative, neutral, positive, compound) as a Spark job.

The scoring follows the rule-based method of Hutto and Gilbert (ICWSM 2014)
over lower-cased, punctuation-free tokens:

1. tokens of one character are ignored; a token's valence is its lexicon
   value, or 0;
2. for a non-zero valence the three preceding tokens are visited nearest
   first; a booster moves the valence away from zero by its delta scaled by
   1, 0.95 or 0.9, then a negator multiplies it by -0.74;
3. around the first ``but``, earlier valences are halved and later ones
   multiplied by 1.5;
4. compound = s / sqrt(s^2 + 15) over the sum s, rounded to 4 places;
5. pos, neg and neu are the shares of sum(v + 1) over positive tokens,
   sum(|v| + 1) over negative ones and the count of the rest, rounded half-up
   to 3 places;
6. each score is multiplied by 100 as a double and truncated toward zero.

Valences are summed as decimals, so summation order cannot move a score
across an integer.  Only tokens with a lexicon valence survive the
(broadcast) inner join, so the exploded rows are a small share of all tokens;
previous tokens are attached inside the array before exploding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upvote.functions.text import sentiment_tokens, with_previous
from upvote.operators.lexicons import Lexicons

# Rule constants of the method, as published.
BOOSTER_SCALES = (Decimal("1"), Decimal("0.95"), Decimal("0.9"))
NEGATION_FACTOR = Decimal("-0.74")
BUT_WORD = "but"
BEFORE_BUT_FACTOR = Decimal("0.5")
AFTER_BUT_FACTOR = Decimal("1.5")
COMPOUND_ALPHA = 15.0

SCORE_COLUMNS = ("neg", "neu", "pos", "compound")


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _valenced_tokens(df: DataFrame, keys: list[str], lexicons: Lexicons,
                     words: str) -> DataFrame:
    toks = sentiment_tokens(words)
    staged = df.select(*keys, toks.alias("_t")).select(
        *keys,
        (F.array_position("_t", BUT_WORD) - 1).alias("but_at"),
        with_previous("_t", 3, "w").alias("_z"),
    )
    tokens = (staged.select(*keys, "but_at", F.posexplode_outer("_z").alias("i", "_e"))
                    .filter(F.col("_e").isNotNull())
                    .select(*keys, "but_at", "i", "_e.w", "_e.p1", "_e.p2", "_e.p3"))
    val = lexicons.valence.select(
        F.col("word").alias("w"), F.col("valence").cast("decimal(6,3)").alias("v0"))
    hits = tokens.join(val, "w", "inner").filter(F.col("v0") != 0)
    mods = lexicons.modifiers()
    for d in (1, 2, 3):
        m = mods.select(F.col("word").alias(f"p{d}"),
                        F.col("delta").alias(f"d{d}"), F.col("negates").alias(f"n{d}"))
        hits = hits.join(m, f"p{d}", "left")
    return hits


def _with_adjusted_valence(hits: DataFrame) -> DataFrame:
    """Add ``v``: the valence after boosters, negators and the ``but`` rule.

    Each step is its own projection so that the expression for one step is
    not copied into every branch of the next.
    """
    hits = hits.withColumn("v", F.col("v0"))
    for d, scale in zip((1, 2, 3), BOOSTER_SCALES):
        v = F.col("v")
        step = F.col(f"d{d}") * F.lit(scale)
        sign = F.when(v < 0, F.lit(-1)).otherwise(F.lit(1))
        boosted = v + sign * F.coalesce(step, F.lit(Decimal(0)))
        factor = F.when(F.coalesce(F.col(f"n{d}"), F.lit(False)), F.lit(NEGATION_FACTOR)) \
                  .otherwise(F.lit(Decimal(1)))
        hits = hits.withColumn("v", boosted * factor)
    but = F.col("but_at")
    factor = (F.when(but < 0, F.lit(Decimal(1)))
              .when(F.col("i") < but, F.lit(BEFORE_BUT_FACTOR))
              .when(F.col("i") > but, F.lit(AFTER_BUT_FACTOR))
              .otherwise(F.lit(Decimal(1))))
    return hits.withColumn("v", F.col("v") * factor)


def valence_sums(df: DataFrame, key, lexicons: Lexicons, words: str = "words") -> DataFrame:
    """Per key: ``s`` (sum of valences), ``p_sum``, ``n_sum`` and ``nonzero`` count."""
    keys = _keys(key)
    hits = _with_adjusted_valence(_valenced_tokens(df, keys, lexicons, words))
    v = F.col("v")
    return hits.groupBy(*keys).agg(
        F.sum(v).alias("s"),
        F.sum(F.when(v > 0, v + 1)).alias("p_sum"),
        F.sum(F.when(v < 0, -v + 1)).alias("n_sum"),
        F.count_if(v != 0).alias("nonzero"),
    )


def _truncated_percent(share3: F.Column) -> F.Column:
    return (share3.cast("double") * F.lit(100.0)).cast("int")


def _share(part: str, total: str) -> F.Column:
    # floor(1000 * part / total + 1/2) as exact decimal arithmetic: half-up to 3 places.
    return F.expr(f"(2000 * {part} + {total}) div (2 * {total})") / F.lit(1000.0)


def with_sentiment_scores(df: DataFrame, key, lexicons: Lexicons, words: str = "words",
                          columns=SCORE_COLUMNS) -> DataFrame:
    """Append integer ``neg, neu, pos, compound`` to every row of ``df``.

    ``key`` must identify the rows of ``df``; ``words`` holds non-empty tokens.
    Rows without scorable tokens get four zeros.
    """
    keys = _keys(key)
    sums = valence_sums(df, keys, lexicons, words)
    n_tokens = F.size(sentiment_tokens(words))
    joined = df.join(sums, keys, "left").withColumn("_n", n_tokens)
    zero = F.lit(0).cast("decimal(38,6)")
    p = F.coalesce(F.col("p_sum"), zero)
    n = F.coalesce(F.col("n_sum"), zero)
    z = F.col("_n") - F.coalesce(F.col("nonzero"), F.lit(0))
    s = F.coalesce(F.col("s"), zero).cast("double")
    staged = joined.select(
        "*",
        p.alias("_p"), n.alias("_nn"), (p + n + z).alias("_tot"),
        F.round(s / F.sqrt(s * s + F.lit(COMPOUND_ALPHA)), 4).alias("_c"),
    )
    has = F.col("_n") > 0
    neg = F.when(has, _truncated_percent(_share("_nn", "_tot"))).otherwise(0)
    neu = F.when(has, _truncated_percent(_share("(_tot - _p - _nn)", "_tot"))).otherwise(0)
    pos = F.when(has, _truncated_percent(_share("_p", "_tot"))).otherwise(0)
    comp = F.when(has, (F.col("_c") * F.lit(100.0)).cast("int")).otherwise(0)
    return staged.select(*df.columns, *[
        c.alias(name) for c, name in zip((neg, neu, pos, comp), columns)])
