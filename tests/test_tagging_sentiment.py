"""Part-of-speech counts and sentiment scores: worked cases and a brute-force rerun."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from tests.conftest import tables_dir
from upvote.operators.features import with_sentiment_features, with_text_features
from upvote.operators.lexicons import Lexicons
from upvote.operators.sentiment import with_sentiment_scores
from upvote.operators.tagging import pos_counts_from_tags
from upvote.plans.context import ReviewData


def small_lexicons(spark) -> Lexicons:
    tags = spark.createDataFrame(
        [("good", "JJ"), ("really", "RB"), ("ate", "VBD"), ("love", "VB"), ("food", "NN"),
         ("tacos", "NNS"), ("the", "DT"), ("where", "WRB"), ("to", "TO")],
        "word string, tag string")
    val = spark.createDataFrame([("good", Decimal("2.0")), ("bad", Decimal("-2.5"))],
                                "word string, valence decimal(6,3)")
    boo = spark.createDataFrame([("very", Decimal("0.293")), ("barely", Decimal("-0.293"))],
                                "word string, delta decimal(6,3)")
    neg = spark.createDataFrame([("not",)], "word string")
    return Lexicons(tags, val, boo, neg)


SENTIMENT_CASES = {
    "": (0, 0, 0, 0),
    "food": (0, 100, 0, 0),
    "good food": (0, 25, 75, 45),
    "very good": (0, 23, 76, 50),
    "not good": (71, 28, 0, -35),
    "good but bad": (61, 12, 25, -57),
}


def test_sentiment_cases(spark):
    df = spark.createDataFrame([(t,) for t in SENTIMENT_CASES], "text string")
    out = with_sentiment_features(df, small_lexicons(spark)).collect()
    for r in out:
        assert (r["neg"], r["neu"], r["pos"], r["compound"]) == SENTIMENT_CASES[r["text"]], r["text"]


def test_null_text_scores_like_empty_text(spark):
    df = spark.createDataFrame([(None,), ("",)], "text string")
    out = with_sentiment_features(df, small_lexicons(spark)).collect()
    cols = ["num", "adj", "noun", "verb", "adv", "neg", "neu", "pos", "compound"]
    assert [r[c] for c in cols for r in out[:1]] == [r[c] for c in cols for r in out[1:]]
    assert all(r[c] is not None for r in out for c in cols)


def test_pos_count_cases(spark):
    # Tagged tokens made up for the test: (row, position, word, tag).
    rows = [(1, 0, "good", "JJ"), (1, 1, "good", "JJ"), (1, 2, "really", "RB"), (1, 3, "ate", "VBD"),
            (2, 0, "love", "VB"), (2, 1, "love", "NN"),
            (3, 0, "food", "NN"), (3, 1, "tacos", "NNS"),
            (4, 0, "the", "DT"), (4, 1, "where", "WRB")]
    tagged = spark.createDataFrame(rows, "k int, pos int, word string, tag string")
    got = {r["k"]: (r["adj"], r["noun"], r["verb"], r["adv"])
           for r in pos_counts_from_tags(tagged, "k").collect()}
    assert got == {1: (1, 0, 1, 1), 2: (0, 1, 0, 0), 3: (0, 2, 0, 0), 4: (0, 0, 0, 0)}


def test_noun_after_to_becomes_verb(spark):
    cases = {
        "tacos to eat": (1, 1),      # tacos NNS; eat is not listed -> NN, after "to" -> VB
        "to tacos tacos": (1, 0),    # last "tacos" follows "tacos": NNS
        "tacos to tacos": (0, 1),    # last "tacos" follows "to": VB
        "to love": (0, 1),           # listed as VB already
    }
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    out = with_sentiment_features(df, small_lexicons(spark)).collect()
    for r in out:
        assert (r["noun"], r["verb"]) == cases[r["text"]], r["text"]


# --- a brute-force rerun of the scoring rules in plain Python ---------------------------

def _half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def score_tokens(words, valence, boosters, negators):
    toks = [w for w in words if len(w) > 1]
    if not toks:
        return (0, 0, 0, 0)
    but = toks.index("but") if "but" in toks else -1
    vals = []
    for i, w in enumerate(toks):
        v = valence.get(w, Decimal(0))
        if v != 0:
            for d, scale in ((1, Decimal("1")), (2, Decimal("0.95")), (3, Decimal("0.9"))):
                if i - d < 0:
                    continue
                p = toks[i - d]
                if p in boosters:
                    step = boosters[p] * scale
                    v = v - step if v < 0 else v + step
                if p in negators:
                    v = v * Decimal("-0.74")
            if but >= 0 and i < but:
                v = v * Decimal("0.5")
            elif but >= 0 and i > but:
                v = v * Decimal("1.5")
        vals.append(v)
    s = sum(vals, Decimal(0))
    p = sum((v + 1 for v in vals if v > 0), Decimal(0))
    n = sum((-v + 1 for v in vals if v < 0), Decimal(0))
    z = sum(1 for v in vals if v == 0)
    total = p + n + z
    sf = float(s)
    compound = round(sf / math.sqrt(sf * sf + 15.0), 10)
    compound4 = float(_half_up(Decimal(repr(compound)), 4))

    def pct(x):
        return int(float(_half_up(x / total, 3)) * 100.0)

    return (pct(n), pct(Decimal(z)), pct(p), int(compound4 * 100.0))


def test_scores_match_brute_force_on_table_reviews(spark):
    root = tables_dir("sf0.01")
    data = ReviewData(spark, root)
    lex = data.lexicons()
    valence = {r["word"]: Decimal(r["valence"]) for r in lex.valence.collect()}
    boosters = {r["word"]: Decimal(r["delta"]) for r in lex.boosters.collect()}
    negators = {r["word"] for r in lex.negators.collect()}
    current = with_text_features(data.current().select("review_id", "text"))
    scored = with_sentiment_scores(current, "review_id", lex).select(
        "review_id", "words", "neg", "neu", "pos", "compound").collect()
    assert len(scored) > 1000
    mismatched = [r["review_id"] for r in scored
                  if score_tokens(r["words"], valence, boosters, negators)
                  != (r["neg"], r["neu"], r["pos"], r["compound"])]
    assert not mismatched, mismatched[:5]
    assert len({r["compound"] for r in scored}) > 10


def test_features_do_not_depend_on_partitioning(spark, sf001):
    from upvote.operators.features import FEATURE_COLUMNS, with_sentiment_features
    from upvote.operators.lexicons import Lexicons

    lexicons = Lexicons.from_tables(spark, sf001)
    rows = spark.read.parquet(f"{sf001}/reviews.parquet").select("review_id", "text").where("review_id < 'D'")
    rows = rows.union(spark.createDataFrame([("null-text", None), ("empty-text", "")], rows.schema))
    columns = [c for c in FEATURE_COLUMNS if c not in ("tokens", "words")]
    a = with_sentiment_features(rows, lexicons).select("review_id", *columns)
    b = with_sentiment_features(rows.repartition(8), lexicons).select("review_id", *columns)
    assert a.count() == rows.count()
    assert a.exceptAll(b).isEmpty()
    by_key = with_sentiment_features(rows.dropDuplicates(["review_id"]), lexicons, key="review_id").select("review_id", *columns)
    assert by_key.exceptAll(b).isEmpty()
