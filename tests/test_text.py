"""Cleaning, tokenizing, empty tokens and stop words."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from upvote.functions import text as txt
from upvote.plans.sql import SPARK_ENGLISH_STOP_WORDS

# Invented review snippets covering punctuation, digits, blanks and non-ASCII text.
CASES = [
    ("Great food, GREAT service!", "Great food GREAT service", ["great", "food", "great", "service"], 4),
    ("Don't go... 2 stars", "Dont go   stars", ["dont", "go", "", "", "stars"], 5),
    ("well-made\tpie\n\nyum", "wellmade\tpie\n\nyum", ["wellmade", "pie", "", "yum"], 4),
    (" café ¿qué? it’s ok ", " café ¿qué it’s ok ", ["", "café", "¿qué", "it’s", "ok"], 5),
    ("", "", [""], 1),
    ("!!!", "", [""], 1),
    ("123", "   ", [], 0),
    (None, "", [""], 1),
]


def test_clean_and_tokenize_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "text string")
    out = df.select(
        txt.clean_text("text").alias("c"),
        txt.tokenize(txt.clean_text("text")).alias("t"),
    ).collect()
    for (text, cleaned, tokens, num), row in zip(CASES, out):
        assert row["c"] == cleaned, text
        assert row["t"] == tokens, text
        assert len(row["t"]) == num


def test_drop_empty_tokens_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["dont", "go", "", "", "stars", "go"],)], "t array<string>")
    assert df.select(txt.drop_empty_tokens("t")).first()[0] == ["dont", "go", "stars", "go"]


def test_stop_words_keep_empty_and_punctuated_tokens(spark):
    df = spark.createDataFrame([(["the", "food", "was", "", "good.", "the,", "THE"],)], "t array<string>")
    assert df.select(txt.remove_stop_words("t")).first()[0] == ["food", "", "good.", "the,"]


def test_stop_word_list_is_sparks(spark):
    assert tuple(StopWordsRemover.loadDefaultStopWords("english")) == tuple(SPARK_ENGLISH_STOP_WORDS)
    assert txt.english_stop_words() == tuple(SPARK_ENGLISH_STOP_WORDS)


def test_shifted_neighbours(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), ([],), (["x"],)], "t array<string>")
    out = df.select(txt.with_previous("t", 2).alias("z")).collect()
    assert [tuple(e) for e in out[0]["z"]] == [("a", None, None), ("b", "a", None), ("c", "b", "a")]
    assert out[1]["z"] == []
    assert [tuple(e) for e in out[2]["z"]] == [("x", None, None)]


texts = st.text(alphabet=st.sampled_from(list("aZé1 .,!'\t\n\r\x0b\x0c-_")), max_size=30)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=150, max_size=150))
def test_tokenize_equals_ml_tokenizer(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "text string")
    ours = df.select(txt.tokenize("text").alias("t")).collect()
    theirs = Tokenizer(inputCol="text", outputCol="t").transform(df).select("t").collect()
    assert [r["t"] for r in ours] == [r["t"] for r in theirs]


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=100, max_size=100))
def test_clean_text_is_idempotent_and_punctuation_free(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "text string")
    rows = df.select(txt.clean_text("text").alias("c"),
                     txt.clean_text(txt.clean_text("text")).alias("cc")).collect()
    for r in rows:
        assert r["c"] == r["cc"]
        assert not any(ch.isdigit() and ch.isascii() for ch in r["c"])
        assert not any(ch in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" for ch in r["c"])


def test_split_on_vertical_tab_and_form_feed(spark):
    df = spark.createDataFrame([("a\x0bb\x0cc",)], "text string")
    assert df.select(txt.tokenize("text")).first()[0] == ["a", "b", "c"]
    assert df.select(F.size(txt.tokenize(F.lit(" \t ")))).first()[0] == 0
