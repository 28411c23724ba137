"""Column expressions for review text.

Every function here returns a plain Spark ``Column`` built from built-in
expressions, so it stays inside whole-stage code generation (or, for the
higher-order array functions, inside the JVM) and never crosses into Python.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's POSIX class \p{Punct} is exactly the 32 ASCII punctuation characters
# !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ (non-ASCII punctuation is not matched).
ASCII_PUNCTUATION = r"\p{Punct}"
ASCII_DIGIT = "[0-9]"
# Java's \s without UNICODE_CHARACTER_CLASS: space, \t, \n, \x0B, \f, \r.
WHITESPACE = r"\s"
TRAILING_WHITESPACE = r"\s+\z"
NON_WHITESPACE = r"\S"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(text) -> Column:
    """Null text behaves as the empty string everywhere in the feature code."""
    return F.coalesce(_col(text), F.lit(""))


def clean_text(text) -> Column:
    """Delete ASCII punctuation, then replace each ASCII digit by one space.

    Case, whitespace and non-ASCII characters are kept, so the result is
    idempotent and never contains ASCII punctuation or digits.
    """
    no_punct = F.regexp_replace(text_or_empty(text), ASCII_PUNCTUATION, "")
    return F.regexp_replace(no_punct, ASCII_DIGIT, " ")


def tokenize(text) -> Column:
    """Lower-case and split at every single whitespace character.

    The result matches Spark ML's ``Tokenizer``: an empty string gives
    ``[""]``, all-whitespace text gives ``[]``, and otherwise trailing
    whitespace is dropped while leading and inner runs give empty tokens.
    """
    t = text_or_empty(text)
    stripped = F.regexp_replace(F.lower(t), TRAILING_WHITESPACE, "")
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(~t.rlike(NON_WHITESPACE), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, WHITESPACE, -1))
    )


def drop_empty_tokens(tokens) -> Column:
    """Remove empty strings, keeping order and repeats."""
    return F.array_remove(_col(tokens), "")


@lru_cache(maxsize=None)
def english_stop_words() -> tuple[str, ...]:
    """Spark ML's default English stop-word list (181 words)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stop_words(tokens, stop_words=None) -> Column:
    """Drop tokens equal, ignoring case, to a stop word; keep order and repeats.

    ``isin`` over more than a handful of literals is planned as a hash-set
    lookup (``InSet``), so the cost per token does not grow with the list.
    Empty tokens and tokens with punctuation attached are not stop words.
    """
    words = list(stop_words if stop_words is not None else english_stop_words())
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def sentiment_tokens(words) -> Column:
    """Non-empty tokens longer than one character, the input of sentiment scoring."""
    return F.filter(_col(words), lambda w: F.length(w) > 1)


def shifted(tokens, distance: int) -> Column:
    """Array whose element i is ``tokens[i - distance]`` (null for the first ``distance``)."""
    arr = _col(tokens)
    n = F.size(arr)
    pad = F.array_repeat(F.lit(None).cast("string"), F.least(F.lit(distance), n))
    return F.concat(pad, F.slice(arr, 1, F.greatest(n - distance, F.lit(0))))


def with_previous(tokens, depth: int, word: str = "word") -> Column:
    """Array of structs ``(word, p1 .. p<depth>)``: each token with the tokens before it.

    Built from shifted copies zipped together, so every element reads its
    neighbours without a per-element lookup into the array.
    """
    arr = _col(tokens)
    parts = [arr.alias(word)] + [shifted(arr, d).alias(f"p{d}") for d in range(1, depth + 1)]
    return F.arrays_zip(*parts)
