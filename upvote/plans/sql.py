"""SQL fragments (DuckDB dialect) that restate the jobs' rules, for testing them.

The jobs themselves are DataFrame code; these fragments are used only to
build independent SQL statements of what some jobs return, so tests can
compare the Spark result with a second engine over the same tables.
"""

from __future__ import annotations

# Spark ML's default English stop words (181), as StopWordsRemover lists them.
SPARK_ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his "
    "himself she her hers herself it its itself they them their theirs themselves what which "
    "who whom this that these those am is are was were be been being have has had having do "
    "does did doing a an the and but if or because as until while of at by for with about "
    "against between into through during before after above below to from up down in out on "
    "off over under again further then once here there when where why how all any both each "
    "few more most other some such no nor not only own same so than too very s t can will "
    "just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd "
    "they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't "
    "wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't "
    "shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's "
    "what's when's where's who's why's would"
).split()


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


STOP_WORDS_LIST = "[" + ", ".join(_quote(w) for w in SPARK_ENGLISH_STOP_WORDS) + "]"

# Text with ASCII punctuation deleted and each digit blanked.
CLEANED = ("regexp_replace(regexp_replace(coalesce(text, ''), '[[:punct:]]', '', 'g'), "
           "'[0-9]', ' ', 'g')")


def tokens_of(expr: str) -> str:
    """Tokens of a text expression, with the tokenizer's empty-token rules."""
    return (f"(CASE WHEN ({expr}) = '' THEN [''] "
            f"WHEN regexp_matches(({expr}), '^[[:space:]]*$') THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array(regexp_replace(lower({expr}), '[[:space:]]+$', ''), "
            f"'[[:space:]]') END)")


RAW_TOKENS = tokens_of("coalesce(text, '')")
CLEAN_TOKENS = tokens_of(CLEANED)
WORDS = f"list_filter({CLEAN_TOKENS}, lambda x: x <> '')"
TERMS = f"list_filter({RAW_TOKENS}, lambda x: NOT list_contains({STOP_WORDS_LIST}, lower(x)))"

# Training rows: bucket of md5('111:' || review_id) below 70.
BUCKET = "(('0x' || substring(md5('111:' || review_id), 1, 8))::BIGINT % 100)"
IS_TRAIN = f"({BUCKET} < 70)"

REVIEW_COLUMNS = "review_id, user_id, business_id, stars, useful, funny, cool, text, date"

# One current version per review_id: greatest (useful, cool, funny), nulls lowest.
CURRENT_REVIEWS = f"""(SELECT {REVIEW_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
        useful DESC NULLS LAST, cool DESC NULLS LAST, funny DESC NULLS LAST,
        user_id DESC NULLS LAST, business_id DESC NULLS LAST, stars DESC NULLS LAST,
        text DESC NULLS LAST, date DESC NULLS LAST) AS _rn
    FROM reviews) WHERE _rn = 1)"""

# The same with equal votes decided by the text.
CURRENT_BY_TEXT = CURRENT_REVIEWS.replace("funny DESC NULLS LAST,", "funny DESC NULLS LAST, text DESC NULLS LAST,")

LABELLED_REVIEWS = (f"(SELECT *, useful::DOUBLE AS label FROM {CURRENT_REVIEWS} "
                    f"WHERE useful IS NOT NULL)")


def features_sql(source: str) -> str:
    """Rows of ``source`` (with review columns) plus ``rid`` and the nine model features.

    Valences are decimals throughout; shares are rounded half-up with integer
    arithmetic on values scaled by 10^10, matching the job's exact rounding.
    """
    return f"""
WITH base AS (SELECT row_number() OVER () AS rid, *, {CLEAN_TOKENS} AS tokens FROM {source}),
w AS (SELECT rid, list_filter(tokens, lambda x: x <> '') AS words FROM base),
t AS (SELECT rid, list_filter(words, lambda x: length(x) > 1) AS st FROM w),
tok AS (SELECT rid, st, unnest(generate_series(1, len(st))) AS i, unnest(st) AS w
        FROM t WHERE len(st) > 0),
mods AS (SELECT word, max(delta) AS delta, bool_or(neg) AS neg FROM (
           SELECT word, delta, false AS neg FROM boosters
           UNION ALL SELECT word, NULL, true FROM negators) GROUP BY word),
hv AS (SELECT tok.rid, tok.i, coalesce(list_position(tok.st, 'but'), 0) AS but_at,
              v.valence AS v0,
              m1.delta AS d1, coalesce(m1.neg, false) AS n1,
              m2.delta AS d2, coalesce(m2.neg, false) AS n2,
              m3.delta AS d3, coalesce(m3.neg, false) AS n3
       FROM tok JOIN valence_lexicon v ON v.word = tok.w AND v.valence <> 0
       LEFT JOIN mods m1 ON tok.i > 1 AND m1.word = tok.st[tok.i - 1]
       LEFT JOIN mods m2 ON tok.i > 2 AND m2.word = tok.st[tok.i - 2]
       LEFT JOIN mods m3 ON tok.i > 3 AND m3.word = tok.st[tok.i - 3]),
s1 AS (SELECT *, (v0 + CASE WHEN v0 < 0 THEN -1 ELSE 1 END * coalesce(d1 * 1, 0))
                 * CASE WHEN n1 THEN -0.74 ELSE 1 END AS v1 FROM hv),
s2 AS (SELECT *, (v1 + CASE WHEN v1 < 0 THEN -1 ELSE 1 END * coalesce(d2 * 0.95, 0))
                 * CASE WHEN n2 THEN -0.74 ELSE 1 END AS v2 FROM s1),
s3 AS (SELECT *, (v2 + CASE WHEN v2 < 0 THEN -1 ELSE 1 END * coalesce(d3 * 0.9, 0))
                 * CASE WHEN n3 THEN -0.74 ELSE 1 END AS v3 FROM s2),
fv AS (SELECT rid, v3 * CASE WHEN but_at = 0 THEN 1 WHEN i < but_at THEN 0.5
                             WHEN i > but_at THEN 1.5 ELSE 1 END AS v FROM s3),
agg AS (SELECT rid, sum(v) AS s,
               CAST(coalesce(sum(CASE WHEN v > 0 THEN v + 1 END), 0) * 10000000000 AS HUGEINT) AS p,
               CAST(coalesce(sum(CASE WHEN v < 0 THEN -v + 1 END), 0) * 10000000000 AS HUGEINT) AS n,
               count(*) FILTER (WHERE v <> 0) AS nonzero
        FROM fv GROUP BY rid),
sc AS (SELECT t.rid, len(t.st) AS ntok, coalesce(agg.s, 0)::DOUBLE AS s, coalesce(agg.p, 0) AS p,
              coalesce(agg.n, 0) AS n,
              coalesce(agg.p, 0) + coalesce(agg.n, 0)
                + (len(t.st) - coalesce(agg.nonzero, 0))::HUGEINT * 10000000000 AS tot
       FROM t LEFT JOIN agg ON agg.rid = t.rid),
scores AS (SELECT rid,
    CASE WHEN ntok = 0 THEN 0 ELSE trunc(((2000 * n + tot) // (2 * tot))::DOUBLE / 1000.0 * 100.0)::INT END AS neg,
    CASE WHEN ntok = 0 THEN 0 ELSE trunc(((2000 * (tot - p - n) + tot) // (2 * tot))::DOUBLE / 1000.0 * 100.0)::INT END AS neu,
    CASE WHEN ntok = 0 THEN 0 ELSE trunc(((2000 * p + tot) // (2 * tot))::DOUBLE / 1000.0 * 100.0)::INT END AS pos,
    CASE WHEN ntok = 0 THEN 0 ELSE trunc(round(s / sqrt(s * s + 15.0), 4) * 100.0)::INT END AS compound
  FROM sc),
tg AS (SELECT w.rid, unnest(generate_series(0, len(w.words) - 1)) AS pos, unnest(w.words) AS word,
              w.words FROM w WHERE len(w.words) > 0),
tg2 AS (SELECT tg.rid, tg.pos, tg.word,
          coalesce(l.tag, CASE WHEN ends_with(tg.word, 'ly') THEN 'RB' WHEN ends_with(tg.word, 'ing') THEN 'VBG'
                               WHEN ends_with(tg.word, 'ed') THEN 'VBD' WHEN ends_with(tg.word, 'ble') THEN 'JJ'
                               ELSE 'NN' END) AS base,
          CASE WHEN tg.pos > 0 THEN tg.words[tg.pos] END AS prev
        FROM tg LEFT JOIN pos_lexicon l ON l.word = tg.word),
lastt AS (SELECT rid, word, arg_max(CASE WHEN base IN ('NN', 'NNS') AND prev = 'to' THEN 'VB' ELSE base END, pos) AS tag
          FROM tg2 GROUP BY rid, word),
pc AS (SELECT rid, count(*) FILTER (WHERE tag LIKE 'JJ%') AS adj, count(*) FILTER (WHERE tag LIKE 'NN%') AS noun,
              count(*) FILTER (WHERE tag LIKE 'VB%') AS verb, count(*) FILTER (WHERE tag LIKE 'RB%') AS adv
       FROM lastt GROUP BY rid)
SELECT base.*, len(base.tokens)::INT AS num,
       coalesce(pc.adj, 0)::INT AS adj, coalesce(pc.noun, 0)::INT AS noun,
       coalesce(pc.verb, 0)::INT AS verb, coalesce(pc.adv, 0)::INT AS adv,
       scores.neg, scores.neu, scores.pos, scores.compound
FROM base JOIN scores ON scores.rid = base.rid LEFT JOIN pc ON pc.rid = base.rid"""
