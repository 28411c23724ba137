"""Collocations, hard negatives and sharding against brute force, on small rows built here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from upvote.llm import collocations, hard_negatives, sharding

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_collocations(rows, least, top):
    """Every phrase counted and every rule applied, language by language."""
    counts, totals, out = {}, Counter(), []
    for text, lang in rows:
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(SMALL)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            of.update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= of[p[i:i + k]]}
        best = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(best)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: few words, so that phrases repeat, and odd rows."""
    rng = random.Random(5)
    names = ["é", "Ab", "ab", "ß", "cd", "x", "yz", "zz top", "q"]
    rows = [(rng.choice([" ", "  ", "\t"]).join(rng.choices(names, k=rng.randint(1, 40))) + rng.choice([".", "", "\n", "!? "]) * 2 + "one two three four five six",
             rng.choice(["en", "de", None])) for _ in range(150)]
    return [*rows, (None, "en"), ("", None), (" \t", "fr"), ("a.b.c", "fr"), ("lone " * 3000, "de"), ("\x1c odd\x85 word", "en")]


@pytest.mark.parametrize("sample", [0.5, 0.02])
def test_collocations_equal_brute_force(spark, texts, sample):
    df = spark.createDataFrame(texts, "text string, lang string").withColumn("phrase", F.lit("kept apart")).withColumn("n", F.lit(1))
    got = collocations.collocations(df, least=12, top=40, sample=sample)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == brute_collocations(texts, 12, 40)
    assert collocations.collocations(df.limit(0)).count() == 0


def test_a_sample_that_misses_phrases_leads_to_more_passes(spark):
    text = "far too rare for a sample. " * 40
    rows = spark.createDataFrame([(text, 1)], "text string, space long")
    found, passes = collocations.frequent_phrases(rows, 20, sample=1e-9)
    assert passes > 1
    assert found.where("phrase & 7 = 5").count() == 2


def brute_negatives(rows, every, positives, negatives):
    """Inner products of every anchor with every row, in numpy."""
    rows = {i: (label, v) for i, label, v in rows if None not in (i, label, v) and len(v) == 3 and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a, (label, v) in rows.items():
        if a % every:
            continue
        scored = sorted((-float(np.dot(v, w)), i, other) for i, (other, w) in rows.items() if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            fit = [(t, i) for t, i, other in scored if other != label and 30 * -s <= 100 * -t <= 90 * -s][:negatives]
            out += [(a, p, k + 1, i, -s, -t) for k, (t, i) in enumerate(fit)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(0, 3)), [float(x) for x in rng.integers(-9, 30, 3)]) for i in range(900)]
    rows += [(1000 + i, i % 2, [20.0, 20.0, 20.0]) for i in range(300)]
    odd = [(5000, None, [1.0, 2.0, 3.0]), (5001, 1, None), (5002, 1, [1.0, None, 3.0]), (5003, 1, [float("nan")] * 3), (5004, 1, [1.0]), (None, 1, [1.0] * 3),
           (5100, 2, [0.0, 0.0, 0.0]), rows[7]]
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 64)
    df = spark.createDataFrame([*rows, *odd], "vec_id long, label int, embedding array<double>").withColumn("anchor", F.lit("x"))
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 50 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute_negatives([*rows, *odd[:-1]], 50, 5, 10)
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_what_the_tree_fetches_does_not_grow_with_the_partitions(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 200)
    rows = (spark.range(0, 8000, 1, 32).select("id", (F.col("id") % 3).alias("label"), F.transform(F.sequence(F.lit(1), F.lit(64)), lambda i: F.rand(1) + i * 0).alias("v"))
            .checkpoint())
    conf = spark.sparkContext._jsc.sc().conf()
    conf.set("spark.driver.maxResultSize", "1m")
    try:
        tree = hard_negatives.HyperplaneTree(rows, 64)
    finally:
        conf.remove("spark.driver.maxResultSize")
    assert tree.blocks.agg(F.sum(F.octet_length("ids"))).first()[0] == 8 * 8000


def test_the_tree_skips_leaves(spark, monkeypatch):
    rng = np.random.default_rng(4)
    sample = np.concatenate([rng.normal(c, 0.1, (200, 4)) for c in (0, 50, 100)])
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 100)
    nodes, leaves = [], []
    tree = hard_negatives._grow(sample, 1, nodes, leaves)

    def note(node, d, side):
        for j in set(side.tolist()):
            node.least[:, j] = np.minimum(node.least[:, j], d[side == j].min(0))
            node.greatest[:, j] = np.maximum(node.greatest[:, j], d[side == j].max(0))

    home = hard_negatives._descend(tree, sample, note)
    visited = {leaf for leaf, _ in hard_negatives._survivors(tree, sample[:1], np.array([0.0]), np.array([1.0]), np.array([0]))}
    assert visited and visited <= set(home[:200].tolist())


def test_shards_hold_every_row_once_at_gapless_slots(spark):
    df = spark.range(1003).repartition(7).select("id", F.when(F.col("id") % 3 > 0, "copy").alias("text"), F.lit(-1).alias("shard"), F.lit(1).alias("row.run"))
    df = df.checkpoint()
    out = sharding.shuffle_into_shards(df, 4, run_rows=60)
    assert out.columns == ["id", "text", "row.run", "shard", "slot"]
    rows = out.collect()
    assert sorted(r.id for r in rows) == list(range(1003))
    assert all(r.text == ("copy" if r.id % 3 else None) for r in rows)
    for shard, size in enumerate([251, 251, 251, 250]):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    assert sorted(map(tuple, sharding.shuffle_into_shards(df, 4, run_rows=60).collect())) == sorted(map(tuple, rows))
    assert sharding.shuffle_into_shards(df.limit(0), 4).count() == 0


def test_every_row_is_as_likely_in_every_shard(spark):
    df = spark.range(0, 12, 1, 3)
    hits = Counter((r.id, r.shard) for seed in range(60) for r in sharding.shuffle_into_shards(df, 3, seed=seed).collect())
    assert max(hits.values()) < 40 and min(hits[i, s] for i in range(12) for s in range(3)) > 5


@pytest.mark.parametrize("urn", [10 ** 9, 10])
def test_partition_counts_fill_every_run(monkeypatch, urn):
    monkeypatch.setattr(sharding, "URN", urn)
    rows, runs = [5, 0, 40, 7, 30], np.array([20, 21, 0, 41])
    drawn = np.array([[sharding.partition_counts(rows, runs, p, seed) for p in range(5)] for seed in range(300)])
    assert (drawn >= 0).all() and (drawn.sum(2) == rows).all() and (drawn.sum(1) == runs).all()
    assert np.allclose(drawn.mean(0), np.outer(rows, runs) / 82, atol=0.5)
