"""Bounded-memory estimates against exact brute force, including a hot group."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from upvote.operators.sketches import approx_distinct, approx_quantiles, approx_term_rows, approx_top_terms


def _skewed_pairs(spark):
    # Invented (business, user) rows: one business holds a third of all rows.
    rng = random.Random(3)
    rows = []
    for i in range(60000):
        if i % 3 == 0:
            rows.append(("hot", f"u{rng.randint(0, 20000)}"))
        else:
            b = rng.randint(0, 199)
            rows.append((f"b{b}", f"u{rng.randint(0, 40 + b * 20)}"))
    rows += rows[:500]  # repeated rows count once
    return spark.createDataFrame(rows, "business_id string, user_id string")


def test_distinct_estimates_within_bounds(spark):
    df = _skewed_pairs(spark)
    est = {r[0]: r[1] for r in approx_distinct(df, "business_id", "user_id").collect()}
    exact = {r[0]: r[1] for r in df.groupBy("business_id").agg(F.countDistinct("user_id")).collect()}
    assert est.keys() == exact.keys()
    errs = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)
    assert all(est[k] == exact[k] for k in exact if exact[k] < 100)


def test_quantiles_are_observed_values_within_rank_error(spark):
    rng = random.Random(5)
    rows = [("hot", rng.randint(0, 5000)) for _ in range(20000)]
    rows += [(f"g{g}", rng.randint(0, 300)) for g in range(50) for _ in range(rng.randint(1, 300))]
    df = spark.createDataFrame(rows, "g string, n int")
    got = {r["g"]: r for r in approx_quantiles(df, "g", "n", (0.5, 0.9, 0.99), ("p50", "p90", "p99")).collect()}
    groups = {}
    for g, n in rows:
        groups.setdefault(g, []).append(n)
    for g, values in groups.items():
        values.sort()
        size = len(values)
        slack = max(1, math.ceil(0.01 * size))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * size)
            v = got[g][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (g, col)
            assert min(abs(r - target) for r in ranks) <= slack, (g, col)


def test_term_review_estimates(spark):
    rng = random.Random(9)
    vocab = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(6000):
        words = [vocab[min(int(rng.expovariate(1 / 40)), 299)] for _ in range(rng.randint(1, 30))]
        rows.append((f"r{i % 5000}", words))  # ids 0..999 appear twice
    df = spark.createDataFrame(rows, "review_id string, terms array<string>")
    est = {r[0]: r[1] for r in approx_term_rows(df, "review_id", "terms", 100).collect()}
    exact = {r[0]: r[1] for r in df.select("review_id", F.explode(F.array_distinct("terms")).alias("t"))
             .groupBy("t").agg(F.countDistinct("review_id")).collect()}
    for t, n in exact.items():
        if n >= 105:
            assert t in est and abs(est[t] - n) <= 0.10 * n
        if n < 95:
            assert t not in est


def test_top_terms_are_close_to_exact_counts(spark):
    texts = [(["a"] * 50 + ["b"] * (i % 3) + [f"rare{i}"],) for i in range(300)]
    got = {r["term"]: r["est_total"] for r in approx_top_terms(spark.createDataFrame(texts, "terms array<string>"), "terms", 2).collect()}
    assert got == {"a": 15000, "b": 300}
