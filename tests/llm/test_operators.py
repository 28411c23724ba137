"""Training-data operators on small rows built here, with null, empty, repeated and very long texts."""

from __future__ import annotations

import os
import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions

from upvote.llm import decontamination, language, language_model, licenses, neighbors, paragraphs, pieces, set_join, toxicity, urls
from upvote.llm.components import connected_components


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: near-copies of one text, an exact copy, odd rows and one very long text."""
    rng = random.Random(3)
    base = words(rng, 120)
    rows = [(1, " ".join(base)), (2, " ".join(base).upper()), (3, " ".join([*base[:60], "changed", *base[61:]])),
            (4, " ".join(words(rng, 80))), (5, None), (6, ""), (7, "one two"), (8, "One  two\n"), (4, " ".join(words(rng, 80))),
            (9, " ".join(words(rng, 30000))), (None, " ".join(base))]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'kept' AS key", "1 AS score")


def brute_groups(rows):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    low = {}
    for (key, _), g in zip(rows, group):
        low[g] = min(low.get(g, key), key)
    return sorted((key, len(s), low[g]) for (key, _), s, g in zip(rows, sets, group))


def test_components_of_chains_loops_and_nothing(spark):
    edges = [(i, i + 1) for i in range(40)] + [(90, 90), (71, 70), (70, 71), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 70: 70, 71: 70}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_linked_groups_equal_brute_force(docs):
    rows = [(r.doc_id, r.text) for r in docs.where("doc_id IS NOT NULL").collect()]
    got = set_join.link_documents(docs.where("doc_id IS NOT NULL")).collect()
    assert sorted((r.key, r.n_shingles, r.component) for r in got) == brute_groups(rows)
    assert set_join.link_documents(docs).count() == docs.count()
    assert set_join.link_documents(docs.limit(0)).count() == 0


def test_sets_that_can_link_with_none_are_compared_with_pivots_only(spark, monkeypatch):
    own = [{1, 2, *range(100 * i, 100 * i + 8)} for i in range(1, 61)] + [{1, 2, *range(7000, 7008), i} for i in (7100, 7200)]
    lists = spark.createDataFrame([(1, i, len(s), 0) for i, s in enumerate(own)], "shingle long, set long, n int, place int")
    marks = spark.createDataFrame([(i, bytearray(np.array(sorted(s), np.uint32).tobytes())) for i, s in enumerate(own)], "set long, marks binary")
    compared, compare = [], set_join._compare

    def counted(*args):
        compared.append(compare(*args))
        return compared[-1]

    monkeypatch.setattr(set_join, "_compare", counted)
    groups = {r.node: r.component for r in set_join.link_sets(lists, lambda wanted: marks).collect()}
    assert groups[60] == groups[61] == 60 and len(groups) == 2
    assert sum(c.count() for c in compared) <= (set_join.PIVOTS + 1) * len(own)


def test_marks_of_earlier_calls_do_not_stay_on_disk(spark):
    texts = spark.createDataFrame([(1, "a b c d e f"), (2, "g h i j k l")], "key long, text string")
    sets = texts.mapInArrow(set_join._fingerprints, "set long, marks binary").select("set").collect()
    members = spark.createDataFrame([(i, s.set) for i, s in enumerate(sets, 1)], "key long, set long")
    marks = set_join.marks_of_texts(texts, members)
    first = marks(members.where("key = 1").select("set")).inputFiles()
    second = marks(members.where("key = 2").select("set"))
    assert first and not any(Path(urlparse(f).path).exists() for f in first)
    assert [r.set for r in second.collect()] == [sets[1].set]


def test_repeated_paragraphs_go_and_first_stays(spark):
    rng = random.Random(5)
    passage, own = " ".join(words(rng, 60)), [" ".join(words(rng, 40)) for _ in range(3)]
    near = passage.rsplit(" ", 1)[0] + " other"
    rows = [(1, f"{own[0]}\n{passage}"), (2, f"{passage}\n{own[1]}"), (3, near), (4, own[2]), (5, None), (6, "")]
    out = paragraphs.drop_repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == {1: rows[0][1], 2: own[1], 3: "", 4: own[2], 5: None, 6: ""}


def test_repeats_in_short_lines_and_inside_long_lines_go(spark):
    rng = random.Random(12)
    lines = [" ".join(words(rng, 8)) for _ in range(40)]
    said = [" ".join(words(rng, 9)) + "." for _ in range(40)]
    own = [" ".join(words(rng, 60)) + "." for _ in range(4)]
    rows = [(1, "\n".join([own[0], *lines])), (2, "\n".join([own[2][::-1], *lines, own[3][::-1]])), (3, " ".join([own[1], *said])), (4, " ".join([own[2], *said, own[3]]) + "\nend")]
    out = {r.doc_id: r.text for r in paragraphs.drop_repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (out[1], out[3]) == (rows[0][1], rows[2][1])
    assert out[2] == f"{own[2][::-1]}\n{own[3][::-1]}"
    assert sum(x in out[4] for x in said) < 16 and own[2] in out[4] and own[3] in out[4] and out[4].endswith("\nend")


def test_benchmark_item_found_inside_long_text(spark, docs):
    rng = random.Random(8)
    item = words(rng, 30)
    held = " ".join([*words(rng, 9000), *item[:29], *words(rng, 500)])
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, " ".join(words(rng, 20)))], "item_id long, text string")
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(50, held)], "doc_id long, text string"))
    found = decontamination.find_benchmark_items(rows, items).collect()
    assert [(r.doc_id, r.item_id, r.n_found, r.n_shingles) for r in found] == [(50, 1, 25, 26)]


def test_block_reaches_aliases_but_not_allowed_pages(spark):
    canonical = '<link rel="canonical" href="http://bad.example/x">'
    rows = [(1, "http://bad.example/x", ""), (2, "https://www.bad.example/x/?utm_source=a#top", None), (3, "http://copy.example/y", canonical),
            (4, "http://good.example/z", canonical), (5, None, ""), (6, "no address", ""), (7, "http://other.example", "")]
    rules = [("block", "bad.example/x"), ("allow", "good.example/")]
    out = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: r.verdict for r in out} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}
    assert {r.page_id: r.host for r in out}[6] == ""


def test_links_are_resolved_against_their_page(spark):
    links = {"//bad.example/x": "http://bad.example/x", "x.html": "http://a.example/d/x.html", "../x?q=1": "http://a.example/x?q=1",
             "./e/../x": "http://a.example/d/x", "/x": "http://a.example/x", "https://b.example/": "https://b.example/", "mailto:someone": None, "?p=2": "http://a.example/d/y?p=2"}
    rows = spark.createDataFrame([(k,) for k in links], "link string")
    got = rows.select("link", urls.link_target(functions.col("link"), functions.lit("a.example"), functions.lit("/d/y")).alias("to")).collect()
    assert {r.link: r.to for r in got} == links


def test_block_reaches_relative_aliases_and_keeps_extra_columns(spark):
    rows = [(1, "http://bad.example/d/x", "", 5), (2, "http://bad.example/d/y", '<link rel="canonical" href="x">', 6),
            (3, "http://copy.example/", '<link rel="canonical" href="//bad.example/d/x">', 7)]
    out = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string, page long"), [("block", "bad.example/d/x")]).collect()
    assert {(r.page_id, r.verdict, r.page) for r in out} == {(1, "block", 5), (2, "block", 6), (3, "block", 7)}


def test_license_notice_found_in_any_place(spark, docs):
    notice = "Licensed under the Apache License, Version 2.0."
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(60, "x y z " * 400 + notice + " a b c" * 300)], "doc_id long, text string"))
    assert [(r.doc_id, r.license) for r in licenses.scan_licenses(rows).collect()] == [(60, "Apache-2.0")]


def test_versions_short_notices_and_full_texts_of_licenses(spark):
    around = "some words before %s and some words after it"
    gpl = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU %sGeneral Public License as published by the Free Software Foundation; either version %s of the License, or (at your option) any later version."
    texts = [around % "This work is licensed under the GNU General Public License, version 2.", around % "This work is licensed under the GNU General Public License, version 4.",
             around % "SPDX-License-Identifier: MIT", around % "All rights reserved.", gpl % ("", "2"), gpl % ("Affero ", "3"),
             "one two " * 3000 + licenses.license_texts()["LGPL-2.1-text"][0], "Licensed under CC BY-SA 4.0."]
    found = {}
    for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    assert "LGPL-2.1-text" in found[6] and "LGPL-2.0-text" not in found.pop(6)
    assert found == {0: {"GPL-2.0"}, 2: {"SPDX-MIT"}, 3: {"All-rights-reserved"}, 4: {"GPL-notice", "GPL-2.0-or-later"},
                     5: {"AGPL-notice", "AGPL-3.0-or-later"}, 7: {"CC-BY-SA-4.0"}}


def test_every_notice_holds_its_own_phrases():
    for index in licenses._indexes(licenses.NOTICES | licenses.license_texts()):
        for name, shingles in index.notices.items():
            assert np.isin(index.required[name], shingles).all(), name


def test_grammar_marks_negated_quoted_and_aimed_insults():
    assert toxicity.GRAMMAR.rewrite("xIx") == "xIx"
    assert toxicity.GRAMMAR.rewrite("NxI") == "Nxn"
    assert toxicity.GRAMMAR.rewrite("RxxI") == "Rxxq"
    assert toxicity.GRAMMAR.rewrite("TxITH") == "TxATK"
    assert toxicity.rewrite_clause("xxHT") == "xxKT"
    assert toxicity.rewrite_clause("NHT") == "NnT"


def test_threat_counts_before_and_after_its_target():
    model = toxicity.ToxicityModel(np.array([1], np.uint64), np.ones(1), np.zeros(6))
    aimed = toxicity.OUTCOMES.index("K")
    seen = model.features(pa.array(["I will kill you", "you will kill", "to kill time. you", "kill"]))[:, aimed]
    assert (seen > 0).tolist() == [True, True, False, False]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    vocabulary = words(rng, 400)
    rows = []
    for i in range(900):  # made-up texts; "blarg" stands for an insult
        text = rng.choices(vocabulary, k=40)
        if i % 5 == 0:
            text[3], text[20] = "blarg", "blargish"
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.where("doc_id < 600"))
    odd = spark.createDataFrame([(1000, None, 0), (1001, "", 0)], table.schema)
    out = toxicity.score_toxicity(table.where("doc_id >= 600").union(odd), model).collect()
    assert np.mean([(r.toxicity >= 0.7) == (r.toxic == 1) for r in out]) > 0.98


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    sounds = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "ver"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(["xx", "yy"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(table.where("doc_id < 60"))
    odd = spark.createDataFrame([(500, None, "und"), (501, "123 !", "und")], table.schema)
    assert all(r.lang == r.lang_pred for r in language.identify_language(table.where("doc_id >= 60").union(odd), model).collect())


def test_no_language_is_told_when_none_was_learned(spark):
    table = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    model = language.fit_languages(table)
    assert {(r.lang_pred, r.score) for r in language.identify_language(table, model).collect()} == {("und", 0.0)}


def test_nearest_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((300, 16))
    x[7] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbors.nearest_neighbors(table, table.where("vec_id % 100 = 0 OR vec_id = 3"), k=5).collect()
    for q in (0, 3, 100, 200):
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(300), far)) if i != q][:5]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] == want


def test_repeated_ids_leave_room_for_other_neighbours(spark):
    x = np.random.default_rng(5).standard_normal((200, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1, (x[0] + 0.01).tolist())] * 12
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    got = neighbors.nearest_neighbors(table, table.where("vec_id = 0"), k=5).orderBy("rank").collect()
    far = np.sqrt(((x - x[0]) ** 2).sum(axis=1))
    assert [r.vec_id for r in got] == [1, *[int(i) for i in np.argsort(far) if i > 1][:4]]


def test_sampled_segmentations_decode_to_their_text(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table = spark.createDataFrame([(1, "some words\n \u00e9\u4e2d  twice", 3), (2, "", 4), (3, None, 5)], "doc_id long, text string, seed long")
    sampled = pieces.sample_segmentations(table, model)
    decoded = pieces.decode_pieces(sampled, model, functions.col("segmentations")[0]["ids"], "again").collect()
    assert [(r.again, r.seed) for r in decoded] == [(r.text, r.seed) for r in table.collect()]


def test_segmentations_are_distinct_and_spell_the_text(spark, docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = pieces.Vocabulary.load(model)
    for row in pieces.sample_segmentations(docs.where("doc_id <> 9"), model).collect():
        if row.text is None:
            assert row.segmentations is None
            continue
        found = [tuple(s.ids) for s in row.segmentations]
        assert len(set(found)) == len(found) and all(vocabulary.decode(list(ids)) == row.text for ids in found)


def test_inclusion_scores_match_frequencies():
    vocabulary = pieces.Vocabulary({" ": 3, "a": 5, "b": 4, "ab": 6, " a": 9}, [0] * 256)
    seen, chance = {}, {}
    for row in pieces.Lattices(vocabulary, pa.array(["ab"] * 4000), np.arange(4000)).sample(2).to_pylist():
        for path in row:
            ids = tuple(path["ids"])
            seen[ids], chance[ids] = seen.get(ids, 0) + 1, np.exp(path["log_prob"])
    assert abs(sum(chance.values()) - 1) < 1e-9
    for ids, p in chance.items():
        want = p + sum(q * p / (1 - q) for other, q in chance.items() if other != ids)
        assert abs(seen[ids] / 4000 - want) < 0.04


def test_language_model_counts_and_beats_word_counts(spark):
    rng = random.Random(6)
    pairs = {w: rng.choice(words(rng, 3)) for w in words(rng, 12)}
    rows = [(i, " ".join(x for w in rng.choices(list(pairs), k=25) for x in (w, pairs[w]))) for i in range(300)] + [(300, None), (301, "Unseen")]
    from pyspark.sql import functions as F
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.key: r for r in language_model.score_texts(table, F.col("doc_id") < 250).collect()}
    assert len(got) == len(rows)
    assert (got[300].n_tokens, got[300].n_known, got[301].n_tokens, got[301].n_known) == (1, 1, 2, 1)
    assert got[0].train_tokens == 250 * 51
    assert sum(got[i].score for i in range(250, 300)) > sum(got[i].base_score for i in range(250, 300))


def test_tables_are_drawn_as_all_arrangements_foretell():
    def arrangements(sizes, left, weight):
        if not left:
            yield len(sizes), weight
            return
        yield from arrangements([*sizes, 1], left - 1, weight * 0.4)
        for i, size in enumerate(sizes):
            yield from arrangements([*sizes[:i], size + 1, *sizes[i + 1:]], left - 1, weight * (size - language_model.DISCOUNT))

    drawn = language_model.draw_tables(np.full(40000, 5), np.full(40000, 0.4), np.random.default_rng(1))
    weight = np.zeros(6)
    for tables, w in arrangements([], 5, 1.0):
        weight[tables] += w
    assert np.abs(np.bincount(drawn.astype(int), minlength=6) / 40000 - weight / weight.sum()).max() < 0.01
    many = language_model.draw_tables(np.array([0, 1, 10**6]), np.full(3, 0.4), np.random.default_rng(1))
    assert many[0] == 0 and many[1] == 1 and 1 <= many[2] < 1000


def test_probabilities_after_a_word_sum_to_one(spark):
    rng, size = np.random.default_rng(2), 12
    counts = rng.poisson(rng.choice([0, 1, 90], (size, size)))
    pairs = spark.createDataFrame([(int(p), int(n), True) for p, n in enumerate(counts.ravel()) if n], "pair long, n long, asked boolean").coalesce(1)
    states = language_model.sample_seatings(pairs, size)
    chance = language_model._backing(states, *np.divmod(np.arange(size * size), size))
    for r in language_model.pair_gains(pairs, states).collect():
        chance[r.pair] *= 10 ** r.over_never
    assert np.allclose(chance.reshape(size, size).sum(axis=1), counts.sum(axis=1) + language_model.STRENGTH, rtol=1e-4)


def test_scores_do_not_depend_on_what_is_sent_to_tasks(spark, monkeypatch):
    rng = random.Random(8)
    known = words(rng, 30)
    rows = [(i, " ".join(rng.choices(known, k=40))) for i in range(60)] + [(7, "a b"), (7, "a b"), (61, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    want = sorted((r.key, r.n_tokens, r.score) for r in language_model.score_texts(table, functions.col("doc_id") < 50).collect())
    monkeypatch.setattr(language_model, "SENT_PAIRS", 3)
    got = sorted((r.key, r.n_tokens, r.score) for r in language_model.score_texts(table, functions.col("doc_id") < 50).collect())
    assert len(got) == 62
    assert np.allclose(got, want, atol=1e-3)


@pytest.mark.parametrize("vocabulary_size", [2000, 500_000])
def test_words_never_seen_are_less_likely_than_rare_ones(spark, vocabulary_size):
    # Made-up texts with more words than the smaller vocabulary holds.
    rng = random.Random(1)
    texts = [[f"{w}{i}x{j}" for j, w in enumerate(words(rng, 100))] for i in range(100)]
    rare = sorted(sum(texts, []), key=lambda w: w[::-1])
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(1000, " ".join(rare)), (1001, " ".join(f"zz{i}" for i in range(len(rare))))]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), functions.col("doc_id") < 1000,
                                        vocabulary_size=vocabulary_size)
    score = {r.key: r.score for r in scored.where("key >= 1000").collect()}
    assert score[1001] < score[1000]
