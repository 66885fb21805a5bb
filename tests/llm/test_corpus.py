"""Corpus operators against brute-force versions, on small rows made up here, odd ones included."""

from __future__ import annotations

import base64
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from leadlens.llm import jobs, pivot_index, sentence_runs
from leadlens.llm.backoff import backoff_scores
from leadlens.llm.licences import TEMPLATES, Automaton, _hash_words, scan_licences
from leadlens.llm.overlap import find_overlaps, without_overlaps
from leadlens.llm.packing import pack_documents
from leadlens.llm.pivot_index import nearest_neighbours
from leadlens.llm.quality import score_quality
from leadlens.llm.sentence_runs import drop_repeated_passages
from leadlens.llm.set_join import shingle_components
from leadlens.llm.site_lines import drop_boilerplate_lines
from leadlens.llm.token_files import count_tokens, write_token_files
from leadlens.session import new_run_folder

SCHEMA = "doc_id long, text string, source string, id string"
ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def _made_up(rng: random.Random, n_words: int) -> list[str]:
    return ["".join(rng.choices(ALPHABET, k=rng.randint(3, 8))) for _ in range(n_words)]


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with copies, near copies, a very long text, nulls and empties; ``id`` clashes on purpose."""
    rng, rows = random.Random(3), []
    for i in range(40):
        words = _made_up(rng, rng.choice([1, 2, 8, 14, 40, 120]))
        rows.append((i, " ".join(words)))
        near = list(words)
        near[rng.randrange(len(near))] = "changed"
        rows += [(100 + i, " ".join(near)), (200 + i, " ".join(words).upper())]
    rows += [(300, None), (301, ""), (302, " \n\t "), (303, " ".join(_made_up(rng, 30_000))), (0, rows[0][1])]
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in rows], SCHEMA)


def _components(rows, words, percent):
    sets = {}
    for r in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower())
        runs = {tuple(found[k:k + words]) for k in range(len(found) - words + 1)}
        sets[r["doc_id"]] = runs or ({tuple(found)} if found else set())
    component = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = {k: new if c == old else c for k, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(docs, words, percent):
    got = shingle_components(docs, words=words, percent=percent).collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == _components(docs.collect(), words, percent)


def test_near_copies_are_found_among_documents_that_share_passages(spark):
    """Made-up texts: each holds two of five common passages, every third one has copies with more and more changes."""
    rng, rows = random.Random(11), []
    passages = [_made_up(rng, 60) for _ in range(5)]
    for i in range(60):
        words = _made_up(rng, 90) + rng.choice(passages) + _made_up(rng, 90) + rng.choice(passages)
        rows.append((i, " ".join(words)))
        for k in range(4 if i % 3 == 0 else 0):
            for _ in range(5 + k):
                words[rng.randrange(len(words))] = f"changed{k}"
            rows.append((100 * (k + 1) + i, " ".join(words)))
    table = spark.createDataFrame([(i, t, "s", "x") for i, t in rows], SCHEMA)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_components(table).collect()}
    want = _components(table.collect(), 5, 80)
    assert got == want
    assert 60 < len({c for _, c in want.values()}) < len(rows)


@pytest.mark.parametrize("options", [{}, {"frequent": 20}, {"frequent": 0}, {"block_words": 500}])
def test_backoff_scores_equal_their_definition(docs, options):
    texts = [(r["doc_id"], re.findall("[a-z]+", (r["text"] or "").lower())) for r in docs.where("doc_id > 0").collect()]
    single, pairs = Counter(w for _, t in texts for w in t), Counter(p for _, t in texts for p in zip(t, t[1:]))
    total = sum(single.values())
    got = {r["doc_id"]: r["log_score"] for r in backoff_scores(docs.where("doc_id > 0"), **options).collect()}
    for i, words in texts:
        own, own_pairs, want = Counter(words), Counter(zip(words, words[1:])), 0.0
        for before, w in zip([None, *words], words):
            n = pairs[before, w] - own_pairs[before, w]
            want += (math.log(n / max(single[before] - own[before], 1)) if n > 0
                     else math.log(0.4 * max(single[w] - own[w], 1) / (total - len(words))))
        assert math.isclose(got[i], want, rel_tol=1e-5, abs_tol=1e-5)


def test_backoff_scores_shuffle_little_more_than_the_texts(spark):
    """Made-up texts with few frequent and many rare words, as in real ones."""
    rng = random.Random(4)
    words = _made_up(rng, 20_000)
    texts = [" ".join(words[int(20_000 ** rng.random()) - 1] for _ in range(200)) for _ in range(2_000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)

    def on_disk() -> int:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(k).length() for k in range(files.size()))

    before = on_disk()
    assert backoff_scores(table).agg({"score": "count"}).first()[0] == len(texts)
    assert on_disk() - before < 1.2 * sum(map(len, texts))


def test_benchmark_passages_are_found_despite_substitutions(spark, docs):
    rng = random.Random(5)
    passage = _made_up(rng, 20)
    changed = [*passage[:9], "other", *passage[10:]]
    mixed = [(1, " ".join(_made_up(rng, 50) + changed + _made_up(rng, 50)), "s", "x"),
             (2, " ".join(passage).upper(), "s", "x"), (3, " ".join(_made_up(rng, 90)), "s", "x"), (4, None, None, None)]
    table = spark.createDataFrame(mixed, SCHEMA)
    items = spark.createDataFrame([(7, " ".join(passage)), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["first_word"], r["n_words"], r["substitutions"]) for r in find_overlaps(table, items).collect()}
    assert found == {(1, 7, 50, 20, 1), (2, 7, 0, 20, 0)}
    assert {r["doc_id"] for r in without_overlaps(table, items).collect()} == {3, 4}
    assert find_overlaps(table, items.limit(0)).count() == 0


def test_short_benchmark_items_inside_a_passage_of_another_are_found(spark):
    """Made-up texts: the short item starts at each place of a longer one in turn."""
    long = _made_up(random.Random(8), 40)
    items = [(0, " ".join(long)), *[(k, " ".join(long[k:k + 12])) for k in range(1, 12)]]
    table = spark.createDataFrame([(1, " ".join(["before", *long, "after"]), "s", "x")], SCHEMA)
    found = find_overlaps(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["item_id"], r["first_word"], r["n_words"]) for r in found} == {(0, 1, 40), *[(k, k + 1, 12) for k in range(1, 12)]}


def test_items_too_short_for_a_window_are_found_whole(spark):
    rng = random.Random(10)
    eight, name = _made_up(rng, 8), _made_up(rng, 2)
    around = lambda words: " ".join(_made_up(rng, 30) + words + _made_up(rng, 30))
    rows = [(1, around(eight), "s", "x"), (2, " ".join(eight), "s", "x"), (3, around([*eight[:4], "changed", *eight[5:]]), "s", "x"),
            (4, around(name), "s", "x"), (5, " ".join(name).title(), "s", "x"), (6, around(eight[:7]), "s", "x"), (7, " ".join(eight[:5]), "s", "x")]
    items = spark.createDataFrame([(1, " ".join(eight)), (2, ", ".join(name)), (3, ""), (4, " ".join(eight))], "item_id long, text string")
    found = {tuple(r) for r in find_overlaps(spark.createDataFrame(rows, SCHEMA), items).collect()}
    assert found == {(1, 1, 30, 8, 0), (1, 4, 30, 8, 0), (2, 1, 0, 8, 0), (2, 4, 0, 8, 0), (5, 2, 0, 2, 0)}


def test_benchmark_passages_are_found_with_a_fifth_of_their_words_changed(spark):
    """Made-up texts: items of 12 to 60 words, with every fifth word or as many random ones replaced."""
    rng, items, rows = random.Random(9), [], []
    for i in range(150):
        words = _made_up(rng, rng.randint(12, 60))
        items.append((i, " ".join(words)))
        places = range(4, len(words), 5) if i % 3 == 0 else rng.sample(range(len(words)), len(words) // 5)
        for k in places:
            words[k] = "replaced"
        rows.append((i, " ".join(_made_up(rng, 20) + words + _made_up(rng, 20)), "s", "x"))
    found = find_overlaps(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == {(i, i, 20) for i in range(150)}


def test_packing_places_every_word_once_without_conflicts(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([0, 3, 50, 99, 100, 101, 350]), rng.choice(["a", "a", "b", None]), rng.choice([1, 2, None]))
            for i in range(400)]
    table = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, n int, source string, copy int")
    placed = pack_documents(table, "n", cluster_col="copy", capacity=100, max_per_source=2, shard_rows=100).toPandas()
    assert placed.groupby("doc_id").length.sum().to_dict() == {i: n for i, n, _, _ in rows if n}
    of = {i: (s, c) for i, _, s, c in rows}
    for _, one in placed.sort_values("bin_start").groupby("bin_id"):
        assert one.length.sum() <= 100
        assert list(one.bin_start) == [0, *np.cumsum(one.length)[:-1]]
        sources, copies = (Counter(of[i][k] for i in one.doc_id if of[i][k] is not None) for k in (0, 1))
        assert max(sources.values(), default=0) <= 2 and max(copies.values(), default=0) <= 1


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    """Made-up texts: pairs of equal length that differ in one word."""
    rng, rows = random.Random(6), []
    for i in range(10):
        words = _made_up(rng, 100 + i)
        rows.append((i, " ".join(words), f"a{i}", "x"))
        words[50] = "changed"
        rows.append((100 + i, " ".join(words), f"b{i}", "x"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    bins = {r["doc_id"]: r["bin_id"] for r in jobs.packed_sequences(spark, str(tmp_path)).collect()}
    assert len(bins) == 20 and all(bins[i] != bins[100 + i] for i in range(10))


def test_site_lines_and_repeated_passages(spark):
    rows = [(i, f"Menu here\nown line {i}\n", "site", "x") for i in range(10)] + [(20, "Menu here", None, "x"), (21, None, "site", "x")]
    out = {r["doc_id"]: r["text"] for r in drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {**{i: f"own line {i}\n" for i in range(10)}, 20: "Menu here", 21: None}

    shared = "One two three four five. Six seven eight nine ten. Eleven twelve thirteen more words. "
    rows = [(2, "My own start. " + shared + "My end.", "s", "x"), (1, shared, "s", "x"), (3, None, "s", "x"), (4, "", "s", "x")]
    out = {r["doc_id"]: (r["text"], r["removed_sentences"])
           for r in drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {1: (shared, 0), 2: ("My own start. My end.", 3), 3: (None, 0), 4: ("", 0)}


def _without_boilerplate(rows):
    """(id, text, site) rows after a plain recount of every line of every site."""
    pages = {(site, text) for _, text, site in rows if site is not None and text is not None}
    bare = lambda line: line.strip(" \t\r\x0b\x0c")

    def common(site, line):
        of_site = [text for s, text in pages if s == site]
        n = sum(bare(line) in map(bare, text.split("\n")) for text in of_site)
        return bare(line) != "" and n >= 3 and n > 0.1 * len(of_site)
    return [(i, text if site is None or text is None else "\n".join(x for x in text.split("\n") if not common(site, x)))
            for i, text, site in rows]


def test_boilerplate_lines_match_a_plain_recount(spark):
    """Repeated rows and copies keep their text; tabs and line ends of other systems make no new line."""
    rng = random.Random(4)
    rows = [(i, "\n".join(rng.sample(["Menu", "Menu\t", " Menu\r", "Top story", "", "Imprint"], 3) + [f"line {rng.randint(0, 40)}"]),
             rng.choice(["big", "big", "big", "small", None])) for i in range(60)]
    rows += [(100, "only here\nnowhere else", "big")] * 9 + [(101 + i, "a copied page\nof two lines", "big") for i in range(9)]
    rows += [(200 + i, f"Contact\nstory {i}", "three pages") for i in range(3)] + [(300, "Contact\nx", "one page"), (301, None, "big")]
    got = drop_boilerplate_lines(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in got) == sorted((i, t or "") for i, t in _without_boilerplate(rows))


@pytest.mark.parametrize("spread", [10_000, 2])
def test_a_passage_of_every_document_stays_once(spark, monkeypatch, spread):
    monkeypatch.setattr(sentence_runs, "SPREAD", spread)
    rng = random.Random(14)
    passage = " ".join(" ".join(_made_up(rng, 8)) + "." for _ in range(5))
    own = [" ".join(_made_up(rng, 20)) + ". " for _ in range(300)]
    table = spark.createDataFrame([(i, text + passage, "s", "x") for i, text in enumerate(own)], SCHEMA)
    out = {r["doc_id"]: (r["text"], r["removed_sentences"]) for r in drop_repeated_passages(table).collect()}
    assert out == {i: (text, 5) if i else (text + passage, 0) for i, text in enumerate(own)}


def test_copies_of_short_texts_survive_once(spark):
    long = " ".join(f"word{i}" for i in range(40)) + ". "
    rows = [(1, "One long sentence without a comma"), (2, "one long SENTENCE without a comma!"), (3, "Short"), (4, "short."), (5, "Shorter"),
            (6, "Mine. " + long + "End of mine."), (7, "Yours is another start. " + long + "And another end.")]
    df = spark.createDataFrame([(i, t, "s", "x") for i, t in rows], SCHEMA)
    once = drop_repeated_passages(df)
    out = {r["doc_id"]: r["text"] for r in once.collect()}
    assert out == {1: rows[0][1], 2: "", 3: "Short", 4: "", 5: "Shorter", 6: rows[5][1],
                   7: "Yours is another start. And another end."}
    again = drop_repeated_passages(once)
    assert again.columns == once.columns and {r["doc_id"]: r["text"] for r in again.collect()} == out


def test_licence_templates_and_phrases(spark):
    notice = Automaton.compile("licensed under <<optional>>the<</optional>> apache license <<any 2>> ends")
    for text, length in (("licensed under the apache license ends", 6), ("licensed under apache license version 2 ends", 7),
                         ("licensed under apache license a b c ends", 0), ("licensed under an apache license ends", 0)):
        assert notice.match(_hash_words(text.split())) == length
    rows = [(1, "See: the MIT-License, or CC BY.", None, None), (2, None, None, None), (3, "mit", None, None)]
    got = {r["doc_id"]: (r["n_words"], [(p["label"], p["first_word"]) for p in r["phrases"]])
           for r in scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (7, [("mit", 2), ("cc-by", 5)]), 2: (0, []), 3: (1, [])}


@pytest.mark.parametrize("text,label", [
    ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of", "gpl-3.0"),
    ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; version 2.1", "lgpl-2.1"),
    ("Licensed under a Creative Commons Attribution 4.0 International License", "cc-by-4.0"),
    ("subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
    ("// SPDX-License-Identifier: Apache-2.0", "apache-2.0"),
    ("the terms of the GNU General Public License as published by the Free Software Foundation", None),
    ("Creative Commons Attribution 3.0", None)])
def test_usual_notices_prove_their_licence(text, label):
    words = _hash_words(re.findall("[a-z0-9]+", text.lower()))
    automata = [(Automaton.compile(t), name) for t, name in TEMPLATES.items()]
    assert {name for a, name in automata for i in range(len(words)) if a.match(words[i:])} == ({label} if label else set())


def test_licence_texts_count_in_full_only(spark, tmp_path):
    """The changed licence text is made up for the test."""
    mit, bsd2, bsd3 = (re.sub("<<any [0-9]+>>", "someone", re.sub("<<optional>>.*?<</optional>>", "", next(
        t for t, label in TEMPLATES.items() if label == name))) for name in ("mit-text", "bsd-2-clause", "bsd-3-clause"))
    texts = [mit, mit.replace("without restriction", "for study only"), bsd2, bsd3, bsd3.replace("source code must", "source code may")]
    spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in jobs.licence_labels(spark, str(tmp_path)).collect()}
    assert got == {0: ("mit-opening,mit-text", 1.0), 1: ("mit-opening", 0.5), 2: ("bsd-2-clause,bsd-opening", 1.0),
                   3: ("bsd-3-clause,bsd-opening", 1.0), 4: ("bsd-opening", 0.5)}


def test_token_counts_across_blocks(spark):
    folder, end, lengths = new_run_folder(spark, "token-test").removeprefix("file:"), 9, [5, 0, 0, 23, 1, 7, 4]
    import os
    os.makedirs(folder)
    tokens = [t for n in lengths for t in [1] * n + [end]][:-1]  # the last document has no separator
    np.array(tokens, "<u2").tofile(f"{folder}/one.tokens")
    open(f"{folder}/empty.tokens", "w").close()
    for block in (1, 3, 10, 1000):
        rows = count_tokens(spark, folder, end, block_tokens=block).orderBy("place").collect()
        assert [(r["place"], r["n_tokens"]) for r in rows] == list(enumerate(lengths))


@pytest.mark.parametrize("cut", [{}, {"FILE_ROWS": 50, "FILE_QUERIES": 3}])
def test_nearest_neighbours_recall_and_odd_vectors(spark, monkeypatch, cut):
    for name, rows in cut.items():
        monkeypatch.setattr(pivot_index, name, rows)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 16))
    x[50:80] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id % 50 = 0")).toPandas()
    hits = 0
    for q, one in got.groupby("query_id"):
        one = one.sort_values("rank")
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        np.testing.assert_allclose(one.score, distance[one.vec_id], atol=1e-12)
        assert list(one["rank"]) == list(range(1, 11))
        assert list(zip(one.score, one.vec_id)) == sorted(zip(one.score, one.vec_id))
        distance[q] = np.inf
        hits += len(set(np.lexsort((np.arange(600), distance))[:10]) & set(one.vec_id))
    assert len(got) == 120 and hits >= 0.9 * 120
    assert list(got[got.query_id == 50].sort_values("rank").vec_id) == list(range(51, 61))


def test_small_tables_give_every_neighbour(spark):
    rng = np.random.default_rng(3)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(8, 4)))], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table).collect()
    assert {(r["query_id"], r["vec_id"]) for r in found} == {(i, j) for i in range(8) for j in range(8) if i != j}
    assert nearest_neighbours(table.limit(0), table).count() == nearest_neighbours(table, table.limit(0)).count() == 0


def test_quality_scores_hold_for_unseen_documents(spark):
    rng = random.Random(4)
    texts = [(i, " ".join(_made_up(rng, 40)) if i % 2 else "buy now " * 20, "s", "x") for i in range(200)]
    table = spark.createDataFrame([*texts, (500, None, None, None), (501, "", None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(100, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(table, labels).collect()}
    assert len(scores) == 202 and scores[500] == scores[501]
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in range(100, 200))
    assert {r["score"] for r in score_quality(table, labels.limit(0)).collect()} == {0.5}


def test_written_token_files_are_counted_per_document(spark, docs, tmp_path):
    """With a vocabulary of single bytes, a document has as many tokens as its text has bytes."""
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_text("".join(f"{base64.b64encode(bytes([b])).decode()} {b}\n" for b in range(256)))
    for table in (docs, docs.where("false"), spark.createDataFrame([], SCHEMA)):
        folder = new_run_folder(spark, "token-test")
        places = write_token_files(table, folder, str(ranks), 256)
        got = places.join(count_tokens(spark, folder, 256), ["file", "place"]).select("doc_id", "n_tokens").collect()
        assert sorted(map(tuple, got)) == sorted((r["doc_id"], len((r["text"] or "").encode())) for r in table.collect())
