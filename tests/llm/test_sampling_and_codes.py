"""Vector codes, importance resampling and source mixes against plain recomputations, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.llm.mixing import mix_sources, source_targets
from leadlens.llm.resampling import resample
from leadlens.llm.sorted_runs import place_rows
from leadlens.llm.vector_codes import compress_vectors

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Clashing and unused columns: the operators must neither trip over them nor read them.
SCHEMA = "doc_id long, text string, source string, id string, size string, place string, target string"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of 0 to 20,000 words in a hot source and some small ones, with nulls, repeated rows and odd words."""
    rng = random.Random(11)
    words = ["Alpha", "beta", "GAMMA", "délta", "x" * 300, "7", "naïve", "Über", "omega", "日本"]
    rows = [(i, rng.choice([" ", "  ", "\n", "-"]).join(rng.choices(words, k=rng.choice([1, 3, 19, 20, 21, 60, 200]))),
             rng.choice(["hot", "hot", "hot", "b", "a", None])) for i in range(300)]
    rows += [(900, None, "hot"), (901, "", "a"), (902, " \t\n", None), (903, "omega " * 20_000, "hot"), (904, None, "empty"),
             rows[0], rows[0], rows[1], (None, "beta " * 30, "b")]
    return spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def target(spark):
    return spark.createDataFrame([(1, "Omega beta, omega BETA 7"), (2, None), (3, "")], "item_id long, text string")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _features(text):
    words = WORD.findall(_lower(text))
    return words, [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_resampling_draws_the_highest_scores(spark, docs, target):
    rows = [(r["doc_id"], *_features(r["text"])) for r in docs.collect()]
    corpus = Counter(b for _, _, found in rows for b in found)
    wanted = Counter(b for r in target.collect() for b in _features(r["text"])[1])
    n, m = corpus.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (n + 10_000) / ((corpus[b] + 1) * (m + 10_000)))) for b in corpus}
    scored = []
    for doc_id, words, found in rows:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, len(found), weight, score, len(words)))
    order = sorted((s for s in scored if s[4] >= 20), key=lambda s: (-s[3], s[0] is None, s[0]))
    drawn = {k + 1: s[:4] for k, s in enumerate(order[:25 * len(order) // 100])}

    got = resample(docs, target).collect()
    assert sorted(map(str, (tuple(r)[:4] for r in got))) == sorted(str(s[:4]) for s in scored)
    assert {r["rank"]: tuple(r)[:4] for r in got if r["rank"]} == drawn and len(drawn) > 30


def test_places_and_totals_are_exact(spark):
    rng = random.Random(5)
    rows = [(rng.choice([0.0, -1.5, 2.25, float("inf"), 1e-9]), rng.randint(-9, 9), i, rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "a double, b long, c long, n long").repartition(7)
    placed, totals = place_rows(df, ["a", "b", "c"], sums=("n",))
    got = sorted(placed.collect(), key=lambda r: r["place"])
    before = 0
    for k, (row, want) in enumerate(zip(got, sorted(rows)), 1):
        assert (row["place"], row["n_before"], tuple(row)[:4]) == (k, before, want)
        before += want[3]
    assert totals == {"n": before} and len(got) == len(rows)


def test_mix_meets_the_targets_with_whole_copies(spark, docs):
    got = mix_sources(docs).collect()
    rows = [(r["doc_id"], r["source"], len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))) for r in docs.collect()]
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((i, n) for i, _, n in rows)
    sizes, of = defaultdict(int), {(i, n): s for i, s, n in rows}
    for _, source, n in rows:
        sizes[source] += n
    taken, longest = defaultdict(int), defaultdict(int)
    for r in got:
        source = of[r["doc_id"], r["size"]]
        assert r["source_size"] == sizes[source] and r["taken"] in (0, r["size"], 2 * r["size"])
        taken[source] += r["taken"]
        longest[source] = max(longest[source], r["size"])
        assert abs(r["target"] - _targets(sizes)[source]) < 1e-6
    for source, target in _targets(sizes).items():
        assert abs(taken[source] - target) <= longest[source] / 2
    again = mix_sources(docs.repartition(3)).groupBy("doc_id", "taken").count()
    assert {tuple(r) for r in again.collect()} == {(*k, n) for k, n in Counter((r["doc_id"], r["taken"]) for r in got).items()}


def _targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, fixed, budget = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}, {}, 1.5 * sum(sizes.values())
    while True:
        unit = (budget - sum(fixed.values())) / sum(weight[s] for s in order if s not in fixed)
        over = {s: 2.0 * sizes[s] for s in order if s not in fixed and unit * weight[s] > 2 * sizes[s]}
        fixed |= over
        if not over:
            return {s: fixed.get(s, unit * weight[s]) for s in order}


def test_longer_documents_get_the_further_copy_more_often(spark):
    rows = [(i, "w " * (1 + i % 10), "s") for i in range(4000)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.5).collect()
    drawn = Counter(r["size"] for r in got if r["taken"])
    # The chance is in proportion to the size: half of the words is a rate of 1/14 per word.
    for size in range(1, 11):
        assert abs(drawn[size] / 400 - size / 14) < 0.08


def test_a_mix_of_all_sources_at_their_bound(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 0), (None, 5)], "source string, source_size long")
    assert {r["source"]: r["target"] for r in source_targets(sources, share=2.0).collect()} == {"a": 20.0, "b": 0.0, None: 10.0}


def _codes(rows, parts=16, entries=64, rounds=2):
    whole = np.array([[math.floor(256 * x) for x in v] for _, v in rows]).reshape(len(rows), parts, -1)
    books = [[list(map(int, whole[e, p])) for e in range(min(entries, len(rows)))] for p in range(parts)]

    def nearest(p, row):
        return min((sum((int(x) - y) ** 2 for x, y in zip(whole[row, p], entry)), e) for e, entry in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for row in range(len(rows)):
                members[nearest(p, row)[1]].append(whole[row, p])
            for e, found in members.items():
                books[p][e] = [int(sum(x)) // len(found) for x in zip(*found)]
    found = [[nearest(p, row) for p in range(parts)] for row in range(len(rows))]
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for (i, _), f in zip(rows, found)}, books


def test_vector_codes_equal_plain_lloyd_rounds(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.3, (160, 32)).astype(np.float32).tolist()
    vectors[100:140] = [vectors[5]] * 40  # copies: ties everywhere
    rows = list(enumerate(vectors))
    odd = [(500, None), (501, [0.5] * 31 + [None]), (502, [0.5] * 31 + [float("nan")]), (503, [float("inf")] * 32), (504, []), (505, [1.0] * 8)]
    df = spark.createDataFrame([(i, v, "x", "y") for i, v in rows + odd], "vec_id long, embedding array<float>, code string, v string")
    codes, books = compress_vectors(df.repartition(6), rounds=3)
    want, want_books = _codes(rows, rounds=3)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == want
    assert books.tolist() == want_books and codes.columns == ["vec_id", "v", "code", "error"]


def test_few_vectors_of_a_length_that_parts_do_not_divide(spark):
    df = spark.createDataFrame([(3, [1.0, 2.0, 3.0]), (1, [0.0, 0.0, 0.0]), (1, [0.0, 0.0, 0.0])], "vec_id long, embedding array<double>")
    codes, books = compress_vectors(df, parts=2)
    assert sorted(map(tuple, codes.collect())) == [(1, "0000", 0), (1, "0000", 0), (3, "0202", 0)]
    assert books.shape == (2, 3, 2)


def test_empty_tables(spark, docs, target):
    none = docs.where(F.lit(False))
    assert resample(none, target).count() == 0 and mix_sources(none).count() == 0
    assert resample(docs.where("text is null"), target.where("false")).where("rank is not null or weight != 0").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert compress_vectors(vectors)[0].columns == ["vec_id", "code", "error"] and compress_vectors(vectors)[0].count() == 0
