"""Duplicate finding against brute force, on texts and vectors made for the test."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kgrank.llm import exact_copies, near_copies, near_vectors, words

WORDS = [f"w{k}" for k in range(4000)]


def components(ids, links):
    parent = {k: k for k in ids}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {k: top(k) for k in ids}


def shingle_set(text, size):
    found = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} or ({tuple(found)} if found else set())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    rows = {}
    for family in range(12):
        base = rng.choices(WORDS, k=rng.choice((30, 120, 400)))
        for _ in range(rng.choice((2, 5, 25))):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows[len(rows)] = " ".join(copy)
    odd = [None, "", " \n\t ", "two words", "Two  WORDS", "two words", "É é", "x" * 50_000, "a b c", "A\nB\tC",
           " ".join(WORDS * 20)]
    return rows | {len(rows) + k: text for k, text in enumerate(odd)}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_copies_match_brute_force(spark, texts, size, percent):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], "doc_id long, text string, n string, id int")
    sets = {k: shingle_set(t, size) for k, t in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components(texts, links)
    got = {r.doc_id: r for r in near_copies.near_copies(docs, size, percent).collect()}
    assert {k: r.component_id for k, r in got.items()} == want
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    assert all(r.kept == (k == want[k]) for k, r in got.items())


def test_near_copies_in_small_blocks(spark, texts, monkeypatch):
    """Buckets split into many blocks lose no link, and one outsider doesn't multiply the others."""
    monkeypatch.setattr(near_copies, "BLOCK", 300)
    monkeypatch.setattr(near_copies, "LEAST", 1)
    test_near_copies_match_brute_force(spark, texts, 3, 85)


def test_links_between_parts_of_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 50)
    monkeypatch.setattr(near_copies, "LEAST", 1)
    rng = random.Random(8)
    sets = {k: set(range(20)) - {rng.randrange(20)} for k in range(30)} | {30: set(range(4)), 31: set(range(100, 120))}
    sets |= {32: sets[31] - {100}}
    part = {k: 0 if k < 20 else k for k in sets}  # the first twenty are linked already
    shared = spark.createDataFrame([(k, len(s), 1, len(sets)) for k, s in sets.items()], "id long, n long, band long, size long")
    parts = spark.createDataFrame([(k, 0) for k in range(20)], "node long, component long")
    full = spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()], "id long, members array<long>")
    got = {(r.a, r.b) for r in near_copies._rest_of_buckets(shared, parts, full, 80).collect()}
    near = {(a, b) for a in sets for b in sets if a != b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    links = [(part[a], part[b]) for a, b in near if part[a] != part[b]]
    assert got <= near
    assert components(set(part.values()), [(part[a], part[b]) for a, b in got]) == components(set(part.values()), links)


def test_near_copies_of_an_empty_table_and_of_repeated_rows(spark):
    assert near_copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (3, "a b c d e f")]
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == \
        [(0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (3, 1, False)]


def test_word_hashes_do_not_depend_on_pieces(monkeypatch):
    text = " ".join(WORDS) + "  " + "y" * 5000 + "\n" + " ".join(WORDS)
    whole = words.word_hashes(text)
    monkeypatch.setattr(words, "_PIECE", 1000)
    assert (words.word_hashes(text) == whole).all() and len(whole) == 2 * len(WORDS) + 1


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(0, 2**63, 2000, dtype=np.uint64) for _ in range(2))
    union = near_copies.registers(np.concatenate((a, b)))
    assert (union == np.maximum(near_copies.registers(a), near_copies.registers(b))).all()
    for share in (0.2, 0.5, 0.9):
        same = int(2000 * 2 * share / (1 + share))
        c = np.concatenate((a[:same], b[same:]))
        found = near_copies.likely_similarity(near_copies.registers(a)[None], near_copies.registers(c)[None],
                                              np.array([2000.0]), np.array([2000.0]))[0]
        assert abs(found - share) < 0.17


def test_exact_copies(spark):
    long = " ".join(WORDS)
    rows = [(5, long), (2, long.replace(" ", " \n ")), (9, long + "!"), (4, None), (3, ""), (7, " "), (8, "a  b"),
            (1, "a b"), (6, "a b "), (6, "a b ")]
    docs = spark.createDataFrame([(k, t, k) for k, t in rows], "doc_id long, text string, kept long")
    got = exact_copies.copy_groups(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == [
        (1, 1, 2, True), (2, 2, 2, True), (3, 3, 2, True), (4, 3, 2, False), (5, 2, 2, False), (6, 6, 2, True),
        (6, 6, 2, True), (7, 7, 1, True), (8, 1, 2, False), (9, 9, 1, True)]
    assert sorted(r.doc_id for r in exact_copies.drop_copies(docs).collect()) == [1, 2, 3, 6, 7, 9]
    assert exact_copies.drop_copies(docs).columns == docs.columns
    assert exact_copies.copy_groups(docs.limit(0)).count() == 0


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 16)  # so that buckets are split
    rng = np.random.default_rng(2)
    rows = [list(map(float, c + rng.normal(0, 0.1, 32))) for c in rng.normal(size=(8, 32)) for _ in range(40)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame([(k, v, 1) for k, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, n int")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    pair = len(rows) + 6
    links = [(int(a), int(b)) for a, b in np.argwhere(np.triu(near, 1))] + [(pair, pair + 1)]
    count = np.append(near.sum(1) - 1, [0] * 6 + [1, 1])
    got = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}
    assert all(got[k].n_links <= count[k] for k in got)
    assert sum(r.n_links for r in got.values()) >= 0.95 * count.sum()
    assert {k: r.component_id for k, r in got.items()} == components(range(len(count)), links)
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_near_copies_drop_rows_and_not_ids(spark):
    text, clean, own = (" ".join(f"{word}{k}" for k in range(200)) for word in ("told", "clean", "own"))
    rows = [(1, text), (2, text + " a"), (2, clean), (1, own), (None, text + " b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.text for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(kept) == 3 and {clean, own} < set(kept)


def test_very_many_equal_vectors(spark):
    copies = F.array(*map(F.lit, (0.5, -1.0, 2.0)))
    table = spark.range(100_000).select(F.col("id").alias("vec_id"), copies.alias("embedding")).unionByName(
        spark.createDataFrame([(-7, [0.5, -1.0, 2.01]), (5, [0.5, -1.0, 2.0]), (-9, [1.0, 0.0, 0.0]), (None, [1.0, 0.0, 0.0])],
                              "vec_id long, embedding array<double>"))
    got = {tuple(r) for r in near_vectors.near_vectors(table).select("n_links", "component_id").distinct().collect()}
    assert got == {(100_001, -7), (0, -9), (0, None)}
