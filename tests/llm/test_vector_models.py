"""Vector codes and whitening against plain versions, on vectors made for the test."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from kgrank.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code int, x string, component int"


def table(spark, vectors, labels=None):
    rows = [(k, v, (labels or {}).get(k), 1, "x", 2) for k, v in vectors.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(8)
    found = {3 * k: [rng.choice((-0.5, 0.25, 0.1, rng.gauss(0, 0.3))) for _ in range(12)] for k in range(300)}
    for k in range(80):  # one vector many times, and ties
        found[5000 + k] = found[30]
        found[6000 + k] = [0.5 * (k % 2)] * 12
    odd = [None, [None] + [0.1] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [-0.0] * 12]
    return {k: [float(np.float32(x)) if x is not None else None for x in v] if v else v
            for k, v in (found | {7000 + k: v for k, v in enumerate(odd)}).items()}


def whole(vectors, scale):
    return {k: [math.floor(x * scale) for x in v] for k, v in sorted(vectors.items())
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}


def plain_codes(kept, parts, entries, turns):
    cut = {k: [tuple(v[i * len(v) // parts:(i + 1) * len(v) // parts]) for i in range(parts)] for k, v in kept.items()}
    books = [[c[i] for c in list(cut.values())[:entries]] for i in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(turns):
        for i in range(parts):
            own = defaultdict(list)
            for c in cut.values():
                own[near(c[i], books[i])[1]].append(c[i])
            for k, members in own.items():
                books[i][k] = tuple(sum(x) // len(members) for x in zip(*members, strict=True))
    found = {k: [near(c[i], books[i]) for i in range(parts)] for k, c in cut.items()}
    return {k: (bytes(e for _, e in f), sum(d for d, _ in f)) for k, f in found.items()}, books


@pytest.mark.parametrize("parts, entries, turns", [(4, 16, 3), (3, 256, 2), (4, 250, 4)])
def test_codes_match_plain_version(spark, vectors, parts, entries, turns):
    labels = {k: None if k % 4 == 0 else k % 3 for k in vectors}
    want, books = plain_codes(whole(vectors, 1024), parts, entries, turns)
    rows, found = vector_codes.compress(table(spark, vectors, labels), parts, entries, turns)
    got = {r.vec_id: r for r in rows.collect()}
    assert found.tolist() == [[list(e) for e in book] for book in books]
    assert {k: (bytes(r.code), r.error) for k, r in got.items()} == want
    sums = defaultdict(int)
    for k, (_, error) in want.items():
        sums[labels[k]] += error
    assert {k: r.label_error for k, r in got.items()} == {k: sums[labels[k]] for k in want}


def test_odd_vector_tables(spark):
    empty = table(spark, {1: None})
    assert vector_codes.compress(empty)[0].collect() == [] and whitening.whiten(empty).collect() == []
    same = table(spark, {k: [0.5] * 4 for k in range(3)})
    assert {r.error for r in vector_codes.compress(same)[0].collect()} == {0}
    assert whitening.whiten(same).collect() == []
    with pytest.raises(Exception, match="different lengths|components"):
        vector_codes.compress(table(spark, {1: [0.5] * 4, 2: [0.5] * 8}))[0].collect()
    with pytest.raises(ValueError, match="do not divide"):
        vector_codes.compress(table(spark, {1: [0.5] * 5}))


def test_whitening_matches_plain_version(spark, vectors):
    x = {k: np.array(v, float) for k, v in whole(vectors, 256).items()}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, total, mean = len(fit), fit.sum(0), fit.mean(0)
    covariance = (fit - mean).T @ (fit - mean) / n
    values, axes = np.linalg.eigh(covariance)
    got = whitening.whiten(table(spark, vectors)).collect()
    assert {(r.vec_id, r.component) for r in got} == {(k, c) for k in x for c in (1, 2, 3, 4)}
    for r in got:
        want = (x[r.vec_id] - mean) @ axes[:, -r.component] / math.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-10)
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], total, strict=True))
        assert r.n == n and r.identity_error < 1e-9


@pytest.mark.parametrize("spectrum", [
    [5, 4, 3, 2, 1, 0.5], [3, 3, 3, 3, 1, 1], [1, 0, 0, 0, 0], [2, 2 - 1e-13, 1, 1e-5, 0], [7], [4, 1], [1e12, 1e3, 1e-9, 0]])
def test_components_of_known_spectra(spectrum):
    rng = np.random.default_rng(len(spectrum))
    basis = np.linalg.qr(rng.normal(size=(len(spectrum),) * 2))[0]
    matrix = basis @ np.diag(spectrum) @ basis.T
    values, vectors = whitening.principal_components((matrix + matrix.T) / 2, 4)
    want = [v for v in spectrum[:4] if v > 1e-10 * spectrum[0]]
    assert values == pytest.approx(want, rel=1e-4) and values[0] == pytest.approx(want[0], rel=1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(len(want))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * spectrum[0]


def test_large_deviations_are_exact_or_null():
    rows = np.array([[2**20, -5], [0, 1]])
    assert whitening._squared_deviations(rows, 2**9, [3, 4]) == [(2**29 - 3) ** 2 + (5 * 2**9 + 4) ** 2, 9 + (2**9 - 4) ** 2]
    assert whitening._squared_deviations(rows, 2**13, [3, 4]) == [None, 9 + (2**13 - 4) ** 2]
