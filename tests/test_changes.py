"""Scores that follow changes against the fixed point of the changed graph."""

import random

import numpy as np
import pytest

from kgrank.operators import changes
from kgrank.session import scratch_path
from small_graphs import iri


def fixed_point(rows):
    terms = sorted({t for row in rows for t in row})
    at = {t: k for k, t in enumerate(terms)}
    held = np.zeros((len(rows), len(terms)))
    for k, row in enumerate(rows):
        for t in row:
            held[k, at[t]] += 1
    walk = (held.T / held.sum(0)[:, None]) @ (held / 3)
    scores = np.linalg.solve(np.eye(len(terms)) - 0.85 * walk.T, np.full(len(terms), 0.15 / len(terms)))
    return dict(zip(terms, scores, strict=True))


def frame(spark, rows):
    return spark.createDataFrame(rows, "s string, p string, o string")


def check(got, rows):
    want, got = fixed_point(rows), {r.term: r.score for r in got.collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[t] / want[t] - 1) for t in want) < 0.01


def test_scores_follow_a_series_of_changes(spark):
    rng = random.Random(3)

    def some(n, names):
        return [(iri(rng.choice(names)), iri(rng.choice("pq")), iri(rng.choice([*names, "hub", "hub"]))) for _ in range(n)]

    first, second = some(150, [f"a{k}" for k in range(60)]), some(20, [f"b{k}" for k in range(9)] + ["a1", "a2"])
    lonely, self_link = [(iri("x"), iri("y"), iri("z"))], [(iri("w"), iri("p"), iri("w"))] * 3
    state = scratch_path(spark, "scores")
    check(changes.start_scores(frame(spark, first + lonely + first[:9]), state), first + lonely + first[:9])
    got = changes.change_scores(state, frame(spark, second + self_link), frame(spark, lonely + first[:30]))
    check(got, first[30:] + first[:9] + second + self_link)
    got = changes.change_scores(state, frame(spark, lonely), frame(spark, second))  # a withdrawn term comes back
    check(got, first[30:] + first[:9] + self_link + lonely)
    check(changes.read_scores(spark, state), first[30:] + first[:9] + self_link + lonely)
    with pytest.raises(FileExistsError):
        changes.start_scores(frame(spark, first), state)


def test_changes_from_and_to_an_empty_graph(spark):
    rows, none = [(iri("a"), iri("p"), iri("b"))] * 2, frame(spark, [])
    state = scratch_path(spark, "scores")
    assert changes.start_scores(none, state).collect() == []
    check(changes.change_scores(state, frame(spark, rows), none), rows)
    assert changes.change_scores(state, none, frame(spark, rows)).collect() == []
