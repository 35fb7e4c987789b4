"""Invariants of the encoding and the walk, checked against a dense NumPy model."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kgrank.operators import graph, rank
from kgrank.operators.dictionary import read_dense_ids, write_dense_ids
from kgrank.operators.skew import lookup_join
from kgrank.session import scratch_path


def numpy_walk(rows, d=0.85, eps=0.001, max_iter=1000):
    """Dense model of the walk straight from its definition."""
    triples = sorted(set(rows))
    terms = sorted({t for r in rows for t in r})
    ti = {t: k for k, t in enumerate(triples)}
    ei = {e: k for k, e in enumerate(terms)}
    c = np.zeros((len(triples), len(terms)))
    for r in rows:
        for term in r:
            c[ti[r], ei[term]] += 1
    w = c / c.sum(axis=1, keepdims=True)
    f = (c / c.sum(axis=0, keepdims=True)).T
    p = f @ w
    n, t = len(terms), len(triples)
    s = np.full(n, t / (n * (t + n)))
    k = 0
    while True:
        nxt = d * p.T @ s + (1 - d) / n
        k += 1
        dist = np.sqrt(((nxt - s) ** 2).sum())
        s = nxt
        if dist <= eps or k >= max_iter:
            break
    return dict(zip(terms, s)), dict(zip(triples, f.T @ s)), k


term = st.sampled_from([f"<urn:{c}>" for c in "abcdefg"] + ['"x"', '"x"@en', "_:b"])
pred = st.sampled_from(["<urn:p>", "<urn:q>", "<urn:a>"])
graphs = st.lists(st.tuples(term, pred, term), min_size=1, max_size=14)


@settings(max_examples=6, deadline=None)
@given(graphs)
def test_walk_matches_numpy_model(spark, rows):
    df = spark.createDataFrame(rows, "s string, p string, o string")
    r = rank.rank_graph(graph.build_walk_graph(df, scratch_path(spark, "prop")))
    ent, tri, steps = numpy_walk(rows)
    assert r.result.steps == steps
    got = {x.term: x.score for x in r.term_scores().collect()}
    assert got == pytest.approx(ent, rel=1e-9, abs=1e-14)
    got_t = {(x.s, x.p, x.o): x.score for x in r.triple_term_scores().collect()}
    assert got_t == pytest.approx(tri, rel=1e-9, abs=1e-14)
    n, t = len(ent), len(tri)
    assert sum(got.values()) == pytest.approx(1 - 0.85 ** steps * n / (n + t), abs=1e-12)


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(f"<urn:s{k % 23}>", f"<urn:p{k % 3}>", f"<urn:o{k % 17}>") for k in range(300)]
    base = spark.createDataFrame(rows, "s string, p string, o string")
    scores = []
    for parts in (1, 7):
        df = base.repartition(parts)
        r = rank.rank_graph(graph.build_walk_graph(df, scratch_path(spark, "parts")))
        scores.append({x.term: x.score for x in r.term_scores().collect()})
    assert scores[0] == pytest.approx(scores[1], rel=1e-12)


def test_dense_ids_are_dense_unique_and_stable(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1009).cast("string").alias("term")).distinct()
    path = scratch_path(spark, "ids")
    write_dense_ids(df, path)
    first = {r.term: r.entity_id for r in read_dense_ids(spark, path, "entity_id").collect()}
    second = {r.term: r.entity_id for r in read_dense_ids(spark, path, "entity_id").collect()}
    assert first == second
    assert sorted(first.values()) == list(range(1000))


def test_lookup_join_with_hot_keys_equals_plain_join(spark):
    big = spark.createDataFrame([(k % 5 if k % 3 else 0, k) for k in range(200)], "key long, v long")
    small = spark.createDataFrame([(k, f"n{k}") for k in range(4)], "key long, name string")
    hot = spark.createDataFrame([(0,), (9,)], "key long")
    plain = sorted(map(tuple, big.join(small, "key").select("key", "v", "name").collect()))
    split = sorted(map(tuple, lookup_join(big, small, "key", hot).select("key", "v", "name").collect()))
    assert plain == split
    semi = sorted(map(tuple, lookup_join(big, small, "key", hot, how="left_semi").collect()))
    assert semi == sorted(map(tuple, big.join(small, "key", "left_semi").collect()))


def test_hub_heavy_graph_matches_model(spark):
    """A predicate and a class that fill most positions are split off as hubs."""
    rows = [(f"<urn:e{k}>", "<urn:kindOf>", "<urn:Class>") for k in range(60)]
    rows += [(f"<urn:e{k}>", "<urn:knows>", f"<urn:e{(k * 7) % 60}>") for k in range(20)]
    df = spark.createDataFrame(rows, "s string, p string, o string")
    g = graph.build_walk_graph(df, scratch_path(spark, "hubs"))
    assert g.hot_entities().count() >= 1
    r = rank.rank_graph(g)
    ent, _, steps = numpy_walk(rows)
    assert r.result.steps == steps
    assert {x.term: x.score for x in r.term_scores().collect()} == pytest.approx(ent, rel=1e-9)


def test_resume_after_stop_gives_the_uninterrupted_result(spark):
    rows = [(f"<urn:s{k % 11}>", f"<urn:p{k % 2}>", f"<urn:o{k % 5}>") for k in range(60)]
    df = spark.createDataFrame(rows, "s string, p string, o string")
    g = graph.build_walk_graph(df, scratch_path(spark, "resume"))
    whole = rank.rank_graph(g)
    state = scratch_path(spark, "resume-state")
    part = rank.rank_graph(g, state_dir=state, stop_after=2)
    assert part.result.steps == 2
    rest = rank.rank_graph(g, state_dir=state)
    assert rest.result.steps == whole.result.steps
    a = {x.i: x.value for x in whole.result.scores.collect()}
    b = {x.i: x.value for x in rest.result.scores.collect()}
    assert a == pytest.approx(b, rel=1e-12)


def test_walk_with_forced_hub_rows_matches_model(spark):
    """Rows of P for the given hub ids are joined by broadcast; results must not change."""
    rows = [(f"<urn:e{k}>", "<urn:kindOf>", "<urn:Class>") for k in range(40)]
    rows += [(f"<urn:e{k}>", "<urn:knows>", f"<urn:e{(k * 3) % 40}>") for k in range(25)]
    df = spark.createDataFrame(rows, "s string, p string, o string")
    g = graph.build_walk_graph(df, scratch_path(spark, "forced-hubs"))
    hubs = g.entities.filter(F.col("degree") >= 20).select(F.col("entity_id").alias("i"))
    assert hubs.count() >= 2
    r = rank.rank_entities(rank.walk_matrix(g.incidence), g.n_entities, g.n_triples, hubs)
    ent, _, steps = numpy_walk(rows)
    assert r.steps == steps
    names = {x.entity_id: x.term for x in g.entities.collect()}
    got = {names[x.i]: x.value for x in r.scores.collect()}
    assert got == pytest.approx(ent, rel=1e-9)
