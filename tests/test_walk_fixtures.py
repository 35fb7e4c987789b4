"""Golden values for small graphs, computed from the walk's definition."""

import pytest
from pyspark.sql import functions as F

from small_graphs import graph_rows, short
from kgrank.operators import graph, rank
from kgrank.session import scratch_path

GRAPHS = {
    "tiny": ("apb apc bpc cqd are dpf grh", 7, 11, 23, 0.985453601817),
    "repeat": ("apb apb bpb bqc", 3, 5, 25, 0.989251368842),
    "deduped": ("apb bpb bqc", 3, 5, 26, 0.990863663516),
    "ring": ("apb bpc cpa", 3, 4, 25, 0.990172680084),
    "single": ("apb", 1, 3, 27, 0.990680936786),
}

ENTITY_SCORES = {
    "tiny": dict(a=0.126172848751, b=0.081914089533, c=0.121047756783, d=0.091593213334,
                 e=0.057583625368, f=0.052287421868, g=0.067730510665, h=0.067730510665,
                 p=0.154773697348, q=0.052942155103, r=0.111677772397),
    "repeat": dict(a=0.158977998341, b=0.372845483179, c=0.117677431042, p=0.222073025239,
                   q=0.117677431042),
    "deduped": dict(a=0.121605825162, b=0.395449753447, c=0.133520197069, p=0.206767690770,
                    q=0.133520197069),
    "ring": dict(a=0.224205040019, b=0.224205040019, c=0.224205040019, p=0.317557560028),
    "single": dict(a=0.330226978929, b=0.330226978929, p=0.330226978929),
}

TRIPLE_SCORES = {
    "tiny": dict(apb=0.121708085354, apc=0.121100292848, are=0.155480127818, bpc=0.119999721364,
                 cqd=0.139088014031, dpf=0.136777452872, grh=0.191299907530),
    "repeat": dict(apb=0.456164875104, bpb=0.223162535018, bqc=0.309923958720),
    "deduped": dict(apb=0.323852108909, bpb=0.301108722108, bqc=0.365902832499),
    "ring": dict(apb=0.330057560028, bpc=0.330057560028, cpa=0.330057560028),
    "single": dict(apb=0.990680936786),
}

ALL = None
MODES_EXPECTED = {
    "tiny": {"TRIPLES": "are grh", "NODES": ALL, "PREDICATES": "apb apc are bpc dpf grh",
             "NON_PREDICATES": "apb apc are bpc cqd dpf"},
    "repeat": {"TRIPLES": "apb", "NODES": ALL, "PREDICATES": "apb bpb", "NON_PREDICATES": ALL},
    "deduped": {"TRIPLES": "bqc", "NODES": ALL, "PREDICATES": "apb bpb", "NON_PREDICATES": ALL},
    "ring": {"TRIPLES": "", "NODES": ALL, "PREDICATES": ALL, "NON_PREDICATES": ""},
    "single": {"TRIPLES": "", "NODES": "", "PREDICATES": "", "NON_PREDICATES": ""},
}


@pytest.fixture(scope="module")
def ranked(spark):
    out = {}
    for name, (spec, *_rest) in GRAPHS.items():
        df = spark.createDataFrame(graph_rows(spec), "s string, p string, o string")
        g = graph.build_walk_graph(df, scratch_path(spark, f"fixture-{name}"))
        out[name] = rank.rank_graph(g)
    return out


@pytest.mark.parametrize("name", list(GRAPHS))
def test_sizes_steps_and_total(ranked, name):
    spec, t, n, steps, total = GRAPHS[name]
    r = ranked[name]
    assert (r.graph.n_triples, r.graph.n_entities) == (t, n)
    assert r.result.steps == steps
    scores = r.term_scores().collect()
    assert sum(x.score for x in scores) == pytest.approx(total, abs=1e-11)
    # Law: after k steps the scores sum to 1 - d^k N / (N + T).
    assert sum(x.score for x in scores) == pytest.approx(1 - 0.85 ** steps * n / (n + t), abs=1e-12)


@pytest.mark.parametrize("name", list(GRAPHS))
def test_entity_scores(ranked, name):
    got = {row.term[5]: row.score for row in ranked[name].term_scores().collect()}
    assert got == pytest.approx(ENTITY_SCORES[name], abs=1e-11)


@pytest.mark.parametrize("name", list(GRAPHS))
def test_triple_scores(ranked, name):
    got = {short(row[:3]): row.score for row in ranked[name].triple_term_scores().collect()}
    assert got == pytest.approx(TRIPLE_SCORES[name], abs=1e-11)
    assert sum(got.values()) == pytest.approx(sum(ENTITY_SCORES[name].values()), abs=1e-11)


def test_repeat_cells_of_w_and_f(ranked):
    g = ranked["repeat"].graph
    terms = {r.entity_id: r.term[5] for r in g.entities.collect()}
    triples = {r.triple_id: short((r.s, r.p, r.o)) for r in g.triples.collect()}
    w = {(triples[r.i], terms[r.j]): r.value for r in g.w().collect()}
    f = {(terms[r.i], triples[r.j]): r.value for r in g.f().collect()}
    assert w[("bpb", "b")] == pytest.approx(2 / 3, abs=1e-15)
    assert w[("apb", "a")] == pytest.approx(1 / 3, abs=1e-15)
    assert f[("b", "apb")] == pytest.approx(2 / 5, abs=1e-15)
    assert f[("b", "bpb")] == pytest.approx(2 / 5, abs=1e-15)
    assert f[("b", "bqc")] == pytest.approx(1 / 5, abs=1e-15)


def test_rows_of_w_f_and_p_sum_to_one(ranked):
    g = ranked["tiny"].graph
    for m in (g.w(), g.f(), rank.transition_matrix(g.f(), g.w())):
        sums = m.groupBy("i").agg(F.sum("value").alias("t")).collect()
        assert all(abs(x.t - 1) < 1e-12 for x in sums)
