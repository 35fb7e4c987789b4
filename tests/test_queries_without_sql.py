"""Queries whose result SQL cannot state exactly: dictionaries and estimates."""

import pytest
from pyspark.sql import functions as F

from kgrank import catalog
from kgrank.operators import graph


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_dictionaries_are_dense_and_cover_every_key(spark, folder):
    triples = spark.read.parquet(f"{folder}/triples.parquet")
    td = catalog.triple_dictionary(spark, folder)
    assert sorted(r.triple_id for r in td.collect()) == list(range(triples.distinct().count()))
    assert td.select("s", "p", "o").distinct().count() == td.count()
    ed = catalog.entity_dictionary(spark, folder)
    n = graph.distinct_entities(triples).count()
    assert sorted(r.entity_id for r in ed.collect()) == list(range(n))


def test_encoded_incidence_is_consistent(spark, folder):
    inc = catalog.encode_incidence(spark, folder)
    rows = spark.read.parquet(f"{folder}/triples.parquet").count()
    assert inc.agg(F.sum("cnt")).first()[0] == 3 * rows
    assert inc.select("s", "p", "o", "term").distinct().count() == inc.count()
    # One id per term and per triple.
    assert inc.groupBy("term").agg(F.countDistinct("entity_id").alias("n")).filter("n > 1").count() == 0
    assert inc.groupBy("s", "p", "o").agg(F.countDistinct("triple_id").alias("n")).filter("n > 1").count() == 0


def test_approx_statistics_within_two_percent(spark, folder):
    est = catalog.approx_graph_statistics(spark, folder).first()
    exact = catalog.graph_statistics(spark, folder).first()
    assert abs(est.n_triples_est - exact.n_triples) <= 0.02 * exact.n_triples
    assert abs(est.n_entities_est - exact.n_entities) <= 0.02 * exact.n_entities


def test_heavy_hitters_within_bounds(spark, folder):
    degrees = {r.term: r.degree for r in catalog.entity_degrees(spark, folder).collect()}
    slots = sum(degrees.values())
    got = {r.term: r.degree_est for r in catalog.heavy_hitter_terms(spark, folder).collect()}
    must = {t for t, d in degrees.items() if d >= 0.01 * slots}
    assert must <= set(got)
    assert all(degrees[t] >= 0.005 * slots for t in got)
    assert all(abs(got[t] - degrees[t]) <= 0.02 * degrees[t] for t in got)


def test_quarantine_and_read_partition_the_lines(spark, folder):
    lines = spark.read.parquet(f"{folder}/nt_lines.parquet")
    valid = catalog.read_ntriples(spark, folder).count()
    bad = catalog.quarantine_invalid_lines(spark, folder).count()
    blank = lines.filter(F.col("line").rlike(r"^\s*(#.*)?$")).count()
    assert valid + bad + blank == lines.count()


def test_export_matrix_csv_round_trips(spark, folder):
    lines = [r.line for r in catalog.export_matrix_csv(spark, folder).collect()]
    cells = {(int(a), int(b)): float(c) for a, b, c in (line.split(",") for line in lines)}
    want = {(r.i, r.j): r.value for r in catalog.matrix_transpose(spark, folder).collect()}
    assert cells == {(j, i): v for (i, j), v in want.items()}


def test_graph_components_match_union_find(spark, folder):
    triples = spark.read.parquet(f"{folder}/triples.parquet").distinct().collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, p, o in triples:
        for t in (p, o):
            a, b = find(s), find(t)
            if a != b:
                parent[a] = b
    sizes, counts = {}, {}
    for t in list(parent):
        sizes[find(t)] = sizes.get(find(t), 0) + 1
    for s, _, _ in triples:
        counts[find(s)] = counts.get(find(s), 0) + 1
    want = sorted((sizes[r], counts[r]) for r in sizes)
    got = catalog.graph_components(spark, folder).collect()
    assert sorted((r.n_entities, r.n_triples) for r in got) == want
    # The walk keeps each component's share of the score equal to its share of the terms.
    assert all(abs(r.score_share - r.entity_share) <= 1e-6 for r in got)
    assert abs(sum(r.score_share for r in got) - 1.0) <= 1e-9
