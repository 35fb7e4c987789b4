"""Physical plans: pushdown, no Cartesian products, no exchange of the walk matrix."""

import re

import pytest
from pyspark.sql import functions as F

from kgrank.operators import graph, rank
from kgrank.session import scratch_path


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_scan(spark, data_dir):
    cells = spark.read.parquet(f"{data_dir}/sf0.001/matrix_cells.parquet")
    from kgrank.operators import sparse
    text = plan_text(sparse.matrix_from_cells(cells, "left"))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,left)]" in text
    assert "ReadSchema: struct<name:string,i:bigint,j:bigint,value:double>" in text


def test_walk_step_joins_without_exchanging_the_matrix(spark):
    rows = [(f"<urn:s{k % 50}>", f"<urn:p{k % 4}>", f"<urn:o{k % 40}>") for k in range(500)]
    df = spark.createDataFrame(rows, "s string, p string, o string")
    g = graph.build_walk_graph(df, scratch_path(spark, "plan"))
    hot = g.entities.filter("degree > 100").select(F.col("entity_id").alias("i"))
    assert hot.count()
    m = rank._SplitMatrix(rank.transition_matrix(g.f(), g.w()), hot, scratch_path(spark, "plan-matrix"))
    files = [f for f in m.cold.inputFiles() if "part-" in f]
    assert len(files) <= m.buckets  # one file a bucket, however many tasks wrote
    start = rank.initial_scores(spark, g.n_entities, g.n_triples).repartition(m.buckets, "i")
    s = m.save_bucketed(start, m.root + "/s0", "s")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        step = m.step(s, 0.85, g.n_entities)
        text = step._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        m.release()
    # One exchange only: the partial sums by j.  Matrix and vector are bucketed.
    assert text.count("Exchange hashpartitioning") == 1
    assert "Bucketed: true" in text


def test_walk_matrix_pairs_edges_without_a_join(spark):
    rows = [(f"<urn:s{k % 9}>", "<urn:p>", f"<urn:s{k % 4}>") for k in range(40)]
    g = graph.build_walk_graph(spark.createDataFrame(rows, "s string, p string, o string"), scratch_path(spark, "pairs"))
    p = rank.walk_matrix(g.incidence)
    text = plan_text(p)
    assert "Join" not in text and text.count("Exchange hashpartitioning") == 2
    want = {(r.i, r.j): r.value for r in rank.transition_matrix(g.f(), g.w()).collect()}
    assert {(r.i, r.j): r.value for r in p.collect()} == pytest.approx(want, rel=1e-12)
