"""Streaming jobs over a landing folder that the test fills in two rounds."""

import os

import pytest
from pyspark.sql import functions as F

from kgrank.operators import graph
from kgrank.operators.graph import build_walk_graph
from kgrank.operators.rank import rank_graph
from kgrank.session import scratch_path
from kgrank.sources import ntriples
from kgrank.streaming import jobs

SCHEMA = "file_name string, line_no long, line string, arrived_at timestamp"

LINES = [
    "<urn:a> <urn:p> <urn:b> .",
    "<urn:a> <urn:p> <urn:c> .",
    "# comment",
    "<urn:b> <urn:p> <urn:c> .",
    "<urn:a> <urn:p> <urn:b> .",
    "not a triple",
    '<urn:c> <urn:q> "\\u0041" .',
    '<urn:c> <urn:q> "A" .',
]


def land(spark, folder, batch, lines):
    rows = [(f"f{batch}", k + 1, line, None) for k, line in enumerate(lines)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch-{batch}"))


def stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder + "/*")


def run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


@pytest.fixture()
def paths(tmp_folder):
    return {k: os.path.join(tmp_folder, k) for k in ("landing", "out", "bad", "cp", "t", "e")}


def expected_triples(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    return ntriples.parse_lines(df, skip_invalid=True)


def test_ingest_is_exactly_once_across_restart(spark, paths):
    land(spark, paths["landing"], 0, LINES[:4])
    run(jobs.ingest_ntriples(stream(spark, paths["landing"]), paths["out"], paths["bad"], paths["cp"]))
    land(spark, paths["landing"], 1, LINES[4:])
    run(jobs.ingest_ntriples(stream(spark, paths["landing"]), paths["out"], paths["bad"], paths["cp"]))
    # A third start with nothing new must not repeat rows.
    run(jobs.ingest_ntriples(stream(spark, paths["landing"]), paths["out"], paths["bad"], paths["cp"]))
    got = sorted(tuple(r) for r in spark.read.parquet(paths["out"]).select("s", "p", "o").collect())
    assert got == sorted(tuple(r) for r in expected_triples(spark).collect())
    assert [r.line for r in spark.read.parquet(paths["bad"]).collect()] == ["not a triple"]


def test_counts_and_degrees_match_batch_results(spark, paths):
    for b, part in enumerate((LINES[:4], LINES[4:])):
        land(spark, paths["landing"], b, part)
        run(jobs.distinct_graph_parts(stream(spark, paths["landing"]), paths["t"], paths["e"], paths["cp"] + "/c"))
        run(jobs.running_term_degrees(stream(spark, paths["landing"]), paths["out"], paths["cp"] + "/d"))
    counts = jobs.read_graph_counts(spark, paths["t"], paths["e"]).first()
    triples = expected_triples(spark)
    assert counts.n_triples == triples.distinct().count()
    assert counts.n_entities == graph.distinct_entities(triples).count()
    got = {r.term: r.degree for r in jobs.read_term_degrees(spark, paths["out"]).collect()}
    want = {r.term: r.degree for r in graph.entity_degrees(triples).collect()}
    assert got == want


def batch_scores(spark, triples):
    return rank_graph(build_walk_graph(triples, scratch_path(spark, "batch"))).term_scores()


def test_half_written_batch_is_not_counted(spark, paths):
    one = spark.createDataFrame([("<urn:a>", 2)], "term string, degree long")
    # A killed run left part of batch 0, without its success mark.
    one.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{paths['out']}/batch_id=00000000/attempt=left")
    assert jobs.read_term_degrees(spark, paths["out"]).count() == 0
    assert jobs.write_batch_once(one, paths["out"], 0)
    assert not jobs.write_batch_once(one, paths["out"], 0)
    assert [tuple(r) for r in jobs.read_batches(spark, paths["out"], "term string, degree long").collect()] \
        == [("<urn:a>", 2)]


def test_rerank_covers_every_term_seen(spark, paths):
    land(spark, paths["landing"], 0, LINES[:4])
    run(jobs.rerank_on_arrival(stream(spark, paths["landing"]), paths["t"], paths["out"], paths["cp"]))
    first = {r.term for r in jobs.read_latest_scores(spark, paths["out"]).collect()}
    assert first == {"<urn:a>", "<urn:b>", "<urn:c>", "<urn:p>"}
    land(spark, paths["landing"], 1, LINES[4:])
    run(jobs.rerank_on_arrival(stream(spark, paths["landing"]), paths["t"], paths["out"], paths["cp"]))
    final = {r.term: r.score for r in jobs.read_latest_scores(spark, paths["out"]).collect()}
    batch = {r.term: r.score for r in batch_scores(spark, expected_triples(spark)).collect()}
    assert final == pytest.approx(batch, rel=1e-12)
    assert spark.read.parquet(paths["out"]).select(F.max("batch_id")).first()[0] >= 1
