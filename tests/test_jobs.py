"""The three jobs run file to file, each from stored output alone."""

import os

import pytest

from small_graphs import graph_rows
from kgrank.plans import jobs
from kgrank.sources import ntriples

TINY = "apb apc bpc cqd are dpf grh"


@pytest.fixture()
def source(spark, tmp_folder):
    path = os.path.join(tmp_folder, "source")
    lines = [f"{s} {p} {o} ." for s, p, o in graph_rows(TINY)] + ["# a comment", "", "<urn:bad> ."]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(2).write.text(path)
    return path


def test_mode_is_checked_before_reading(spark, tmp_folder):
    with pytest.raises(ValueError):
        jobs.filter_job(spark, os.path.join(tmp_folder, "missing"), "Triples")


def test_generate_refuses_to_overwrite(spark, tmp_folder, source):
    work = os.path.join(tmp_folder, "work")
    jobs.generate_walk_matrices(spark, source, work)
    with pytest.raises(Exception):
        jobs.generate_walk_matrices(spark, source, work)


def test_pipeline_restarts_from_stored_stages(spark, tmp_folder, source):
    work = os.path.join(tmp_folder, "work")
    jobs.generate_walk_matrices(spark, source, work)
    # The first stage is stored; the pipeline continues from it.
    outputs = jobs.rank_and_trim(spark, source, work)
    first = {m: sorted(map(tuple, ntriples.read_ntriples(spark, p).collect())) for m, p in outputs.items()}
    again = jobs.rank_and_trim(spark, source, work)
    assert {m: sorted(map(tuple, ntriples.read_ntriples(spark, p).collect())) for m, p in again.items()} == first
    assert set(first["NODES"]) == set(first["PREDICATES"]) | set(first["NON_PREDICATES"])
