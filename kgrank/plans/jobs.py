"""The three batch jobs and the pipeline that chains them.

Jobs talk only through files under one work folder, so each can run as its
own Spark application:

======================  ==========================================  ===========
folder                  content                                     written by
======================  ==========================================  ===========
``graph/triples``       triple dictionary (dense ids)               generate
``graph/entities``      term dictionary (dense ids, degrees)        generate
``graph/incidence``     triple-term edges with W and F cells        generate
``matrices/w``, ``f``   W (triple x term) and F (term x triple)     generate
``matrices/*_readable`` the same as headerless ``i,j,value`` lines  generate
``statistics``          counts and timings, one JSON line           generate
``dist/s_n``, ``s_t``   term and triple scores by id                rank
``dist/report``         step count and last distance                rank
``filter/<mode>``       kept triples as N-Triples text              filter
======================  ==========================================  ===========
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.operators.dictionary import read_dense_ids
from kgrank.operators.extract import MODES, above_mean_vector, check_mode
from kgrank.operators.graph import build_walk_graph, hub_terms
from kgrank.operators.rank import rank_entities, rank_triples, transition_matrix
from kgrank.operators.skew import hot_threshold, lookup_join
from kgrank.operators.sparse import matrix_shape
from kgrank.session import path_exists, shuffle_partitions
from kgrank.sources.ntriples import read_ntriples, write_ntriples
from kgrank.sources.storage import export_matrix_csv, read_report, save_table, write_report

MODE_FOLDERS = {"TRIPLES": "triples", "NODES": "nodes", "PREDICATES": "predicates",
                "NON_PREDICATES": "non-predicates"}


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def generate_walk_matrices(spark: SparkSession, source: str | list[str], workdir: str,
                           skip_invalid: bool = True, overwrite: bool = False) -> DataFrame:
    """Job 1: N-Triples files -> dictionaries, W, F, their CSV copies, statistics.

    Returns the statistics as one row
    ``(n_triples, n_entities, parse_seconds, matrix_seconds)``.
    """
    t0 = time.time()
    triples = read_ntriples(spark, source, skip_invalid=skip_invalid)
    graph = build_walk_graph(triples, f"{workdir}/graph", _mode(overwrite))
    t1 = time.time()
    save_table(graph.w(), f"{workdir}/matrices/w", overwrite)
    save_table(graph.f(), f"{workdir}/matrices/f", overwrite)
    export_matrix_csv(spark.read.parquet(f"{workdir}/matrices/w"), f"{workdir}/matrices/w_readable", overwrite)
    export_matrix_csv(spark.read.parquet(f"{workdir}/matrices/f"), f"{workdir}/matrices/f_readable", overwrite)
    t2 = time.time()
    stats = {"n_triples": graph.n_triples, "n_entities": graph.n_entities,
             "parse_seconds": int(t1 - t0), "matrix_seconds": int(t2 - t1)}
    write_report(spark, stats, f"{workdir}/statistics", overwrite)
    return statistics_frame(spark, stats)


def statistics_frame(spark: SparkSession, stats: dict) -> DataFrame:
    return spark.createDataFrame(
        [(stats["n_triples"], stats["n_entities"], stats["parse_seconds"], stats["matrix_seconds"])],
        "n_triples long, n_entities long, parse_seconds long, matrix_seconds long")


@dataclass
class RankReport:
    steps: int
    distance: float


def rank_walk_matrices(spark: SparkSession, workdir: str, d: float = 0.85, epsilon: float = 0.001,
                       max_iter: int = 1000, overwrite: bool = False) -> RankReport:
    """Job 2: stored W and F -> stored term and triple scores.

    Reads ``matrices/w`` and ``matrices/f`` alone.  ``N`` and ``T`` are the
    shape of F (dense ids make the largest index plus one the count).
    """
    w = spark.read.parquet(f"{workdir}/matrices/w")
    f = spark.read.parquet(f"{workdir}/matrices/f")
    shape = matrix_shape(f).first()
    n_entities, n_triples = int(shape["n_rows"] or 0), int(shape["n_cols"] or 0)
    parts = shuffle_partitions(spark)
    per_entity = f.groupBy("i").agg(F.count(F.lit(1)).alias("n"))
    # Hub terms: rows of F (and so of P) long enough to overfill a partition.
    hot_f = per_entity.filter(F.col("n") >= hot_threshold(3 * n_triples, parts)).select("i")
    hot_p = per_entity.filter(3 * F.col("n") >= hot_threshold(n_entities + 6 * n_triples, parts)).select("i")
    if n_entities:
        result = rank_entities(transition_matrix(f, w), n_entities, n_triples, hot_p, d, epsilon, max_iter)
        scores = result.scores
    else:
        result, scores = RankReport(0, 0.0), spark.createDataFrame([], "i long, value double")
    save_table(scores, f"{workdir}/dist/s_n", overwrite)
    s_n = spark.read.parquet(f"{workdir}/dist/s_n")
    save_table(rank_triples(f, s_n, hot_f), f"{workdir}/dist/s_t", overwrite)
    write_report(spark, {"steps": result.steps, "distance": result.distance}, f"{workdir}/dist/report", overwrite)
    return RankReport(result.steps, result.distance)


def read_rank_report(spark: SparkSession, workdir: str) -> RankReport:
    r = read_report(spark, f"{workdir}/dist/report")
    return RankReport(int(r["steps"]), float(r["distance"]))


def subgraph_from_store(spark: SparkSession, workdir: str, mode: str) -> DataFrame:
    """Distinct ``(s, p, o)`` kept by ``mode``, from stored scores and dictionaries alone."""
    check_mode(mode)
    triples = read_dense_ids(spark, f"{workdir}/graph/triples", "triple_id")
    if mode == "TRIPLES":
        kept = above_mean_vector(spark.read.parquet(f"{workdir}/dist/s_t")) \
            .select(F.col("i").alias("triple_id"))
        return triples.join(kept, "triple_id", "left_semi").select("s", "p", "o")
    entities = read_dense_ids(spark, f"{workdir}/graph/entities", "entity_id")
    above_ids = above_mean_vector(spark.read.parquet(f"{workdir}/dist/s_n")) \
        .select(F.col("i").alias("entity_id"))
    above_terms = entities.join(above_ids, "entity_id").select("term")
    positions = {"NODES": ["s", "p", "o"], "PREDICATES": ["p"], "NON_PREDICATES": ["s", "o"]}[mode]
    slots = triples.select(F.explode(F.array(*positions)).alias("term"), "triple_id")
    # Every hub term is routed to the broadcast side, kept or not, so that no
    # hub's slots are shuffled into one task.
    hot = hub_terms(entities, triples.count())
    hits = lookup_join(slots, above_terms.select("term"), "term", hot.select("term"), how="left_semi")
    return triples.join(hits.select("triple_id"), "triple_id", "left_semi").select("s", "p", "o")


def filter_job(spark: SparkSession, workdir: str, mode: str, overwrite: bool = False) -> str:
    """Job 3: stored scores -> N-Triples subgraph in ``filter/<mode>``.

    The mode is checked before anything is read.  Empty score input gives an
    empty subgraph.  Returns the output folder.
    """
    check_mode(mode)
    out = f"{workdir}/filter/{MODE_FOLDERS[mode]}"
    write_ntriples(subgraph_from_store(spark, workdir, mode), out, overwrite)
    return out


def _done(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def rank_and_trim(spark: SparkSession, source: str | list[str], workdir: str,
                  modes: tuple[str, ...] = MODES) -> dict[str, str]:
    """Run generate, rank and filter (each mode) into ``workdir``.

    A stage whose final output is complete is not run again, so a stopped
    pipeline restarts from what the previous stage stored.  A stage that was
    cut short is rerun over its own partial output.  Returns the folder of
    each mode.
    """
    for mode in modes:
        check_mode(mode)
    if not _done(spark, f"{workdir}/statistics"):
        generate_walk_matrices(spark, source, workdir, overwrite=path_exists(spark, f"{workdir}/graph"))
    if not _done(spark, f"{workdir}/dist/report"):
        rank_walk_matrices(spark, workdir, overwrite=path_exists(spark, f"{workdir}/dist"))
    outputs = {}
    for mode in modes:
        out = f"{workdir}/filter/{MODE_FOLDERS[mode]}"
        if not _done(spark, out):
            filter_job(spark, workdir, mode, overwrite=path_exists(spark, out))
        outputs[mode] = out
    return outputs
