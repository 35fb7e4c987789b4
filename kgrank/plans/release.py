"""Publish a clean, trimmed graph from landed N-Triples lines.

A release folder holds:

===================  =========================================================
``quarantine``       current lines that are no valid triple, with their origin
``names``            each linked term and the name of its entity
``term_scores``      the score of every term
``triple_scores``    the score of every triple
``triples``          the triples above the mean score as N-Triples text
===================  =========================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.functions.terms import above_mean
from kgrank.operators.entities import SAME_AS, merge_same
from kgrank.operators.graph import build_walk_graph
from kgrank.operators.rank import rank_graph
from kgrank.session import path_exists, scratch_path
from kgrank.sources.ntriples import parse_lines, quarantine_invalid_lines, write_ntriples
from kgrank.sources.storage import load_table, save_table
from kgrank.streaming.jobs import ORIGIN, newest_versions


def publish_clean_subgraph(lines: DataFrame, out: str, same_as: str = SAME_AS, overwrite: bool = False) -> DataFrame:
    """Write a release of ``lines (file_name, line_no, arrived_at, line)`` to ``out``.

    Only the newest version of each line counts, entities linked by ``same_as`` get one name,
    and repeated triples count once.  Returns ``(s, p, o, score)`` of the published triples.
    An existing release is replaced only if ``overwrite`` is set.
    """
    spark = lines.sparkSession
    if not overwrite and path_exists(spark, out):
        raise FileExistsError(f"{out} exists; set overwrite to replace it")
    save_table(newest_versions(lines.select(*ORIGIN, "line")), current := scratch_path(spark, "current-lines"))
    current = load_table(spark, current)
    save_table(quarantine_invalid_lines(current), f"{out}/quarantine", overwrite)

    save_table(parse_lines(current, skip_invalid=True), parsed := scratch_path(spark, "current-triples"))
    names = scratch_path(spark, "names")
    merged = merge_same(load_table(spark, parsed), names, same_as)
    save_table(load_table(spark, names), f"{out}/names", overwrite)

    ranking = rank_graph(build_walk_graph(merged.distinct(), scratch_path(spark, "release-graph")))
    save_table(ranking.term_scores(), f"{out}/term_scores", overwrite)
    save_table(ranking.triple_term_scores(), f"{out}/triple_scores", overwrite)
    scored = load_table(spark, f"{out}/triple_scores")
    mean = scored.agg(F.avg("score")).first()[0]
    kept = scored.filter(above_mean(F.col("score"), F.lit(mean).cast("double")))
    write_ntriples(kept, f"{out}/triples", overwrite)
    return kept
