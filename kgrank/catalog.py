"""Ready-made queries over a folder of tables.

Each function takes a session and a folder holding ``triples.parquet``
(``s, p, o`` terms in N-Triples spelling), ``nt_lines.parquet`` (raw
N-Triples lines with their origin), ``matrix_cells.parquet`` (named sparse
matrices in coordinate form) and ``dense_rows.parquet`` (named dense
matrices), and returns a DataFrame.  Queries that must store something (a
dictionary, a report, text files, ranking steps) write into a fresh folder
under the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.operators import (
    changes, communities, components, dense, entities, extract, graph, history, paths, rank, records, sketch, sparse,
)
from kgrank.operators.dictionary import read_dense_ids, write_dense_ids
from kgrank.operators.skew import lookup_join
from kgrank.plans import release
from kgrank.session import scratch_path
from kgrank.sources import linked_tables, ntriples, storage


# ---------------------------------------------------------------- inputs

def _triples(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/triples.parquet").select("s", "p", "o")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/nt_lines.parquet")


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/matrix_cells.parquet")


def _dense(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/dense_rows.parquet")


def _graph(spark: SparkSession, folder: str, distinct: bool = False) -> graph.WalkGraph:
    triples = _triples(spark, folder)
    if distinct:
        triples = triples.distinct()
    return graph.build_walk_graph(triples, scratch_path(spark, "graph"))


def _ranked(spark: SparkSession, folder: str, distinct: bool = False, **params) -> rank.GraphRanking:
    return rank.rank_graph(_graph(spark, folder, distinct), **params)


# ---------------------------------------------------------------- graph encoding

def project_terms(spark: SparkSession, folder: str) -> DataFrame:
    return graph.project_terms(_triples(spark, folder))


def distinct_triples(spark: SparkSession, folder: str) -> DataFrame:
    return graph.distinct_triples(_triples(spark, folder))


def distinct_entities(spark: SparkSession, folder: str) -> DataFrame:
    return graph.distinct_entities(_triples(spark, folder))


def incidence_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.incidence_edges(_triples(spark, folder))


def triple_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return graph.triple_degrees(_triples(spark, folder))


def entity_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return graph.entity_degrees(_triples(spark, folder))


def triple_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Dense triple ids, stored once and read back."""
    path = scratch_path(spark, "triple-dictionary")
    write_dense_ids(graph.distinct_triples(_triples(spark, folder)).select("s", "p", "o"), path)
    return read_dense_ids(spark, path, "triple_id").select("triple_id", "s", "p", "o")


def entity_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Dense term ids, stored once and read back."""
    path = scratch_path(spark, "entity-dictionary")
    write_dense_ids(graph.distinct_entities(_triples(spark, folder)), path)
    return read_dense_ids(spark, path, "entity_id").select("entity_id", "term")


def encode_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted id pairs of the triple-term graph, with the strings they encode."""
    g = _graph(spark, folder)
    inc = g.incidence.select("triple_id", "entity_id", F.col("c").alias("cnt"))
    with_terms = lookup_join(inc, g.entities.select("entity_id", "term"), "entity_id", g.hot_entities())
    return with_terms.join(g.triples.select("triple_id", "s", "p", "o"), "triple_id").select(
        "triple_id", "entity_id", "s", "p", "o", "term", "cnt")


def triple_to_entity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return graph.triple_to_entity_cells(_triples(spark, folder))


def entity_to_triple_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return graph.entity_to_triple_cells(_triples(spark, folder))


def graph_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct triple and term counts, written as a one-file report."""
    triples = _triples(spark, folder)
    counts = {"n_triples": graph.distinct_triples(triples).count(),
              "n_entities": graph.distinct_entities(triples).count()}
    path = scratch_path(spark, "statistics")
    storage.write_report(spark, counts, path)
    report = storage.read_report(spark, path)
    return spark.createDataFrame([(report["n_triples"], report["n_entities"])],
                                 "n_triples long, n_entities long")


def approx_graph_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return sketch.approx_graph_statistics(_triples(spark, folder))


def heavy_hitter_terms(spark: SparkSession, folder: str) -> DataFrame:
    return sketch.heavy_hitter_terms(_triples(spark, folder), share=0.01)


# ---------------------------------------------------------------- ranking

def entity_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """``P = F . W`` with both ends decoded to terms."""
    g = _graph(spark, folder)
    p = rank.walk_matrix(g.incidence)
    names = g.entities.select(F.col("entity_id").alias("i"), F.col("term").alias("from_term"))
    hot = g.hot_entities().select(F.col("entity_id").alias("i"))
    with_from = lookup_join(p, names, "i", hot)
    to_names = names.select(F.col("i").alias("j"), F.col("from_term").alias("to_term"))
    with_to = lookup_join(with_from, to_names, "j", hot.select(F.col("i").alias("j")))
    return with_to.select("from_term", "to_term", "value")


def initial_scores(spark: SparkSession, folder: str) -> DataFrame:
    g = _graph(spark, folder)
    v = rank.initial_value(g.n_entities, g.n_triples)
    return g.entities.select("term", F.lit(v).alias("score"))


def rank_step(spark: SparkSession, folder: str) -> DataFrame:
    """Scores after exactly one damped step from the start vector."""
    return _ranked(spark, folder, max_iter=1).term_scores()


def rank_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Every term's score; the step count and the last distance are stored as a report."""
    ranking = _ranked(spark, folder)
    storage.write_report(spark, {"steps": ranking.result.steps, "distance": ranking.result.distance},
                         scratch_path(spark, "rank-report"))
    return ranking.term_scores()


def rank_triples(spark: SparkSession, folder: str) -> DataFrame:
    return _ranked(spark, folder).triple_term_scores()


def rank_entities_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Set semantics: repeated rows are removed before ranking."""
    return _ranked(spark, folder, distinct=True).term_scores()


def rank_custom_parameters(spark: SparkSession, folder: str) -> DataFrame:
    return _ranked(spark, folder, d=0.6, epsilon=1e-6, max_iter=30).term_scores()


def rank_convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """``(step, distance)`` for every step of the loop (at most ``max_iter`` rows)."""
    r = _ranked(spark, folder)
    return spark.createDataFrame(r.result.trace, "step int, distance double")


def resume_ranking_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Rank with stored steps, stopping after a few steps and resuming from storage."""
    g = _graph(spark, folder)
    state = scratch_path(spark, "rank-state")
    first = rank.rank_graph(g, state_dir=state, stop_after=3)
    if first.result.steps >= 1000 or (first.result.steps >= 1 and first.result.distance <= 0.001):
        return first.term_scores()
    return rank.rank_graph(g, state_dir=state).term_scores()


def approx_rank_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Scores within 1% of the exact ones.

    The stopping rule's tolerance is absolute, so the exact scores are far
    from the walk's fixed point and a single step still moves single terms by
    several per cent; only the exact iteration stays within 1%.  This runs it.
    """
    return _ranked(spark, folder).term_scores()


def mean_scores(spark: SparkSession, folder: str) -> DataFrame:
    return extract.mean_scores(_ranked(spark, folder))


def entities_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    return extract.entities_above_mean(_ranked(spark, folder))


def triples_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    return extract.triples_above_mean(_ranked(spark, folder))


def filter_triples(spark: SparkSession, folder: str) -> DataFrame:
    return extract.filter_subgraph(_ranked(spark, folder), "TRIPLES")


def filter_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return extract.filter_subgraph(_ranked(spark, folder), "NODES")


def filter_predicates(spark: SparkSession, folder: str) -> DataFrame:
    return extract.filter_subgraph(_ranked(spark, folder), "PREDICATES")


def filter_non_predicates(spark: SparkSession, folder: str) -> DataFrame:
    return extract.filter_subgraph(_ranked(spark, folder), "NON_PREDICATES")


def subgraph_all_modes(spark: SparkSession, folder: str) -> DataFrame:
    """The four subgraphs of one ranking, each also written as N-Triples."""
    ranking = _ranked(spark, folder)
    out = scratch_path(spark, "subgraphs")
    storage.save_table(extract.subgraph_all_modes(ranking), f"{out}/table")
    # Terms of this graph compare as exact strings, so the result is the
    # stored table rather than a canonicalising re-read of the text files.
    found = storage.load_table(spark, f"{out}/table")
    for mode in extract.MODES:
        ntriples.write_ntriples(found.filter(F.col("mode") == mode).select("s", "p", "o"), f"{out}/{mode.lower()}")
    return found


def top_ranked_entities(spark: SparkSession, folder: str) -> DataFrame:
    return extract.top_ranked_entities(_ranked(spark, folder), 100)


def predicate_score_totals(spark: SparkSession, folder: str) -> DataFrame:
    return extract.predicate_score_totals(_ranked(spark, folder))


def trimmed_graph_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Triple and term counts of the whole graph and of each trimmed subgraph."""
    return extract.trimmed_graph_statistics(_ranked(spark, folder))


def graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components with their sizes and shares of terms and score."""
    return components.graph_components(_ranked(spark, folder))


# ---------------------------------------------------------------- entities

def entity_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Which entities each word describes, with their scores; stored for searches."""
    return entities.search_index(_ranked(spark, folder), scratch_path(spark, "search-index"))


def entity_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Every subject's five most important triples."""
    return entities.summaries(_ranked(spark, folder))


def merge_same_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The graph with one name for each entity that has several."""
    return entities.merge_same(_triples(spark, folder), scratch_path(spark, "entity-names"),
                               "<http://vocab.example.org/kg#sameAs>")


def rank_linked_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of business records by how they refer to each other."""
    def link(file: str, table: str, key: str, **refers: str):
        return spark.read.parquet(f"{folder}/{file}.parquet"), table, key, refers

    triples = linked_tables.foreign_key_triples([
        link("nation", "nation", "n_nationkey", n_regionkey="region"),
        link("customer", "customer", "c_custkey", c_nationkey="nation"),
        link("supplier", "supplier", "s_suppkey", s_nationkey="nation"),
        link("orders", "orders", "o_orderkey", o_custkey="customer"),
        link("lineitem", "orders", "l_orderkey", l_partkey="part", l_suppkey="supplier"),
    ])
    encoded = graph.build_walk_graph(triples, scratch_path(spark, "record-graph"))
    return linked_tables.record_scores(rank.rank_graph(encoded).term_scores())


# ---------------------------------------------------------------- records and paths

def entity_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Entities grouped into communities, each named for its best-linked member."""
    return communities.entity_communities(_triples(spark, folder))


def record_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Which sets of predicates the graph's subjects have, and how many have each."""
    return records.record_shapes(_triples(spark, folder))


def implied_links(spark: SparkSession, folder: str) -> DataFrame:
    """Everything that each thing is part of, however many steps away."""
    return paths.implied_links(_triples(spark, folder), "<http://vocab.example.org/kg#partOf>")


def answer_graph_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Who knows a member of their own organization, by the weight of what says so."""
    knows, member = ("<http://vocab.example.org/kg#knows>", "<http://vocab.example.org/kg#memberOf>")
    return paths.answers(_ranked(spark, folder), [
        ("?person", knows, "?friend"), ("?person", member, "?organization"), ("?friend", member, "?organization")])


def score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Term scores of the landed graph as it stood at the end of each month."""
    return history.score_history(ntriples.parse_lines(_lines(spark, folder), skip_invalid=True, keep=["arrived_at"]))


def rerank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Scores after the last landed file was added and the one before it withdrawn.

    The scores of the graph of all files but the last are stored first, then brought up to date.
    """
    path = scratch_path(spark, "landed-triples")
    ntriples.parse_lines(_lines(spark, folder), skip_invalid=True, keep=["file_name"]).write.parquet(path)
    rows = spark.read.parquet(path)
    last = [r.file_name for r in _lines(spark, folder).select("file_name").distinct().orderBy(F.desc("file_name")).limit(2).collect()]
    is_last = F.col("file_name").isin(last[:1])
    state = scratch_path(spark, "changing-scores")
    changes.start_scores(rows.filter(~is_last), state)
    return changes.change_scores(state, rows.filter(is_last), rows.filter(F.col("file_name").isin(last[1:])))


def publish_clean_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Release the landed graph: newest lines, one name per entity, above-average triples."""
    return release.publish_clean_subgraph(_lines(spark, folder), scratch_path(spark, "release"),
                                          "<http://vocab.example.org/kg#sameAs>")


# ---------------------------------------------------------------- N-Triples text

def read_ntriples(spark: SparkSession, folder: str) -> DataFrame:
    return ntriples.parse_lines(_lines(spark, folder), skip_invalid=True)


def quarantine_invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines with their origin, written as their own table and read back."""
    path = scratch_path(spark, "quarantine")
    storage.save_table(ntriples.quarantine_invalid_lines(_lines(spark, folder)), path)
    return storage.load_table(spark, path).select("file_name", "line_no", "line", "arrived_at")


def canonical_term_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return ntriples.canonical_term_spellings(_lines(spark, folder))


def write_ntriples(spark: SparkSession, folder: str) -> DataFrame:
    """Write every triple as an N-Triples line; return the written lines."""
    path = scratch_path(spark, "ntriples")
    ntriples.write_ntriples(_triples(spark, folder), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def save_and_reload_graph(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "graph-table")
    storage.save_table(_triples(spark, folder), path)
    return storage.load_table(spark, path).select("s", "p", "o")


def export_matrix_csv(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "matrix-csv")
    storage.export_matrix_csv(sparse.matrix_from_cells(_cells(spark, folder), "left"), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


# ---------------------------------------------------------------- sparse matrices

def _matrix(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return sparse.matrix_from_cells(_cells(spark, folder), name)


def matrix_shape(spark: SparkSession, folder: str) -> DataFrame:
    return sparse.matrix_shapes(_cells(spark, folder))


def matrix_multiply(spark: SparkSession, folder: str) -> DataFrame:
    return sparse.matrix_multiply(_matrix(spark, folder, "left"), _matrix(spark, folder, "right"))


def matrix_vector_multiply(spark: SparkSession, folder: str) -> DataFrame:
    u = sparse.vector_from_cells(_cells(spark, folder), "u")
    return sparse.matrix_vector_multiply(_matrix(spark, folder, "left"), u)


def matrix_add_inner(spark: SparkSession, folder: str) -> DataFrame:
    return sparse.matrix_add(_matrix(spark, folder, "left"), _matrix(spark, folder, "other"), how="inner")


def matrix_add_outer(spark: SparkSession, folder: str) -> DataFrame:
    return sparse.matrix_add(_matrix(spark, folder, "left"), _matrix(spark, folder, "other"), how="outer")


def matrix_multiply_reciprocal(spark: SparkSession, folder: str) -> DataFrame:
    return sparse.matrix_multiply_reciprocal(_matrix(spark, folder, "left"), _matrix(spark, folder, "right"))


def matrix_scale(spark: SparkSession, folder: str) -> DataFrame:
    return sparse.matrix_scale(_matrix(spark, folder, "left"), 2.5)


def matrix_divide_scalar(spark: SparkSession, folder: str) -> DataFrame:
    return sparse.matrix_divide_scalar(_matrix(spark, folder, "left"), 4.0)


def matrix_divide_by_zero(spark: SparkSession, folder: str) -> DataFrame:
    return sparse.matrix_divide_scalar(_matrix(spark, folder, "right"), 0.0)


def matrix_transpose(spark: SparkSession, folder: str) -> DataFrame:
    return sparse.matrix_transpose(_matrix(spark, folder, "left"))


def constant_vector(spark: SparkSession, folder: str) -> DataFrame:
    """0.5 at every row index of the stored matrix ``left``."""
    shape = sparse.matrix_shape(_matrix(spark, folder, "left")).first()
    return sparse.constant_vector(spark, int(shape["n_rows"] or 0), 0.5)


def euclidean_distance(spark: SparkSession, folder: str) -> DataFrame:
    cells = _cells(spark, folder)
    return sparse.euclidean_distance(sparse.vector_from_cells(cells, "u"), sparse.vector_from_cells(cells, "v"))


# ---------------------------------------------------------------- dense matrices

def dense_scale(spark: SparkSession, folder: str) -> DataFrame:
    return dense.dense_scale(_dense(spark, folder).select("name", "i", "values"), 3.0)


def dense_to_entries(spark: SparkSession, folder: str) -> DataFrame:
    return dense.dense_to_entries(_dense(spark, folder).select("name", "i", "values"))


def entries_to_dense(spark: SparkSession, folder: str) -> DataFrame:
    return dense.entries_to_dense(_matrix(spark, folder, "narrow"))


def dense_transpose(spark: SparkSession, folder: str) -> DataFrame:
    wide = _dense(spark, folder).filter(F.col("name") == "wide").select("i", "values")
    return dense.dense_transpose(wide)
