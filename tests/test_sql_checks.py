"""Catalog queries against their plain-SQL statements, run in DuckDB."""

import math

import duckdb
import pytest

from kgrank import catalog, catalog_sql

PAIRS = {
    "project_terms": "TERM_POSITIONS", "distinct_triples": "TRIPLE_REPEAT_COUNTS",
    "distinct_entities": "DISTINCT_TERMS", "incidence_edges": "TRIPLE_TERM_EDGES",
    "triple_degrees": "TRIPLE_EDGE_COUNTS", "entity_degrees": "TERM_DEGREES",
    "graph_statistics": "GRAPH_COUNTS", "write_ntriples": "NTRIPLES_LINES",
    "save_and_reload_graph": "STORED_TRIPLES", "triple_to_entity_matrix": "TRIPLE_TO_TERM_WEIGHTS",
    "entity_to_triple_matrix": "TERM_TO_TRIPLE_WEIGHTS", "entity_transition_matrix": "TERM_TRANSITION_WEIGHTS",
    "initial_scores": "START_SCORES", "rank_step": "ONE_STEP_TERM_SCORES",
    "rank_entities": "TERM_WALK_SCORES", "rank_triples": "TRIPLE_WALK_SCORES",
    "rank_entities_distinct": "DISTINCT_GRAPH_TERM_SCORES", "rank_custom_parameters": "CUSTOM_TERM_WALK_SCORES",
    "rank_convergence_trace": "WALK_DISTANCE_TRACE", "mean_scores": "SCORE_MEANS",
    "entities_above_mean": "TERMS_ABOVE_MEAN", "triples_above_mean": "TRIPLES_ABOVE_MEAN",
    "filter_triples": "SUBGRAPH_TRIPLES", "filter_nodes": "SUBGRAPH_NODES",
    "filter_predicates": "SUBGRAPH_PREDICATES", "filter_non_predicates": "SUBGRAPH_NON_PREDICATES",
    "subgraph_all_modes": "SUBGRAPHS_BY_MODE", "top_ranked_entities": "TOP_HUNDRED_TERMS",
    "predicate_score_totals": "PREDICATE_SCORE_TOTALS", "trimmed_graph_statistics": "TRIMMED_GRAPH_COUNTS", "resume_ranking_after_stop": "TERM_WALK_SCORES",
    "matrix_shape": "MATRIX_SHAPES", "matrix_multiply": "LEFT_TIMES_RIGHT",
    "matrix_vector_multiply": "LEFT_TIMES_U", "matrix_add_inner": "LEFT_PLUS_OTHER_INNER",
    "matrix_add_outer": "LEFT_PLUS_OTHER_OUTER", "matrix_multiply_reciprocal": "LEFT_TIMES_RIGHT_RECIPROCAL",
    "matrix_scale": "LEFT_SCALED", "matrix_divide_scalar": "LEFT_QUARTER",
    "matrix_divide_by_zero": "RIGHT_OVER_ZERO", "matrix_transpose": "LEFT_TRANSPOSED",
    "constant_vector": "HALVES_OVER_LEFT_ROWS", "euclidean_distance": "U_V_DISTANCE",
    "entries_to_dense": "NARROW_AS_DENSE_ROWS", "dense_scale": "DENSE_TIMES_THREE",
    "dense_to_entries": "DENSE_CELLS", "dense_transpose": "WIDE_TRANSPOSED",
    "record_shapes": "RECORD_SHAPE_COUNTS", "answer_graph_pattern": "FRIENDS_IN_ONE_ORGANIZATION",
}


def norm(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-9 * max(abs(a), abs(b)) + 1e-15
    if isinstance(a, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def sort_key(row):
    return tuple("" if isinstance(x, float) else repr(x) for x in row)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in ("triples", "nt_lines", "matrix_cells", "dense_rows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.001/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, data_dir, duck, name):
    got = sorted((norm(tuple(r)) for r in getattr(catalog, name)(spark, f"{data_dir}/sf0.001").collect()),
                 key=sort_key)
    want = sorted((norm(tuple(r)) for r in duck.execute(getattr(catalog_sql, PAIRS[name])).fetchall()),
                  key=sort_key)
    assert len(got) == len(want)
    bad = [(x, y) for x, y in zip(got, want) if not close(x, y)]
    assert not bad, bad[:3]
