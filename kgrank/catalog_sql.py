"""Plain SQL statements of what several catalog queries return.

They run in DuckDB over the same tables registered as views under their own
names (``triples``, ``matrix_cells``, ``dense_rows``) and serve as independent
checks of the Spark plans: the walk is written as a recursive CTE that carries
the stopping rule, and every other query as ordinary joins and aggregates.
"""

from __future__ import annotations


def _walk(graph: str = "triples", d: float = 0.85, epsilon: float = 0.001, max_iter: int = 1000) -> str:
    """CTEs ``e`` (W and F cells by strings), ``c`` (N, T) and ``it`` (every step)."""
    return f"""
WITH RECURSIVE
inc AS MATERIALIZED (SELECT s, p, o, unnest([s, p, o]) AS term FROM {graph}),
e AS MATERIALIZED (
  SELECT s, p, o, term,
         count(*) / sum(count(*)) OVER (PARTITION BY s, p, o) AS w,
         count(*) / sum(count(*)) OVER (PARTITION BY term) AS f
  FROM inc GROUP BY s, p, o, term),
pm AS MATERIALIZED (
  SELECT a.term AS i, b.term AS j, sum(a.f * b.w) AS v
  FROM e a JOIN e b USING (s, p, o) GROUP BY 1, 2),
c AS (SELECT count(DISTINCT term)::DOUBLE AS n, count(DISTINCT (s, p, o))::DOUBLE AS t FROM e),
it(k, term, score, dist) AS (
  SELECT DISTINCT 0, term, t / (n * (t + n)), 1::DOUBLE FROM e, c
  UNION ALL
  SELECT k + 1, j, nxt, sqrt(sum((nxt - prev) * (nxt - prev)) OVER ())
  FROM (SELECT k, j, {d} * sum(v * score) + {1 - d} / any_value(n) AS nxt,
               max(score) FILTER (WHERE i = j) AS prev
        FROM it JOIN pm ON i = term, c
        WHERE (k = 0 OR dist > {epsilon}) AND k < {max_iter} GROUP BY k, j)),
sn AS (SELECT term, score FROM it WHERE k = (SELECT max(k) FROM it)),
st AS (SELECT s, p, o, sum(e.f * sn.score) AS score FROM e JOIN sn USING (term) GROUP BY s, p, o),
mn AS (SELECT avg(score) AS m FROM sn),
mt AS (SELECT avg(score) AS m FROM st),
above AS (SELECT term, score FROM sn, mn WHERE score > m + 1e-9 * abs(m))
"""


TERM_WALK_SCORES = _walk() + "SELECT term, score FROM sn"

TRIPLE_WALK_SCORES = _walk() + "SELECT s, p, o, score FROM st"

DISTINCT_GRAPH_TERM_SCORES = (
    _walk("(SELECT DISTINCT s, p, o FROM triples)") + "SELECT term, score FROM sn")

CUSTOM_TERM_WALK_SCORES = _walk(d=0.6, epsilon=1e-6, max_iter=30) + "SELECT term, score FROM sn"

ONE_STEP_TERM_SCORES = _walk(max_iter=1) + "SELECT term, score FROM sn"

WALK_DISTANCE_TRACE = (
    _walk() + "SELECT k::INTEGER AS step, any_value(dist) AS distance FROM it WHERE k >= 1 GROUP BY k")

SCORE_MEANS = _walk() + """
SELECT 'entity' AS kind, count(*)::BIGINT AS n, avg(score) AS mean FROM sn
UNION ALL SELECT 'triple', count(*)::BIGINT, avg(score) FROM st"""

TERMS_ABOVE_MEAN = _walk() + "SELECT term, score FROM above"

TRIPLES_ABOVE_MEAN = _walk() + "SELECT s, p, o, score FROM st, mt WHERE score > m + 1e-9 * abs(m)"

SUBGRAPH_TRIPLES = _walk() + "SELECT s, p, o FROM st, mt WHERE score > m + 1e-9 * abs(m)"

SUBGRAPH_NODES = _walk() + """
SELECT s, p, o FROM st
WHERE s IN (SELECT term FROM above) OR p IN (SELECT term FROM above) OR o IN (SELECT term FROM above)"""

SUBGRAPH_PREDICATES = _walk() + "SELECT s, p, o FROM st WHERE p IN (SELECT term FROM above)"

SUBGRAPH_NON_PREDICATES = _walk() + """
SELECT s, p, o FROM st WHERE s IN (SELECT term FROM above) OR o IN (SELECT term FROM above)"""

SUBGRAPHS_BY_MODE = _walk() + """
SELECT 'TRIPLES' AS mode, s, p, o FROM st, mt WHERE score > m + 1e-9 * abs(m)
UNION ALL SELECT 'NODES', s, p, o FROM st
  WHERE s IN (SELECT term FROM above) OR p IN (SELECT term FROM above) OR o IN (SELECT term FROM above)
UNION ALL SELECT 'PREDICATES', s, p, o FROM st WHERE p IN (SELECT term FROM above)
UNION ALL SELECT 'NON_PREDICATES', s, p, o FROM st
  WHERE s IN (SELECT term FROM above) OR o IN (SELECT term FROM above)"""

TRIMMED_GRAPH_COUNTS = _walk() + """
, kept AS (
  SELECT 'TRIPLES' AS mode, s, p, o FROM st, mt WHERE score > m + 1e-9 * abs(m)
  UNION ALL SELECT 'NODES', s, p, o FROM st
    WHERE s IN (SELECT term FROM above) OR p IN (SELECT term FROM above) OR o IN (SELECT term FROM above)
  UNION ALL SELECT 'PREDICATES', s, p, o FROM st WHERE p IN (SELECT term FROM above)
  UNION ALL SELECT 'NON_PREDICATES', s, p, o FROM st
    WHERE s IN (SELECT term FROM above) OR o IN (SELECT term FROM above)),
modes(mode) AS (VALUES ('TRIPLES'), ('NODES'), ('PREDICATES'), ('NON_PREDICATES'))
SELECT 'GRAPH' AS mode, (SELECT count(*) FROM st)::BIGINT AS n_triples, (SELECT count(*) FROM sn)::BIGINT AS n_entities
UNION ALL
SELECT m.mode,
       (SELECT count(*) FROM kept k WHERE k.mode = m.mode)::BIGINT,
       (SELECT count(DISTINCT t) FROM (SELECT unnest([s, p, o]) AS t FROM kept k WHERE k.mode = m.mode))::BIGINT
FROM modes m"""

TOP_HUNDRED_TERMS = _walk() + """
SELECT (row_number() OVER (ORDER BY score DESC, term))::INTEGER AS rank, term, score
FROM sn ORDER BY score DESC, term LIMIT 100"""

PREDICATE_SCORE_TOTALS = _walk() + """
SELECT st.p, count(*)::BIGINT AS n_triples, sum(st.score) AS triple_score_total,
       any_value(sn.score) AS predicate_score
FROM st JOIN sn ON sn.term = st.p GROUP BY st.p"""

START_SCORES = _walk() + "SELECT DISTINCT term, t / (n * (t + n)) AS score FROM e, c"

TRIPLE_TO_TERM_WEIGHTS = _walk() + "SELECT s, p, o, term, w AS value FROM e"

TERM_TO_TRIPLE_WEIGHTS = _walk() + "SELECT term, s, p, o, f AS value FROM e"

TERM_TRANSITION_WEIGHTS = _walk() + "SELECT i AS from_term, j AS to_term, v AS value FROM pm"

TERM_POSITIONS = """
SELECT 's' AS position, s AS term FROM triples
UNION ALL SELECT 'p', p FROM triples
UNION ALL SELECT 'o', o FROM triples"""

TRIPLE_REPEAT_COUNTS = "SELECT s, p, o, count(*)::BIGINT AS cnt FROM triples GROUP BY s, p, o"

DISTINCT_TERMS = "SELECT DISTINCT unnest([s, p, o]) AS term FROM triples"

TRIPLE_TERM_EDGES = "SELECT s, p, o, unnest([s, p, o]) AS term FROM triples"

TRIPLE_EDGE_COUNTS = "SELECT s, p, o, (3 * count(*))::BIGINT AS degree FROM triples GROUP BY s, p, o"

TERM_DEGREES = """
SELECT term, count(*)::BIGINT AS degree
FROM (SELECT unnest([s, p, o]) AS term FROM triples) GROUP BY term"""

GRAPH_COUNTS = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT s, p, o FROM triples))::BIGINT AS n_triples,
       (SELECT count(DISTINCT term) FROM (SELECT unnest([s, p, o]) AS term FROM triples))::BIGINT
         AS n_entities"""

NTRIPLES_LINES = "SELECT s || ' ' || p || ' ' || o || ' .' AS line FROM triples"

STORED_TRIPLES = "SELECT s, p, o FROM triples"


def _matrix(name: str) -> str:
    return f"(SELECT i, j, sum(value) AS value FROM matrix_cells WHERE name = '{name}' GROUP BY i, j)"


def _vector(name: str) -> str:
    return f"(SELECT i, sum(value) AS value FROM matrix_cells WHERE name = '{name}' AND j = 0 GROUP BY i)"


MATRIX_SHAPES = """
SELECT name, (max(i) + 1)::BIGINT AS n_rows, (max(j) + 1)::BIGINT AS n_cols
FROM matrix_cells GROUP BY name"""

LEFT_TIMES_RIGHT = f"""
SELECT l.i, r.j, sum(l.value * r.value) AS value
FROM {_matrix('left')} l JOIN {_matrix('right')} r ON l.j = r.i GROUP BY l.i, r.j"""

LEFT_TIMES_U = f"""
SELECT l.i, sum(l.value * u.value) AS value
FROM {_matrix('left')} l JOIN {_vector('u')} u ON l.j = u.i GROUP BY l.i"""

LEFT_PLUS_OTHER_INNER = f"""
SELECT a.i, a.j, a.value + b.value AS value
FROM {_matrix('left')} a JOIN {_matrix('other')} b ON a.i = b.i AND a.j = b.j"""

LEFT_PLUS_OTHER_OUTER = f"""
SELECT coalesce(a.i, b.i) AS i, coalesce(a.j, b.j) AS j,
       coalesce(a.value, 0.0) + coalesce(b.value, 0.0) AS value
FROM {_matrix('left')} a FULL OUTER JOIN {_matrix('other')} b ON a.i = b.i AND a.j = b.j"""

LEFT_TIMES_RIGHT_RECIPROCAL = f"""
SELECT l.i, r.j, sum(l.value * (1.0 / r.value)) AS value
FROM {_matrix('left')} l JOIN {_matrix('right')} r ON l.j = r.i GROUP BY l.i, r.j"""

LEFT_SCALED = f"SELECT i, j, 2.5 * value AS value FROM {_matrix('left')}"

LEFT_QUARTER = f"SELECT i, j, value / 4.0 AS value FROM {_matrix('left')}"

RIGHT_OVER_ZERO = f"SELECT i, j, value / 0.0 AS value FROM {_matrix('right')}"

LEFT_TRANSPOSED = f"SELECT j AS i, i AS j, value FROM {_matrix('left')}"

HALVES_OVER_LEFT_ROWS = f"""
SELECT range AS i, 0.5::DOUBLE AS value FROM range((SELECT max(i) + 1 FROM {_matrix('left')}))"""

U_V_DISTANCE = f"""
SELECT sqrt(coalesce(sum((coalesce(x.value, 0.0) - coalesce(y.value, 0.0)) ** 2), 0.0)) AS distance
FROM {_vector('u')} x FULL OUTER JOIN {_vector('v')} y ON x.i = y.i"""

NARROW_AS_DENSE_ROWS = f"""
WITH c AS {_matrix('narrow')},
grid AS (SELECT r.i, k.k FROM (SELECT DISTINCT i FROM c) r,
         (SELECT unnest(range((SELECT max(j) + 1 FROM c))) AS k) k)
SELECT g.i, list(coalesce(c.value, 0.0) ORDER BY g.k) AS values
FROM grid g LEFT JOIN c ON c.i = g.i AND c.j = g.k GROUP BY g.i"""

DENSE_TIMES_THREE = "SELECT name, i, list_transform(values, lambda x: x * 3.0) AS values FROM dense_rows"

DENSE_CELLS = """
SELECT name, i, (generate_subscripts(values, 1) - 1)::BIGINT AS j, unnest(values) AS value FROM dense_rows"""

WIDE_TRANSPOSED = """
WITH cells AS (SELECT i, generate_subscripts(values, 1) - 1 AS c, unnest(values) AS value
               FROM dense_rows WHERE name = 'wide')
SELECT c::BIGINT AS i, list(value ORDER BY i) AS values FROM cells GROUP BY c"""

RECORD_SHAPE_COUNTS = """
WITH subjects AS (SELECT list_sort(list(DISTINCT p)) AS predicates FROM triples GROUP BY s),
shapes AS (SELECT predicates, count(*) AS n FROM subjects GROUP BY predicates)
SELECT a.predicates, a.n AS n_subjects, sum(b.n)::BIGINT AS n_containing
FROM shapes a JOIN shapes b ON list_has_all(b.predicates, a.predicates) GROUP BY a.predicates, a.n"""

FRIENDS_IN_ONE_ORGANIZATION = _walk() + """,
knows AS (SELECT * FROM st WHERE p = '<http://vocab.example.org/kg#knows>'),
member AS (SELECT * FROM st WHERE p = '<http://vocab.example.org/kg#memberOf>')
SELECT k.s AS person, k.o AS friend, a.o AS organization,
       k.score + a.score + CASE WHEN k.s = k.o THEN 0 ELSE b.score END AS score
FROM knows k JOIN member a ON a.s = k.s JOIN member b ON b.s = k.o AND b.o = a.o"""
