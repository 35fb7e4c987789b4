"""From a bag of triples to the bipartite triple-term graph of the walk.

Input is any DataFrame ``(s, p, o)`` of terms in N-Triples spelling.  Terms
compare as exact strings.  ``c(t, e)`` counts the (row, position) pairs in
which term ``e`` fills a position of a row equal to triple ``t``: repeated
rows add again and a term in two positions of a row counts twice.

The walk matrices are

* ``W[t, e] = c(t, e) / sum_e' c(t, e')`` (triple -> term, rows sum to 1)
* ``F[e, t] = c(t, e) / sum_t' c(t', e)`` (term -> triple, rows sum to 1)

``W`` needs no aggregate at all: a triple's edges sum to three times its row
count, which is known on the triple's own row.  ``F`` needs each term's degree,
which the entity dictionary already carries, so neither matrix uses a window
(a window over a hub term would hold a third of the graph in one task).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kgrank.operators.dictionary import read_dense_ids, write_dense_ids
from kgrank.operators.skew import hot_threshold, lookup_join
from kgrank.session import shuffle_partitions

# Position bits of a term inside a triple.
SUBJECT, PREDICATE, OBJECT = 1, 2, 4


def project_terms(triples: DataFrame) -> DataFrame:
    """``(position, term)``: three rows per input row, repeats kept."""
    return triples.select(
        F.inline(F.array(
            F.struct(F.lit("s").alias("position"), F.col("s").alias("term")),
            F.struct(F.lit("p").alias("position"), F.col("p").alias("term")),
            F.struct(F.lit("o").alias("position"), F.col("o").alias("term")),
        ))
    )


def distinct_triples(triples: DataFrame) -> DataFrame:
    """``(s, p, o, cnt)``: one row per distinct triple with its repeat count."""
    return triples.groupBy("s", "p", "o").agg(F.count(F.lit(1)).alias("cnt"))


def distinct_entities(triples: DataFrame) -> DataFrame:
    """``(term)``: every distinct string in any position (one shared set)."""
    return triples.select(F.explode(F.array("s", "p", "o")).alias("term")).distinct()


def incidence_edges(triples: DataFrame) -> DataFrame:
    """``(s, p, o, term)``: the three triple-term edges of every row."""
    return triples.select("s", "p", "o", F.explode(F.array("s", "p", "o")).alias("term"))


def triple_edges(counted: DataFrame) -> DataFrame:
    """Edges of distinct triples ``(..., term, mask, mult, c)``, one per distinct term.

    ``counted`` has ``s, p, o, cnt`` (plus any key columns, kept).  ``mask``
    holds the position bits the term fills, ``mult`` how many positions, and
    ``c = cnt * mult`` is ``c(t, e)``.  Purely row-wise: no shuffle.
    """
    keep = [c for c in counted.columns if c not in ("s", "p", "o", "cnt")]
    edges = counted.select(
        *keep, "s", "p", "o", "cnt",
        F.explode(F.array_distinct(F.array("s", "p", "o"))).alias("term"),
    )
    is_s = (F.col("s") == F.col("term")).cast("int")
    is_p = (F.col("p") == F.col("term")).cast("int")
    is_o = (F.col("o") == F.col("term")).cast("int")
    return edges.select(
        *keep, "s", "p", "o", "cnt", "term",
        (is_s * SUBJECT + is_p * PREDICATE + is_o * OBJECT).alias("mask"),
        (is_s + is_p + is_o).alias("mult"),
    ).withColumn("c", F.col("cnt") * F.col("mult"))


def entity_degrees(triples: DataFrame) -> DataFrame:
    """``(term, degree)``: number of (row, position) pairs holding the term.

    Map-side partial counts collapse hub terms before the shuffle.
    """
    return (
        triples.select(F.explode(F.array("s", "p", "o")).alias("term"))
        .groupBy("term").agg(F.count(F.lit(1)).alias("degree"))
    )


def triple_degrees(triples: DataFrame) -> DataFrame:
    """``(s, p, o, degree)``: a distinct triple's edges, three per equal row."""
    return distinct_triples(triples).select("s", "p", "o", (F.col("cnt") * 3).alias("degree"))


def triple_to_entity_cells(triples: DataFrame) -> DataFrame:
    """``W`` keyed by strings: ``(s, p, o, term, value)``."""
    e = triple_edges(distinct_triples(triples))
    return e.select("s", "p", "o", "term", (F.col("c") / (F.col("cnt") * 3)).alias("value"))


def entity_to_triple_cells(triples: DataFrame) -> DataFrame:
    """``F`` keyed by strings: ``(term, s, p, o, value)``.

    The degree lookup joins on the term; hub terms meet a broadcast copy of
    their (few) degree rows instead of shuffling their edges to one task.
    """
    edges = triple_edges(distinct_triples(triples))
    degrees = _edge_totals(edges)
    width = shuffle_partitions(triples.sparkSession)
    total = degrees.agg(F.sum("edges")).first()[0] or 0
    hot = degrees.filter(F.col("edges") >= hot_threshold(int(total), width)).select("term")
    joined = lookup_join(edges, degrees, "term", hot)
    return joined.select("term", "s", "p", "o", (F.col("c") / F.col("degree")).alias("value"))


def _edge_totals(edges: DataFrame) -> DataFrame:
    """``(term, degree, edges)``: positions with repeated rows, and distinct triples.

    Joins move distinct edges, so hubs are told by ``edges``: repeated rows
    neither make a hub nor hide one.
    """
    return edges.groupBy("term").agg(F.sum("c").alias("degree"), F.count(F.lit(1)).alias("edges"))


def hub_terms(entities: DataFrame, n_triples: int) -> DataFrame:
    """Rows of the term dictionary whose edges would overfill a partition.

    A graph of ``n_triples`` distinct triples has at most three edges for each,
    so at most a few terms per shuffle partition are hubs.
    """
    width = shuffle_partitions(entities.sparkSession)
    return entities.filter(F.col("edges") >= hot_threshold(3 * n_triples, width))


@dataclass
class WalkGraph:
    """The encoded graph, stored under ``path``.

    * ``triples``   -- ``(triple_id, s, p, o, cnt)``, ids ``0 .. T-1``
    * ``entities``  -- ``(entity_id, term, degree, edges)``, ids ``0 .. N-1``
    * ``incidence`` -- ``(triple_id, entity_id, c, mask, w, f)``: one row per
      cell of W (and of F, transposed)
    """

    spark: SparkSession
    path: str
    n_triples: int
    n_entities: int
    n_rows: int

    @property
    def triples(self) -> DataFrame:
        return read_dense_ids(self.spark, f"{self.path}/triples", "triple_id")

    @property
    def entities(self) -> DataFrame:
        return read_dense_ids(self.spark, f"{self.path}/entities", "entity_id")

    @property
    def incidence(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/incidence")

    def w(self) -> DataFrame:
        """W as a sparse matrix: ``i`` = triple id, ``j`` = entity id."""
        return self.incidence.select(
            F.col("triple_id").alias("i"), F.col("entity_id").alias("j"), F.col("w").alias("value"))

    def f(self) -> DataFrame:
        """F as a sparse matrix: ``i`` = entity id, ``j`` = triple id."""
        return self.incidence.select(
            F.col("entity_id").alias("i"), F.col("triple_id").alias("j"), F.col("f").alias("value"))

    def hot_entities(self) -> DataFrame:
        """Entity ids whose edges would overfill a partition (bounded set)."""
        return hub_terms(self.entities, self.n_triples).select("entity_id")


def build_walk_graph(triples: DataFrame, path: str, mode: str = "errorifexists") -> WalkGraph:
    """Number the distinct triples and terms, and store the incidence with W and F.

    Shuffles: one for distinct triples, one for distinct terms, one for the
    cold part of the term lookup.  Each dictionary is written once; later
    stages read the stored ids.
    """
    spark = triples.sparkSession
    rows = Observation("graph_rows")
    n_triples = write_dense_ids(distinct_triples(triples.select("s", "p", "o")), f"{path}/triples", mode,
                                rows, [F.sum("cnt").alias("rows")])
    n_rows = int(rows.get["rows"] or 0)
    tdict = read_dense_ids(spark, f"{path}/triples", "triple_id")
    edges = triple_edges(tdict).select("triple_id", "cnt", "term", "mask", "c")
    n_entities = write_dense_ids(_edge_totals(edges), f"{path}/entities", mode)
    edict = read_dense_ids(spark, f"{path}/entities", "entity_id")
    graph = WalkGraph(spark, path, n_triples, n_entities, n_rows)

    encoded = lookup_join(edges, edict, "term", hub_terms(edict, n_triples).select("term"))
    encoded.select(
        "triple_id", "entity_id", "c", "mask",
        (F.col("c") / (F.col("cnt") * 3)).alias("w"),
        (F.col("c") / F.col("degree")).alias("f"),
    ).write.mode(mode).parquet(f"{path}/incidence")
    return graph


def open_walk_graph(spark: SparkSession, path: str) -> WalkGraph:
    """Reopen a graph stored by :func:`build_walk_graph`."""
    tdict = read_dense_ids(spark, f"{path}/triples", "triple_id")
    stats = tdict.agg(F.count(F.lit(1)), F.sum("cnt")).first()
    n_entities = spark.read.parquet(f"{path}/entities/body").count()
    return WalkGraph(spark, path, int(stats[0]), int(n_entities), int(stats[1] or 0))
