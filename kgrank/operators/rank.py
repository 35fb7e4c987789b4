"""The damped walk over terms and the scores it gives terms and triples.

With ``P = F . W`` (term -> triple -> term), ``N`` terms and ``T`` triples:

* start:  ``s_0[e] = T / (N (T + N))``
* step:   ``s_k = d . P^T . s_(k-1) + (1 - d) / N``
* stop:   the first ``k >= 1`` with ``||s_k - s_(k-1)||_2 <= epsilon``, or ``max_iter``
* scores: ``S_N = s_k`` and ``S_T = F^T . S_N``, neither rescaled

Execution plan of one step.  ``P`` is built once, split by row: the rows of
hub terms (a bounded set) are stored plainly and meet a broadcast copy of their
scores; the other rows are stored bucketed and sorted by ``i``.  Each step's
vector is written bucketed the same way, so the step joins matching buckets
with no exchange on either side, and the only shuffle is the partial sums by
``j``.  Because every term has ``P[e, e] > 0``, the previous score of ``j``
arrives in the same aggregate as ``max(when(i == j, s_i))``, so the step's
distance is an observed metric of the write itself: one job per step, no
second join.

Each step's vector is stored with its step number, which cuts the lineage,
resets size estimates, and lets a stopped run resume from its last stored step.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kgrank.operators.graph import WalkGraph
from kgrank.operators.skew import hot_threshold, lookup_join
from kgrank.operators.sparse import matrix_multiply
from kgrank.session import (delete_path, list_dirs, path_exists,
                            scratch_path, shuffle_partitions)

DAMPING = 0.85
EPSILON = 0.001
MAX_ITER = 1000


def transition_matrix(f: DataFrame, w: DataFrame) -> DataFrame:
    """``P = F . W``.  The join is on the triple id, which has at most three
    terms on either side, so it needs no salting and ``nnz(P) <= N + 6T``."""
    return matrix_multiply(f, w, salt_hot=False)


def walk_matrix(edges: DataFrame) -> DataFrame:
    """``P`` from a graph's edges ``(triple_id, entity_id, w, f)``, which hold F and W side by side.

    The edges of a triple, three at most, are brought together once and paired
    within its row, so they are neither joined to themselves nor shuffled twice.
    """
    cells = edges.groupBy("triple_id").agg(F.collect_list(F.struct("entity_id", "w", "f")).alias("to"))
    pairs = cells.select(F.explode("to").alias("a"), "to").select("a", F.explode("to").alias("b"))
    return pairs.groupBy(F.col("a.entity_id").alias("i"), F.col("b.entity_id").alias("j")) \
        .agg(F.sum(F.col("a.f") * F.col("b.w")).alias("value"))


def initial_value(n_entities: int, n_triples: int) -> float:
    return n_triples / (n_entities * (n_triples + n_entities))


def initial_scores(spark: SparkSession, n_entities: int, n_triples: int) -> DataFrame:
    """``(i, value)`` with ``T / (N (T + N))`` for every entity id."""
    return spark.range(int(n_entities)).select(
        F.col("id").alias("i"), F.lit(initial_value(n_entities, n_triples)).alias("value"))


@dataclass
class RankResult:
    """Outcome of the loop: where the final vector is stored, and how it got there."""

    spark: SparkSession
    scores_path: str
    steps: int
    distance: float
    trace: list[tuple[int, float]] = field(default_factory=list)

    @property
    def scores(self) -> DataFrame:
        """``S_N`` as ``(i, value)``."""
        return self.spark.read.parquet(self.scores_path).select("i", "value")


class _SplitMatrix:
    """``P`` split by row into hub rows and the rest, stored once for the loop.

    ``P`` is written once with a hub flag as its folder.  The other rows are then
    dealt by ``i`` and written as a table bucketed (and sorted) by ``i``, one file a
    bucket; every step's vector is written the same way, so the step's join reads
    matching buckets with no exchange on either side.  Hub rows stay as plain
    files (split by size, not by bucket) and meet a broadcast copy of their scores.
    The hub ids are a small stored table.

    The tables are external ones in the current database, over folders this run
    made, and :meth:`release` drops them.  After a killed run they stay in a shared
    metastore: drop those named ``kgrank_<p or s>_<run>_<number>``.
    """

    def __init__(self, p: DataFrame, hot_rows: DataFrame, root: str):
        spark = p.sparkSession
        self.spark = spark
        self.root = root
        self.buckets = shuffle_partitions(spark)
        self.tag = uuid.uuid4().hex[:12]
        self.tables: list[str] = []
        hot_rows.select(F.col("i").cast("long"), F.lit(True).alias("hub")).distinct().write.parquet(f"{root}/hubs")
        self.hubs = F.broadcast(spark.read.parquet(f"{root}/hubs"))
        p.join(self.hubs, "i", "left").withColumn("hub", F.coalesce("hub", F.lit(False))) \
            .write.partitionBy("hub").parquet(f"{root}/rows")
        schema = "i long, j long, value double"
        parts = {flag: f"{root}/rows/hub={flag}" for flag in ("true", "false")}
        self.hot = spark.read.schema(schema).parquet(parts["true"]) if path_exists(spark, parts["true"]) else None
        rest = spark.read.schema(schema).parquet(parts["false"]) if path_exists(spark, parts["false"]) \
            else spark.createDataFrame([], schema)
        self.cold = self.save_bucketed(rest.repartition(self.buckets, "i"), f"{root}/p", "p")

    def save_bucketed(self, df: DataFrame, path: str, label: str, observation: Observation | None = None,
                      metric=None) -> DataFrame:
        name = f"kgrank_{label}_{self.tag}_{len(self.tables)}"
        if observation is not None:
            df = df.observe(observation, metric)
        df.write.bucketBy(self.buckets, "i").sortBy("i").option("path", path).saveAsTable(name)
        self.tables.append(name)
        return self.spark.table(name)

    def step(self, s: DataFrame, d: float, n_entities: int) -> DataFrame:
        s = s.select("i", F.col("value").alias("s"))
        products = self.cold.join(s, "i")
        if self.hot is not None:
            s_hot = s.join(self.hubs.select("i"), "i", "left_semi")
            products = self.hot.join(F.broadcast(s_hot), "i").unionByName(products)
        return products.groupBy(F.col("j").alias("i")).agg(
            (F.lit(d) * F.sum(F.col("value") * F.col("s")) + F.lit((1.0 - d) / n_entities)).alias("value"),
            F.max(F.when(F.col("i") == F.col("j"), F.col("s"))).alias("prev"),
        )

    def release(self) -> None:
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        delete_path(self.spark, self.root)


def _step_dir(root: str, k: int) -> str:
    """A folder of its own for each attempt at step ``k``: what a killed run left is never in the way."""
    return f"{root}/step={k:05d}-{uuid.uuid4().hex[:8]}"


def _stored_steps(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each completely stored step."""
    steps = {}
    for name in list_dirs(spark, root):
        if name.startswith("step=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            steps[int(name.split("=", 1)[1].split("-")[0])] = f"{root}/{name}"
    return steps


def _distance_metric():
    return F.sqrt(F.coalesce(F.sum((F.col("value") - F.col("prev")) ** 2), F.lit(0.0))).alias("distance")


def _iterate(matrix: _SplitMatrix, n_entities: int, n_triples: int, d: float, epsilon: float,
             max_iter: int, state_dir: str | None, stop_after: int | None) -> RankResult:
    spark = matrix.spark
    root = state_dir or scratch_path(spark, "rank")
    done = _stored_steps(spark, root)
    trace: list[tuple[int, float]] = []
    k, distance = 0, math.inf
    if done:
        # Resume: the stored step is read as a plain table (its bucket layout
        # is not recorded), so only this first step shuffles the vector.
        k = max(done)
        path = done[k]
        last = spark.read.parquet(path)
        distance = float(last.select(_distance_metric()).first()[0])
        s = last.select("i", "value")
    else:
        path = f"{matrix.root}/start"
        start = initial_scores(spark, n_entities, n_triples).repartition(matrix.buckets, "i")
        s = matrix.save_bucketed(start, path, "s")
    made: list[str] = []
    new_steps = 0
    try:
        while k < max_iter and not (k >= 1 and distance <= epsilon):
            if stop_after is not None and new_steps >= stop_after:
                break
            k += 1
            obs = Observation(f"rank_step_{k}")
            path = _step_dir(root, k)
            s = matrix.save_bucketed(matrix.step(s, d, n_entities), path, "s", obs, _distance_metric())
            distance = float(obs.get["distance"])
            if math.isnan(distance):
                raise ArithmeticError(f"step {k} produced NaN scores")
            trace.append((k, distance))
            if made:
                delete_path(spark, made.pop())
            made.append(path)
            new_steps += 1
    finally:
        matrix.release()
    return RankResult(spark, path, k, distance, trace)


def _check(n_entities: int, max_iter: int) -> None:
    if n_entities <= 0:
        raise ValueError("the graph has no terms to rank")
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")


def rank_entities(p: DataFrame, n_entities: int, n_triples: int, hot_rows: DataFrame | None = None,
                  d: float = DAMPING, epsilon: float = EPSILON, max_iter: int = MAX_ITER,
                  state_dir: str | None = None, stop_after: int | None = None) -> RankResult:
    """Iterate the damped walk over ``P`` (``(i, j, value)``, entity ids) to its stopping rule.

    ``hot_rows`` names hub entity ids ``(i)`` whose rows of ``P`` are joined by
    broadcast; when omitted they are found from ``P``'s row lengths.

    ``state_dir`` keeps each step's vector as ``step=k`` with its step number.
    If it already holds steps, the run continues from the last complete one,
    so a stopped run ends with the same result and the same step count.
    ``stop_after`` ends the run early after that many new steps (for tests of
    resumption); the result then reports the steps done so far.
    """
    _check(n_entities, max_iter)
    spark = p.sparkSession
    if hot_rows is None:
        counts = p.groupBy("i").agg(F.count(F.lit(1)).alias("n"))
        nnz = counts.agg(F.sum("n")).first()[0] or 0
        hot_rows = counts.filter(F.col("n") >= hot_threshold(int(nnz), shuffle_partitions(spark))).select("i")
    matrix = _SplitMatrix(p, hot_rows, scratch_path(spark, "walk-matrix"))
    return _iterate(matrix, n_entities, n_triples, d, epsilon, max_iter, state_dir, stop_after)


def rank_triples(f: DataFrame, entity_scores: DataFrame, hot_entities: DataFrame | None = None) -> DataFrame:
    """``S_T = F^T . S_N`` as ``(i, value)`` over triple ids.

    ``f`` is ``(i = entity, j = triple, value)``.  Hub entities meet a broadcast
    copy of their scores; the aggregate by triple has at most three inputs per
    key.
    """
    cells = f.select(F.col("i"), F.col("j"), F.col("value").alias("f"))
    scores = entity_scores.select("i", F.col("value").alias("s"))
    joined = lookup_join(cells, scores, "i", hot_entities)
    return joined.groupBy(F.col("j").alias("i")).agg(F.sum(F.col("f") * F.col("s")).alias("value"))


@dataclass
class GraphRanking:
    """A ranked graph: the stored encoding plus entity and triple scores by id."""

    graph: WalkGraph
    result: RankResult
    _triple_path: str | None = field(default=None, repr=False)

    @property
    def entity_scores(self) -> DataFrame:
        return self.result.scores

    def triple_scores(self) -> DataFrame:
        """``S_T`` as ``(i, value)``; computed and stored at the first call."""
        if self._triple_path is None:
            path = scratch_path(self.graph.spark, "triple-scores")
            rank_triples(self.graph.f(), self.result.scores, self._hot()).write.parquet(path)
            self._triple_path = path
        return self.graph.spark.read.parquet(self._triple_path)

    def _hot(self) -> DataFrame:
        return self.graph.hot_entities().withColumnRenamed("entity_id", "i")

    def term_scores(self) -> DataFrame:
        """``(term, score)`` for every distinct term."""
        return self.graph.entities.join(
            self.result.scores.withColumnRenamed("i", "entity_id"), "entity_id"
        ).select("term", F.col("value").alias("score"))

    def triple_term_scores(self) -> DataFrame:
        """``(s, p, o, score)`` for every distinct triple."""
        return self.graph.triples.join(
            self.triple_scores().withColumnRenamed("i", "triple_id"), "triple_id"
        ).select("s", "p", "o", F.col("value").alias("score"))


def rank_graph(graph: WalkGraph, d: float = DAMPING, epsilon: float = EPSILON,
               max_iter: int = MAX_ITER, state_dir: str | None = None,
               stop_after: int | None = None) -> GraphRanking:
    """Build ``P`` from a stored graph and run the loop on it."""
    spark = graph.spark
    # A row of P has at most three cells per triple of its term, so the hub
    # rows of P are among the terms of large degree.
    if not graph.n_entities:
        path = scratch_path(spark, "no-scores")
        spark.createDataFrame([], "i long, value double").write.parquet(path)
        return GraphRanking(graph, RankResult(spark, path, 0, 0.0))
    threshold = hot_threshold(3 * (graph.n_entities + 6 * graph.n_triples), shuffle_partitions(spark))
    hot = graph.entities.filter(3 * F.col("edges") >= threshold).select(F.col("entity_id").alias("i"))
    result = rank_entities(walk_matrix(graph.incidence), graph.n_entities, graph.n_triples, hot, d, epsilon,
                           max_iter, state_dir, stop_after)
    return GraphRanking(graph, result)
