"""Term scores that follow a graph as files are added to it or withdrawn from it.

The scores are those of the damped walk at its fixed point, ``s = d P^T s + (1 - d) / N``.
With ``x`` a term's score times ``N``, divided by its degree, that is, for each term,

    degree * x  =  1 - d  +  d / 3 * (x_s + x_p + x_o, added up over the rows and positions that hold it)

Written this way, a changed row matters only to its own three terms: neither the size of the
graph nor the degree of a hub enters anybody else's equation.  What the two sides differ by is
stored as the term's ``rest``.  A change alters the rests of the terms it names; those that
are too large are moved into ``x``, which passes on smaller rests to the terms of the same rows,
until all are small.  So the work spreads from the change as far as it matters.

How large a rest may stay: if ``|rest| <= a (1 - d) + b degree`` for all terms, then no score is
off by more than the share ``a + b / ((1 - d) min x)``.  The second part lets hubs keep rests that
would hardly be felt by any one of their many neighbours.

State folder: ``triples/change=k`` has the rows of change ``k`` by term ids, with their counts
(negative for withdrawn ones), so a change adds to the stored graph without rewriting it.
``scores/change=k`` has all terms after change ``k``; earlier ones are no longer needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kgrank.operators.dictionary import read_dense_ids, write_dense_ids
from kgrank.operators.graph import OBJECT, PREDICATE, SUBJECT, build_walk_graph
from kgrank.operators.rank import DAMPING
from kgrank.operators.skew import hot_threshold, lookup_or_null
from kgrank.session import delete_path, list_dirs, path_exists, scratch_path, shuffle_partitions

#: Shares of a score that rests may make up: those like anyone's, and those of hubs.
OFF_ALL, OFF_HUBS = 0.004, 0.005
#: A rest is moved this many times over.  Anything below 2 converges, and this is faster than 1.
PUSH = 1.5
#: So many moves, at 16 bytes each, are sent to every task.
FEW = 1_000_000
_ROWS = "s long, p long, o long, cnt long"
_TERMS = "id long, term string, degree long, x double, rest double"


def _latest(spark: SparkSession, state: str) -> int | None:
    done = [int(name.split("=")[1]) for name in list_dirs(spark, f"{state}/scores")
            if path_exists(spark, f"{state}/scores/{name}/_SUCCESS")]
    return max(done, default=None)


def _rows(spark: SparkSession, state: str, last: int) -> DataFrame:
    """The triples of all changes up to ``last``: what a stopped later one left does not count."""
    return spark.read.schema(_ROWS).parquet(*(f"{state}/triples/change={k}" for k in range(last + 1)))


def _too_large(least: float) -> Column:
    return F.abs("rest") > (1 - DAMPING) * (OFF_ALL + OFF_HUBS * least * F.col("degree"))


def _passed_on(rows: DataFrame, moves: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """``(id, gain)``: what the terms in each row pass on when ``moves (id, move)`` are made.

    A few moves are sent to all tasks (``hubs`` is None); more are looked up by shuffles that spread hubs.
    """
    touched = rows
    for c in ("s", "p", "o"):
        step = moves.select(F.col("id").alias(c), F.col("move").alias(f"by_{c}"))
        touched = touched.join(F.broadcast(step), c, "left") if hubs is None else \
            lookup_or_null(touched, step, c, hubs.withColumnRenamed("id", c))
    passed = sum((F.coalesce(f"by_{c}", F.lit(0.0)) for c in ("s", "p", "o")), F.lit(0.0)) * F.col("cnt")
    return touched.filter("by_s is not null or by_p is not null or by_o is not null") \
        .select(F.explode(F.array("s", "p", "o")).alias("id"), passed.alias("passed")) \
        .groupBy("id").agg((F.sum("passed") * DAMPING / 3).alias("gain"))


def _settle(rows: DataFrame, terms: DataFrame, least: float) -> DataFrame:
    """``(id, new_x, new_rest)`` of all terms that change until no rest is too large.

    ``least`` is a guess at the smallest ``x``.  If a smaller one comes out, its terms would be less
    exact than promised, so the search goes on with that.
    """
    spark, base = rows.sparkSession, scratch_path(rows.sparkSession, "settled")
    total = terms.agg(F.sum("degree")).first()[0] or 0
    terms.filter(F.col("degree") >= hot_threshold(total, shuffle_partitions(spark))).select("id").write.parquet(f"{base}/hubs")
    hubs = spark.read.parquet(f"{base}/hubs")
    whole = terms.select("id", "degree", "x", "rest")
    found, turn = whole.filter(_too_large(least)), 0
    while True:
        seen = Observation()
        found.observe(seen, F.count_if(_too_large(least)).alias("open"), F.min("x").alias("least")) \
            .write.parquet(f"{base}/turn={turn}")
        if turn > 1:
            delete_path(spark, f"{base}/turn={turn - 2}")
        found = spark.read.parquet(f"{base}/turn={turn}")
        if not seen.get["open"]:
            smallest = seen.get["least"]
            if smallest is None or smallest >= least:
                return found.select("id", F.col("x").alias("new_x"), F.col("rest").alias("new_rest"))
            least = max(0.9 * smallest, least / 8)
            late = whole.join(found, "id", "left_anti").filter(_too_large(least))
            found = found.unionByName(late)
        else:
            push = PUSH * F.col("rest")
            moves = found.filter(_too_large(least)).select("id", (push / F.col("degree")).alias("move"))
            gains = _passed_on(rows, moves, None if seen.get["open"] <= FEW else hubs)
            moved = found.select("id", F.when(_too_large(least), push).otherwise(0.0).alias("out"), "degree", "x", "rest") \
                .select("id", (F.col("x") + F.col("out") / F.col("degree")).alias("now"), (F.col("rest") - F.col("out")).alias("gain"))
            sums = moved.unionByName(gains, allowMissingColumns=True).groupBy("id").agg(
                F.max("now").alias("now"), F.sum("gain").alias("gain"))
            # Terms reached for the first time start from what is stored of them.
            found = whole.join(sums, "id").select(
                "id", "degree", F.coalesce("now", "x").alias("x"),
                (F.col("gain") + F.when(F.col("now").isNull(), F.col("rest")).otherwise(0.0)).alias("rest"))
        turn += 1


def _store(state: str, change: int, terms: DataFrame, least: float) -> DataFrame:
    spark = terms.sparkSession
    settled = _settle(_rows(spark, state, change), terms, least)
    terms.join(settled, "id", "left").select(
        "id", "term", "degree", F.coalesce("new_x", "x").alias("x"), F.coalesce("new_rest", "rest").alias("rest")) \
        .write.mode("overwrite").parquet(f"{state}/scores/change={change}")
    return read_scores(spark, state)


def read_scores(spark: SparkSession, state: str) -> DataFrame:
    """``(term, score)`` after the latest complete change."""
    terms = spark.read.schema(_TERMS).parquet(f"{state}/scores/change={_latest(spark, state)}")
    return terms.select("term", (F.col("x") * F.col("degree") / max(terms.count(), 1)).alias("score"))


def start_scores(triples: DataFrame, state: str) -> DataFrame:
    """Score a graph ``(s, p, o)`` and store it in the new folder ``state``; ``(term, score)``."""
    spark = triples.sparkSession
    if _latest(spark, state) is not None:
        raise FileExistsError(f"{state} holds scores already")
    graph = build_walk_graph(triples, scratch_path(spark, "changing-graph"))

    def holder(bit: int) -> Column:
        return F.max(F.when(F.col("mask").bitwiseAND(F.lit(bit)) != 0, F.col("entity_id")))

    graph.incidence.groupBy("triple_id").agg(
        holder(SUBJECT).alias("s"), holder(PREDICATE).alias("p"), holder(OBJECT).alias("o"),
        (F.sum("c") / 3).cast("long").alias("cnt")).drop("triple_id").write.mode("overwrite").parquet(f"{state}/triples/change=0")
    # If every x were the same, the walk would only fall short by what its restarts spread evenly.
    even = graph.n_entities / max(3 * graph.n_rows, 1)
    terms = graph.entities.select(
        F.col("entity_id").alias("id"), "term", F.col("degree").cast("long").alias("degree"), F.lit(even).alias("x"),
        ((1 - DAMPING) * (1 - even * F.col("degree"))).alias("rest"))
    return _store(state, 0, terms, even / 4)


def change_scores(state: str, added: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Add and withdraw rows ``(s, p, o)`` and bring the scores in ``state`` up to date; ``(term, score)``.

    Every score is within 1% of the changed graph's.  Withdrawn rows must be in the stored graph.
    """
    spark = added.sparkSession
    last = _latest(spark, state)
    if last is None:
        raise FileNotFoundError(f"{state} holds no scores")
    base = scratch_path(spark, "change")
    terms = spark.read.schema(_TERMS).parquet(f"{state}/scores/change={last}")
    top, least = terms.agg(F.max("id"), F.min("x")).first()
    used = _rows(spark, state, last).agg(F.max(F.greatest("s", "p", "o"))).first()[0]
    first = max(-1 if k is None else k for k in (top, used)) + 1

    counted = added.select("s", "p", "o", F.lit(1).alias("n")).unionByName(withdrawn.select("s", "p", "o", F.lit(-1).alias("n")))
    counted.groupBy("s", "p", "o").agg(F.sum("n").alias("cnt")).filter("cnt <> 0").write.parquet(f"{base}/rows")
    changed = spark.read.parquet(f"{base}/rows")
    named = changed.select(F.explode(F.array("s", "p", "o")).alias("term")).distinct()
    known = terms.join(named, "term", "left_semi")
    write_dense_ids(named.join(known, "term", "left_anti"), f"{base}/new")
    new = read_dense_ids(spark, f"{base}/new", "id").select(
        (F.col("id") + first).alias("id"), "term", F.lit(0).cast("long").alias("degree"), F.lit(0.0).alias("x"),
        F.lit(1 - DAMPING).alias("rest"))
    known.unionByName(new).write.parquet(f"{base}/named")
    named = spark.read.parquet(f"{base}/named")

    for c in ("s", "p", "o"):
        changed = changed.join(named.select(F.col("term").alias(c), F.col("id").alias(f"id_{c}"), F.col("x").alias(f"x_{c}")), c)
    changed.select(*(F.col(f"id_{c}").alias(c) for c in "spo"), "cnt", "x_s", "x_p", "x_o").write.parquet(f"{base}/coded")
    coded = spark.read.parquet(f"{base}/coded")
    coded.select("s", "p", "o", "cnt").write.mode("overwrite").parquet(f"{state}/triples/change={last + 1}")
    effects = coded.select(F.explode(F.array("s", "p", "o")).alias("id"), "cnt", (F.col("cnt") * F.expr("x_s + x_p + x_o")).alias("flow")) \
        .groupBy("id").agg(F.sum("cnt").alias("more"), (F.sum("flow") * DAMPING / 3).alias("inflow"))
    terms.unionByName(new).join(effects, "id", "left").na.fill(0, ["more", "inflow"]).select(
        "id", "term", (F.col("degree") + F.col("more")).alias("degree"), "x",
        (F.col("rest") + F.col("inflow") - F.col("x") * F.col("more")).alias("rest")) \
        .filter("degree > 0").write.parquet(f"{base}/terms")
    return _store(state, last + 1, spark.read.parquet(f"{base}/terms"), least or 0.05)
