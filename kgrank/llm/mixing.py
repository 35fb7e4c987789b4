"""Mixing sources to target weights, steered by what a labelled table tells about quality.

A document belongs to its own source wholly, and to each class of a labelled table
(such as good and poor quality) as far as a classifier fitted on that table says.
Nonnegative document rates are then fitted by least squares, so that the tokens of
each source and the expected tokens of each class (rate x tokens x posterior) meet
their targets together.

The fit is a projected gradient descent.  Documents of one source with one posterior
get the same rate, so it runs over their token sums: one row for each source, which
works out its own part of a step.  Only a few numbers for each class pass through the
driver, whatever the number of documents or sources.

Defined results: null and empty texts have no tokens and the posterior of an empty
text.  Rows without a source keep their tokens as a group.  Without a classifier, or with labels of one
class only, sources alone decide.  Repeated rows and null ids are rows like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.session import scratch_path

#: Pairs of neighbouring bytes are counted in this many buckets.
FEATURES_LOG2 = 12
_PIECE = 1 << 20
#: Labelled rows of each class that the classifier is fitted on, about.
SAMPLE_ROWS = 1000
#: Posteriors are given in steps of one part in this many.
GRADES = 64
#: How far above its lowest possible tokens a class's target lies at least.
ROOM = 1.05
#: Columns that :func:`mix` adds.
RESULTS = ("n_tokens", "classes", "posterior", "rate", "unmet")


@dataclass
class Classes:
    """A softmax over the classes of a labelled table: a row of weights and an offset for each."""

    names: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    def posterior(self, text: str | None) -> np.ndarray:
        """Chance of each class in steps of one part in ``GRADES``."""
        odds = self.weights @ features(text) + self.offsets
        chance = np.exp(odds - odds.max())
        # Rounding the running sum keeps the parts nonnegative and their sum at 1.
        return np.diff(np.round(GRADES * np.cumsum(chance) / chance.sum()), prepend=0) / GRADES


def features(text: str | None) -> np.ndarray:
    """Roots of the shares of all pairs of neighbouring bytes, which tell letters, case and signs; a unit vector."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(1 << FEATURES_LOG2)
    for at in range(0, len(raw) - 1, _PIECE):
        part = raw[at:at + _PIECE + 1].astype(np.uint32)
        pairs = ((part[:-1] << 8 | part[1:]) * np.uint32(2654435761)) >> np.uint32(32 - FEATURES_LOG2)
        counts += np.bincount(pairs, minlength=len(counts))
    return np.sqrt(counts / max(counts.sum(), 1))


def _tokens(text_col: str) -> Column:
    text = F.trim(F.coalesce(F.col(text_col), F.lit("")))
    return F.when(text == "", 0).otherwise(F.size(F.split(text, r"\s+"))).cast("long")


def learn(docs: DataFrame, labels: DataFrame, label_col: str = "quality", rows: int = SAMPLE_ROWS,
          id_col: str = "doc_id", text_col: str = "text") -> Classes | None:
    """A softmax classifier of the classes in ``labels``, fitted on about ``rows`` texts of each.

    ``labels`` holds ids and few different labels.  None if fewer than two classes have texts.
    """
    marked = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("string").alias("_class")).dropna()
    counts = {r[0]: r[1] for r in marked.groupBy("_class").count().collect()}
    if len(counts) < 2:
        return None
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows / n))))
    chosen = marked.filter(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < share[F.col("_class")] * (1 << 20))
    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).dropna() \
        .join(F.broadcast(chosen), "_id").select("_class", "_text").distinct()

    @F.pandas_udf("array<double>")
    def seen(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    path = scratch_path(docs.sparkSession, "labelled")
    sample.select("_class", seen("_text").alias("_seen")).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    names = sorted(r[0] for r in stored.select("_class").distinct().collect())
    if len(names) < 2:
        return None
    numbers = F.array_position(F.array(*map(F.lit, names)), F.col("_class")) - 1
    fitted = LogisticRegression(family="multinomial", maxIter=50, regParam=1e-4) \
        .fit(stored.select(numbers.cast("double").alias("label"), array_to_vector("_seen").alias("features")))
    return Classes(names, fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray())


def classify(docs: DataFrame, model: Classes | None, text_col: str = "text") -> DataFrame:
    """``docs`` with the names of all ``classes`` and the ``posterior`` of each, which sum to 1."""
    if model is None:
        return docs.withColumns({"classes": F.array(F.lit("all")), "posterior": F.array(F.lit(1.0))})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def posterior(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.posterior)

    return docs.withColumns({"classes": F.array(*map(F.lit, model.names)), "posterior": posterior(F.col(text_col))})


def _rates(batch: pa.RecordBatch, moves: list[np.ndarray], least: float) -> tuple[np.ndarray, ...]:
    """Follow the steps so far for some sources.

    Returns their first groups, each group's tokens, posterior and rate, what each source is over
    its goal, its mean posterior, and how posteriors vary within sources.
    """
    cells = batch.column("cells")
    first = cells.offsets.to_numpy()[:-1] - cells.offsets[0].as_py()
    tokens, posterior = (cells.flatten().field(k) for k in (0, 1))
    n = tokens.to_numpy(zero_copy_only=False)
    q = posterior.flatten().to_numpy(zero_copy_only=False).reshape(len(n), -1)
    goal = batch.column("goal").to_numpy(zero_copy_only=False)
    held = np.diff(np.append(first, len(n)))
    rate, free = np.ones(len(n)), n
    for move in [*moves, None]:
        own = np.maximum(np.add.reduceat(free, first), 1e-9)
        mean = np.add.reduceat(free[:, None] * q, first) / own[:, None]
        over = np.add.reduceat(n * rate, first) - goal
        if move is not None:
            rate = np.maximum(rate - np.repeat(over / own - mean @ move, held) - q @ move, least)
            free = n * (rate > least)  # a step is sized by what can still move both ways
    spread = (q * free[:, None]).T @ q - (mean * own[:, None]).T @ mean
    return first, n, q, rate, over, mean, spread


def _totals(moves: list[np.ndarray], least: float) -> Callable:
    """Sums over sources: class tokens, what sources are over by class, the miss, and how classes vary within sources."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, n, q, rate, over, mean, spread = _rates(batch, moves, least)
                found = np.concatenate(((n * rate) @ q, over @ mean, [np.abs(over).sum()], spread.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(range(len(found)), pa.int32()), pa.array(found)], ["k", "x"])
    return sums


def _final(moves: list[np.ndarray], least: float) -> Callable:
    """The rate of each group of a source."""
    def rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, n, _, rate, *_ = _rates(batch, moves, least)
                source = batch.column("_source").take(pa.array(np.repeat(np.arange(len(first)), np.diff(np.append(first, len(n))))))
                yield pa.RecordBatch.from_arrays(
                    [source, batch.column("cells").flatten().field(1), pa.array(rate)], ["_source", "_posterior", "rate"])
    return rates


def mix(docs: DataFrame, source_col: str, model: Classes | None = None, targets: dict[str, float] | None = None,
        favour: dict[str, float] | None = None, evenness: float = 0.3, least: float = 0.0, text_col: str = "text",
        most_steps: int = 40) -> DataFrame:
    """``docs`` with ``n_tokens`` (words), ``classes``, ``posterior``, ``rate`` and ``unmet``.

    ``targets`` weighs the sources; by default each gets its own share to the power
    of ``1 - evenness``, which lifts small sources.  The total is the smallest at which
    no source shrinks.  ``model`` (see :func:`learn`) gives the classes, and ``favour`` how much a
    token of each class should weigh against others, 1 if not named.  ``least`` is the
    lowest rate a document may get; the total grows where a class needs it.
    ``unmet`` is the share of all tokens by which sources and classes still miss their targets after
    ``most_steps`` steps, the same for all rows: under 0.0001 unless targets can't be met.
    Columns of ``docs`` with the name of a result are replaced.
    """
    spark, docs = docs.sparkSession, docs.drop(*(set(RESULTS) - {source_col, text_col}))
    path = scratch_path(spark, "mixing")
    classify(docs.withColumn("n_tokens", _tokens(text_col)), model, text_col).write.parquet(f"{path}/documents")
    stored = spark.read.parquet(f"{path}/documents")

    source, tokens = F.col(source_col).cast("string").alias("_source"), F.sum("n_tokens").cast("double")
    wanted = F.create_map(*(F.lit(x) for k, w in targets.items() for x in (str(k), float(w)))) if targets else None
    weight = F.coalesce(wanted[F.col("_source")], F.lit(0.0)) if targets else F.pow("own", F.lit(1 - evenness))
    stored.groupBy(source, "posterior").agg(tokens.alias("n")) \
        .groupBy("_source").agg(F.sum("n").alias("own"), F.collect_list(F.struct("n", "posterior")).alias("cells")) \
        .withColumn("weight", F.when(F.col("_source").isNotNull(), weight)).write.parquet(f"{path}/sources")
    sources = spark.read.parquet(f"{path}/sources")
    lift = sources.filter("weight > 0").agg(F.max(F.col("own") / F.col("weight"))).first()[0] or 0.0

    def summed(goals: DataFrame, moves: list[np.ndarray]) -> np.ndarray:
        rows = goals.mapInArrow(_totals(moves, least), "k int, x double").groupBy("k").sum("x").collect()
        return np.array([x for _, x in sorted(map(tuple, rows))])

    names = model.names if model else ["all"]
    size = len(names)
    goals = sources.withColumn("goal", F.coalesce(F.col("weight") * lift, F.col("own")))
    found, moves, unmet = summed(goals, []), [], 0.0
    if len(found):
        total, now = goals.agg(F.sum("goal")).first()[0], found[:size]
        share = now * np.array([(favour or {}).get(k, 1.0) for k in names])
        goal = total * share / max(share.sum(), 1e-300)
        grown = (least * now[goal > 0] / goal[goal > 0]).max(initial=0.0)
        grown = max(1.0, grown * (ROOM if favour else 1))
        goals, goal, total = goals.withColumn("goal", F.col("goal") * grown), goal * grown, total * grown
        while True:
            found = summed(goals, moves)
            now, over, missed = found[:size], found[size:2 * size], found[2 * size]
            unmet = float((missed + np.abs(now - goal).sum()) / max(total, 1e-300))
            if unmet <= 1e-4 or len(moves) == most_steps:
                break
            # What a class weight moves once each source has made up for it; classes that can't be told apart stay.
            values, axes = np.linalg.eigh(found[2 * size + 1:].reshape(size, size))
            scale = (axes * np.where(values > 1e-4 * total, 1 / np.maximum(values, 1e-300), 0)) @ axes.T
            moves.append(scale @ (now - goal - over))
    goals.mapInArrow(_final(moves, least), "_source string, _posterior array<double>, rate double") \
        .write.parquet(f"{path}/rates")
    rates = spark.read.parquet(f"{path}/rates")
    keys = rates["_source"], rates["_posterior"]
    same = stored[source_col].cast("string").eqNullSafe(keys[0]) & (stored["posterior"] == keys[1])
    return stored.join(rates, same).drop(*keys).withColumn("unmet", F.lit(unmet))


def copies(rate: Column, key: Column) -> Column:
    """Whole copies for a rate: its whole part, and one more with the chance of the rest."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return (F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def repeated(docs: DataFrame, source_col: str, model: Classes | None = None,
             favour: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` mixed by repeating rows of scarce sources and favoured classes; every row stays at least once."""
    own = {c: f"_own_{c}" for c in docs.columns if c in RESULTS}  # kept apart from the results
    source, key, text = (own.get(c, c) for c in (source_col, id_col, text_col))
    mixed = mix(docs.withColumnsRenamed(own), source, model, favour=favour, least=1.0, text_col=text)
    times = F.explode(F.array_repeat(F.lit(0), copies(F.col("rate"), F.col(key))))
    return mixed.select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns), times.alias("_copy")).drop("_copy")
