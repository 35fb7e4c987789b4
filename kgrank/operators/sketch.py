"""Cheap estimates for sizing and skew planning.

* :func:`approx_graph_statistics` -- HyperLogLog counts of distinct triples
  and distinct terms (Spark's DataSketches HLL functions).  Each task builds
  one small sketch; only sketches are merged, so nothing is shuffled by key.
* :func:`heavy_hitter_terms` -- hub terms holding a given share of all triple
  positions.  Spark's frequent-items pass (bounded counters per partition)
  proposes candidates; a second pass counts only those, exactly, against a
  broadcast of the bounded candidate set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: 2^16 registers give a relative standard
# error of about 0.4%, so a 2% error lies beyond four deviations; a partial
# sketch is at most 32 KB.
DEFAULT_LG_K = 16


def approx_graph_statistics(triples: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One row ``(n_triples_est, n_entities_est)`` as doubles.

    Distinct triples are sketched by a 64-bit hash of the three terms;
    terms by their strings, over all positions at once.
    """
    # One pass: every term slot carries its triple's hash, so both sketches
    # are built by the same aggregate (a triple's three slots add one value).
    slots = triples.select(F.xxhash64("s", "p", "o").alias("h"), F.explode(F.array("s", "p", "o")).alias("term"))
    return slots.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("h", lg_k)).cast("double").alias("n_triples_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg("term", lg_k)).cast("double").alias("n_entities_est"),
    )


def heavy_hitter_terms(triples: DataFrame, share: float = 0.01, floor: float = 0.5) -> DataFrame:
    """``(term, degree_est)`` for every term filling at least ``share`` of all
    triple positions; none below ``floor * share`` is reported.

    Candidates come from ``DataFrame.stat.freqItems`` with support
    ``floor * share`` (no false negatives, at most ``1 / support`` items);
    their degrees are then counted exactly.  Terms between the two bounds are
    reported when their exact degree reaches the midpoint.
    """
    terms = triples.select(F.explode(F.array("s", "p", "o")).alias("term"))
    support = share * floor
    row = terms.stat.freqItems(["term"], support).first()
    candidates = list(row[0]) if row and row[0] else []
    slots = 3 * triples.count()
    spark = triples.sparkSession
    if not candidates or slots == 0:
        return spark.createDataFrame([], "term string, degree_est double")
    cand = spark.createDataFrame([(c,) for c in candidates if c is not None], "term string")
    degrees = terms.join(F.broadcast(cand), "term", "left_semi").groupBy("term") \
        .agg(F.count(F.lit(1)).cast("double").alias("degree_est"))
    cut = slots * share * (1 + floor) / 2
    return degrees.filter(F.col("degree_est") >= F.lit(cut))
