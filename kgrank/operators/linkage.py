"""Connected components of an undirected graph given as pairs of ids.

Edges are rewired by alternating star steps: every node first points its larger
neighbours, then its smaller ones, at the smallest node it knows.  The number of
rounds grows with the logarithm of the longest path, and each round costs a few
aggregates and joins over the edges.  Minimums are partial aggregates, so a hub
is reduced before any shuffle; the joins are plain inner joins whose crowded
partitions Spark splits at run time.  Every round is written to the shared
scratch folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kgrank.session import delete_path, scratch_path


def _star_round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over ``(hi, lo)`` with hi > lo."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.filter("v > u").join(nearest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
    root = large.groupBy("hi").agg(F.min("lo").alias("m"))
    rest = large.join(root, "hi").filter("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return rest.unionByName(root.select("hi", F.col("m").alias("lo"))).distinct()


def connect(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)`` that has a partner.

    ``component`` is the smallest id reachable from the node.  Self links and
    links with a null end are ignored; a node without partners has no row.
    """
    base = scratch_path(spark, "linkage")
    edges = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")) \
        .filter("a is not null and b is not null and a <> b").distinct()
    before, made = None, []
    for k in count():
        seen = Observation()
        path = f"{base}/round={k}"
        edges.observe(seen, F.count(F.lit(1)).alias("n"),
                      F.expr("bit_xor(xxhash64(hi, lo))").alias("mark")).write.parquet(path)
        made.append(path)
        if len(made) > 2:
            delete_path(spark, made.pop(0))
        now = (seen.get["n"], seen.get["mark"])
        edges = spark.read.schema("hi long, lo long").parquet(path)
        if now == before or not now[0]:
            break
        before, edges = now, _star_round(edges)
    tops = edges.select(F.col("lo").alias("node")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")) \
        .unionByName(tops.select("node", F.col("node").alias("component")))
