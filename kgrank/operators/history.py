"""How term scores changed from month to month while a graph grew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.operators.graph import build_walk_graph
from kgrank.operators.rank import rank_graph
from kgrank.session import delete_path, scratch_path


def score_history(triples: DataFrame) -> DataFrame:
    """``(month, term, score, relative, previous)`` from ``(s, p, o, arrived_at)``.

    The graph of a month (UTC) holds each distinct triple that arrived before its end, once;
    triples without a time were always there.  A month in which nothing arrived has no rows.
    ``relative`` is the score divided by the mean score of the month's terms, and ``previous``
    the term's ``relative`` in the month before, so growth of the graph alone shows no change.

    Each triple's first month is stored once; every month is then ranked from that table.
    """
    spark, base = triples.sparkSession, scratch_path(triples.sparkSession, "history")
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("arrived_at").cast("timestamp")) / 86_400_000_000).cast("int"))
    dated = triples.select("s", "p", "o", F.trunc(day, "month").alias("month"))
    dated.groupBy("s", "p", "o", "month").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{base}/arrivals")
    arrivals = spark.read.parquet(f"{base}/arrivals")
    first = F.when(F.count("month") == F.count(F.lit(1)), F.min("month"))
    arrivals.groupBy("s", "p", "o").agg(first.alias("first")).write.parquet(f"{base}/first")
    firsts = spark.read.parquet(f"{base}/first")
    months = [r.month for r in arrivals.select("month").distinct().orderBy("month").collect() if r.month]

    parts, before = [], None
    for month in months:
        there = firsts.filter(F.col("first").isNull() | (F.col("first") <= F.lit(month))).select("s", "p", "o")
        graph = build_walk_graph(there, f"{base}/graph-{month}")
        scores = rank_graph(graph).term_scores()
        mean = scores.agg(F.avg("score")).first()[0]
        scores.select("term", "score", (F.col("score") / mean).alias("relative")).write.parquet(f"{base}/scores-{month}")
        delete_path(spark, graph.path)
        now = spark.read.parquet(f"{base}/scores-{month}")
        old = F.lit(None).cast("double").alias("previous")
        with_old = now.select("*", old) if before is None else \
            now.join(before.select("term", F.col("relative").alias("previous")), "term", "left")
        parts.append(with_old.select(F.lit(month).alias("month"), "term", "score", "relative", "previous"))
        before = now
    if not parts:
        return spark.createDataFrame([], "month date, term string, score double, relative double, previous double")
    return reduce(DataFrame.unionByName, parts)
