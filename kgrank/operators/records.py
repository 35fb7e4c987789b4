"""What a graph without a schema says about its records.

* :func:`same_records`  -- one name for blank nodes that describe the same record
* :func:`merge_records` -- the graph with each such record once
* :func:`record_shapes` -- which sets of predicates subjects have, and how many have them
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.operators.entities import hot, renamed
from kgrank.operators.skew import lookup_join
from kgrank.session import delete_path, scratch_path


def _is_blank(term: str) -> Column:
    return F.col(term).startswith("_:")


def _marks(*columns: str) -> list[Column]:
    """Two independent 64-bit hashes: too many bits for two nodes to share both by chance."""
    return [F.xxhash64(F.lit(k), *columns).alias(f"mark{k}") for k in (1, 2)]


def _combined(when: Column | None = None) -> list[Column]:
    """The marks of a set as one pair of marks, whatever their order."""
    values = [F.col(f"mark{k}") if when is None else F.when(when, F.col(f"mark{k}")) for k in (1, 2)]
    return [F.coalesce(F.bit_xor(v), F.lit(0).cast("long")).alias(f"mark{k}") for k, v in enumerate(values, 1)]


def same_records(triples: DataFrame, path: str) -> DataFrame:
    """``(node, name)`` for each blank node, stored at ``path``.

    Nodes share a name if their triples can't tell them apart: both have the same predicates
    to and from the same terms or to and from blank nodes that share a name themselves.  The
    name is the first of them by code points.

    Nodes start out equal if their IRIs and literals are.  In each round, a node gets a new
    colour from the set of its neighbours' colours, until no more colours come up.  The
    number of rounds is that of the blank nodes on the longest path that tells two apart.
    Only nodes linked to other blank nodes take part, and only hashes are shuffled.
    """
    spark, base = triples.sparkSession, scratch_path(triples.sparkSession, "records")
    ends = triples.select(F.inline(F.array(
        F.struct(F.lit("s").alias("end"), F.col("s").alias("node"), "p", F.col("o").alias("other")),
        F.struct(F.lit("o").alias("end"), F.col("o").alias("node"), "p", F.col("s").alias("other")))))
    partner = F.when(_is_blank("other"), F.col("other"))
    known = F.when(~_is_blank("other"), F.col("other")).alias("known")
    ends.filter(_is_blank("node")).select("node", partner.alias("partner"), "end", "p", known) \
        .select("node", "partner", *_marks("end", "p", "known")).distinct().write.parquet(f"{base}/ends")
    ends = spark.read.parquet(f"{base}/ends")
    ends.groupBy("node").agg(*_combined(F.col("partner").isNull()), (F.count("partner") > 0).alias("linked")) \
        .write.parquet(f"{base}/start")
    start = spark.read.parquet(f"{base}/start")
    own = start.filter("linked").select("node", F.col("mark1").alias("own1"), F.col("mark2").alias("own2"))
    pairs = ends.filter("partner is not null").select("node", "partner", F.col("mark1").alias("by1"), F.col("mark2").alias("by2"))
    hot(pairs, "partner").write.parquet(f"{base}/hubs")
    hubs = spark.read.parquet(f"{base}/hubs")

    colours, count, turn = start.filter("linked").select("node", "mark1", "mark2"), -1, 0
    while (now := colours.select("mark1", "mark2").distinct().count()) > count:
        count, turn = now, turn + 1
        around = lookup_join(pairs, colours.withColumnRenamed("node", "partner"), "partner", hubs) \
            .select("node", *_marks("by1", "by2", "mark1", "mark2")).distinct().groupBy("node").agg(*_combined())
        around.join(own, "node").select("node", *_marks("own1", "own2", "mark1", "mark2")) \
            .write.parquet(f"{base}/turn={turn}")
        colours = spark.read.parquet(f"{base}/turn={turn}")
        if turn > 1:
            delete_path(spark, f"{base}/turn={turn - 1}")
    colour = F.struct("linked", "mark1", "mark2").alias("colour")
    last = start.filter("not linked").unionByName(colours.withColumn("linked", F.lit(True))).select("node", colour)
    names = last.groupBy("colour").agg(F.min("node").alias("name"))
    lookup_join(last, names, "colour", hot(last, "colour")).select("node", "name").write.parquet(path)
    return spark.read.parquet(path)


def merge_records(triples: DataFrame, path: str) -> DataFrame:
    """``(s, p, o)``: each distinct triple once, with blank nodes under their names.

    The map of names is stored at ``path``.
    """
    names = same_records(triples, path).withColumnRenamed("node", "term")
    return renamed(triples.select("s", "p", "o"), names, ("s", "o")).distinct()


def record_shapes(triples: DataFrame) -> DataFrame:
    """``(predicates, n_subjects, n_containing)``: each set of predicates that a subject has.

    ``n_subjects`` have exactly this set, ``n_containing`` these predicates and maybe more.

    A set that holds all of another's predicates holds its rarest one too, so sets meet only
    there: a common predicate brings together just the few sets that have no rarer one.
    """
    spark, base = triples.sparkSession, scratch_path(triples.sparkSession, "shapes")
    triples.select("s", "p").distinct().groupBy("s").agg(F.array_sort(F.collect_list("p")).alias("predicates")) \
        .groupBy("predicates").agg(F.count(F.lit(1)).alias("n_subjects")).write.parquet(base)
    shapes = spark.read.parquet(base)
    members = shapes.select("predicates", F.explode("predicates").alias("p"))
    spread = members.groupBy("p").agg(F.count(F.lit(1)).alias("n"))
    rarest = lookup_join(members, spread, "p", hot(members, "p")).groupBy("predicates").agg(
        F.min_by("p", F.struct("n", "p")).alias("p"))
    larger = shapes.select(F.explode("predicates").alias("p"), F.col("predicates").alias("larger"), "n_subjects")
    containing = rarest.join(larger, "p").filter(F.size(F.array_except("predicates", "larger")) == 0) \
        .groupBy("predicates").agg(F.sum("n_subjects").alias("n_containing"))
    return shapes.join(containing, "predicates").select("predicates", "n_subjects", "n_containing")
