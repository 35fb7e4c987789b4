"""Exact duplicates of documents, found by content-defined chunk recipes.

Each normalised text is cut where its own content says so, which makes equal
texts give equal chunks wherever they are stored.  A chunk is named by a short
64-bit identifier, checked against the chunk's SHA-256 digest: an identifier
that two different chunks share is replaced by a digest-based one.  Documents
are then equal when their ordered identifier lists are equal.  Long texts are
read once and never shuffled; only identifiers and digests move.  Everything
runs as built-in DataFrame functions.

Defined results: a null text counts as empty, and all empty texts are copies of
each other.  Rows that repeat an id are separate rows of the same group; a null
id never represents a group that has another id.  Other columns are ignored by
:func:`copy_groups` and kept by :func:`drop_copies`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.session import scratch_path

#: A chunk ends behind a word that ends in one of these letters, after 1,024
#: characters at least and 8,192 at most.
CHUNK = r"(?s).{1024,8191}?[dglmy] |.{1,8192}"


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")


def recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_sha256, chunks)``: per row, its chunks' identifiers and digests in order."""
    text = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("body"))
    return text.select(
        "doc_id", F.sha2("body", 256).alias("text_sha256"),
        F.transform(F.regexp_extract_all("body", F.lit(CHUNK), F.lit(0)),
                    lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest"))
                    ).alias("chunks"))


def _verified(stored: DataFrame) -> DataFrame:
    """``(doc_id, text_sha256, recipe)`` with identifiers that name one chunk each."""
    chunks = stored.select(F.explode("chunks").alias("c")).select("c.id", "c.digest").distinct()
    shared = chunks.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("id")
    # About n^2 / 2^65 identifiers are shared: a few hundred in 10^11 chunks.
    named = stored.withColumn("shared", shared.agg(F.collect_set("id")).scalar())
    return named.select(
        "doc_id", "text_sha256",
        F.transform("chunks", lambda c: F.when(F.array_contains("shared", c["id"]), F.hex(c["digest"]))
                    .otherwise(F.hex(c["id"]))).alias("recipe"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``(doc_id, keep_id, group_size, kept, text_sha256)``.

    ``keep_id`` is the smallest id among the documents with an equal text.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "recipes")
    recipes(docs, id_col, text_col).write.parquet(path)
    # The list is compared through its own digest, so a long recipe moves once.
    lists = _verified(spark.read.parquet(path)).select(
        "doc_id", "text_sha256", F.unhex(F.sha2(F.concat_ws(",", "recipe"), 256)).alias("recipe"))
    groups = lists.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # A text with thousands of copies crowds one partition of this join; Spark
    # splits such a partition at run time, as the other side has one row per text.
    return lists.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    spark = docs.sparkSession
    path = scratch_path(spark, "copies")
    copy_groups(docs, id_col, text_col).write.parquet(path)
    marks = spark.read.parquet(path)
    # An id that several rows carry cannot name the row to keep; those few rows
    # are compared by text instead.
    repeated = marks.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("doc_id")
    dropped = marks.filter("not kept").select("doc_id").unionByName(repeated).distinct()
    def same_id(other: DataFrame) -> Column:
        return docs[id_col].eqNullSafe(other["doc_id"])

    once = docs.join(dropped, same_id(dropped), "left_anti")
    keys = marks.filter("kept").select("doc_id", "text_sha256").distinct()
    several = docs.join(repeated, same_id(repeated), "left_semi") \
        .withColumn("_sha", F.sha2(normalised(F.col(text_col)), 256)).dropDuplicates([id_col, "_sha"])
    several = several.join(keys, several[id_col].eqNullSafe(keys["doc_id"]) & (several["_sha"] == keys["text_sha256"]),
                           "left_semi").drop("_sha")
    return once.unionByName(several)
