"""From raw documents to packed training sequences, in five stages.

Each stage gets what the stage before it kept, decides, and passes on the documents
that stay; its result is stored, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.llm import exact_copies, mixing, near_copies, packing, toxicity
from kgrank.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    model = toxicity.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model, name="_toxicity").filter("_toxicity < 0.5").drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose 5-word shingles overlap by 80% or more."""
    # Ids may be null or name several texts; id and text together name one row.
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    marks = near_copies.near_copies(keyed, id_col="_key").filter("not kept").select(F.col("doc_id").alias("_key"))
    return keyed.join(marks.distinct(), "_key", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; those of small sources, and of good quality, are repeated to reach their target weights."""
    model = mixing.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return mixing.repeated(docs, "source", model, favour={"0": 0.7})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Which part of which document each training sequence holds."""
    return packing.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{base}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
