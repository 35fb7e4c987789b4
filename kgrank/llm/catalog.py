"""Ready-made queries over a folder of tables: whole tables in, whole results out."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.llm import (
    exact_copies, language, main_text, mixing, near_copies, near_vectors, packing, pieces, token_shards,
    toxicity, vector_codes, whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(modulus: int) -> Column:
    """Which of ``modulus`` folds a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap by 85% or more."""
    return near_copies.near_copies(_table(spark, folder, "documents"), words=3, percent=85)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that small sources weigh more in training, and poor texts half as much."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    model = mixing.learn(docs, _table(spark, folder, "labels"))
    return mixing.mix(docs, "source", model, favour={"0": 0.5}).drop("text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 8,192 words."""
    return packing.pack_texts(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, _table(spark, folder, "labels"), _fold(5) != 0)
    return toxicity.score(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal up to white space."""
    return exact_copies.copy_groups(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, whatever their labels."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.learn(docs, _fold(4) != 2)
    return language.identify(docs.drop("lang"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    return main_text.extract_pages(_table(spark, folder, "pages"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in training order; the vocabulary lies in ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_shards.write_shards(_table(spark, folder, "documents"), ranks)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to; the model lies in ``TOKENIZER_DIR``."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = pieces.encode(_table(spark, folder, "documents").select("doc_id", "text"), model)
    digests = coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                           F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"))
    return pieces.decode(digests, model).select("doc_id", "n_tokens", "ids_sha256",
                                                F.sha2("text", 256).alias("decoded_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, with what that loses."""
    coded, books = vector_codes.compress(_table(spark, folder, "embeddings"))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                        F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four components of largest variance, each scaled to variance 1."""
    return whitening.whiten(_table(spark, folder, "embeddings"))
