"""Structured Streaming over landing N-Triples lines.

Input is any streaming DataFrame with a ``line`` column (plus origin columns
such as ``file_name``, ``line_no`` and ``arrived_at``), for example a file
source over a landing folder.  Lines are parsed with the same JVM-side
expressions as the batch reader.

Exactly-once results across restarts come from two mechanisms:

* append-only outputs use Spark's file sink, whose commit log makes readers
  see each batch's files exactly once;
* per-batch outputs written from ``foreachBatch`` go to a folder named by the
  batch id and are skipped when already committed, so a replayed batch (same
  id, same input, same restored state) is never written twice.

Dropping duplicates and keeping running degrees hold per-key state in the
state store, which is partitioned by key like any shuffle, so it grows across
executors with the number of distinct triples and terms.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kgrank.operators.graph import build_walk_graph
from kgrank.operators.rank import rank_graph
from kgrank.session import delete_path, list_dirs, path_exists, scratch_path
from kgrank.sources.ntriples import INVALID, classify_lines, parse_lines

ORIGIN = ["file_name", "line_no", "arrived_at"]


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", path) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def parsed_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid lines as ``(*keep, s, p, o)``; comments, blanks and invalid lines dropped."""
    return parse_lines(lines, "line", skip_invalid=True, keep=keep)


def ingest_ntriples(lines: DataFrame, out: str, quarantine: str, checkpoint: str,
                    available_now: bool = True) -> list[StreamingQuery]:
    """Append parsed triples with their origin to ``out`` and invalid lines to ``quarantine``.

    Late files are kept: nothing is dropped for its arrival time.  Returns the
    two running queries (triples, quarantine).
    """
    keep = [c for c in ORIGIN if c in lines.columns]
    triples = parsed_lines(lines, keep)
    bad = classify_lines(lines).filter(F.col("_status") == INVALID).drop("_parts", "_status")
    return [
        _start(triples, out, f"{checkpoint}/triples", available_now),
        _start(bad, quarantine, f"{checkpoint}/quarantine", available_now),
    ]


def distinct_graph_parts(lines: DataFrame, triples_out: str, terms_out: str, checkpoint: str,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Append each new distinct triple and each new distinct term once.

    The number of rows in ``triples_out`` and ``terms_out`` is the current
    count of distinct triples and terms (see :func:`read_graph_counts`).
    """
    triples = parsed_lines(lines)
    distinct_t = triples.dropDuplicates(["s", "p", "o"])
    distinct_e = triples.select(F.explode(F.array("s", "p", "o")).alias("term")).dropDuplicates(["term"])
    return [
        _start(distinct_t, triples_out, f"{checkpoint}/triples", available_now),
        _start(distinct_e, terms_out, f"{checkpoint}/terms", available_now),
    ]


def read_graph_counts(spark: SparkSession, triples_out: str, terms_out: str) -> DataFrame:
    """``(n_triples, n_entities)`` from the outputs of :func:`distinct_graph_parts`."""
    n_t = spark.read.parquet(triples_out).count() if path_exists(spark, triples_out) else 0
    n_e = spark.read.parquet(terms_out).count() if path_exists(spark, terms_out) else 0
    return spark.createDataFrame([(n_t, n_e)], "n_triples long, n_entities long")


def _complete(spark: SparkSession, folder: str) -> str | None:
    """The completely written attempt in one batch's folder."""
    attempts = (f"{folder}/{name}" for name in list_dirs(spark, folder))
    return next((path for path in attempts if path_exists(spark, f"{path}/_SUCCESS")), None)


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:08d}"


def _batches(spark: SparkSession, root: str) -> list[str]:
    """The folders of all batches, oldest first."""
    return [f"{root}/{name}" for name in sorted(list_dirs(spark, root)) if name.startswith("batch_id=")]


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All completely written batches; what a killed run left half-written is not read."""
    paths = [path for folder in _batches(spark, root) if (path := _complete(spark, folder))]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write ``df`` as batch ``batch_id`` of ``root`` unless already committed.

    Each attempt has a folder of its own and counts once its write is complete,
    so a retry never adds to what an earlier attempt left.  Only this batch's folder is
    looked at, however many came before.  Returns True when it wrote.
    """
    folder = _batch_folder(root, batch_id)
    if _complete(df.sparkSession, folder):
        return False
    df.write.parquet(f"{folder}/attempt={uuid.uuid4().hex[:12]}")
    return True


def running_term_degrees(lines: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep each term's count of (row, position) pairs current.

    Each batch writes the terms whose degree changed, with their new totals,
    under its batch id; :func:`read_term_degrees` takes the latest total per
    term (degrees never decrease, so the largest is the latest).
    """
    terms = parsed_lines(lines).select(F.explode(F.array("s", "p", "o")).alias("term"))
    degrees = terms.groupBy("term").agg(F.count(F.lit(1)).alias("degree"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, out, batch_id)

    writer = degrees.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_term_degrees(spark: SparkSession, out: str) -> DataFrame:
    updates = read_batches(spark, out, "term string, degree long")
    return updates.groupBy("term").agg(F.max("degree").alias("degree"))


def rerank_on_arrival(lines: DataFrame, graph_out: str, scores_out: str, checkpoint: str,
                      rank_graph_fn: Callable[[DataFrame], DataFrame] | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """After each batch, store its valid rows and re-rank the graph seen so far.

    ``rank_graph_fn(triples)`` ranks a bag of triples and returns
    ``(term, score)`` (by default the exact walk of :mod:`kgrank.operators.rank`);
    the scores of batch ``k`` cover every term seen up to ``k``.  Both the stored graph and the scores are written per batch id, so
    a restart resumes from the stored graph and scores.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_once(batch.select("s", "p", "o"), graph_out, batch_id)
        if _complete(spark, _batch_folder(scores_out, batch_id)):
            return
        seen = read_batches(spark, graph_out, "s string, p string, o string")
        if rank_graph_fn:
            write_batch_once(rank_graph_fn(seen), scores_out, batch_id)
            return
        encoded = scratch_path(spark, "rerank")
        write_batch_once(rank_graph(build_walk_graph(seen, encoded)).term_scores(), scores_out, batch_id)
        delete_path(spark, encoded)

    writer = parsed_lines(lines).writeStream.option("checkpointLocation", f"{checkpoint}/stream") \
        .foreachBatch(refresh)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_scores(spark: SparkSession, scores_out: str) -> DataFrame:
    """``(term, score)`` of the newest committed batch."""
    done = (_complete(spark, folder) for folder in reversed(_batches(spark, scores_out)))
    newest, schema = next(filter(None, done), None), "term string, score double"
    return spark.read.schema(schema).parquet(newest) if newest else spark.createDataFrame([], schema)


def newest_versions(lines: DataFrame) -> DataFrame:
    """The latest version of each line, or several if they arrived together; no time is the earliest."""
    age = F.rank().over(Window.partitionBy("file_name", "line_no").orderBy(F.desc_nulls_last("arrived_at")))
    return lines.distinct().withColumn("_age", age).filter("_age = 1").drop("_age")


def current_lines(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the newest version of every line while files land again or late.

    Each batch adds its own newest versions to ``out``, so it costs as much as what
    arrived; :func:`read_current_graph` settles which of them are current.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(newest_versions(batch), out, batch_id)

    writer = lines.select(*ORIGIN, "line").writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_current_graph(spark: SparkSession, out: str) -> DataFrame:
    """``(file_name, line_no, arrived_at, s, p, o)`` of the current lines that are valid triples."""
    stored = read_batches(spark, out, "file_name string, line_no long, arrived_at timestamp, line string")
    return parse_lines(newest_versions(stored), "line", skip_invalid=True, keep=ORIGIN).distinct()
