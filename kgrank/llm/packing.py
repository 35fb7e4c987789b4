"""Best-fit packing of documents into training sequences, with conflicts.

A document goes to the tightest bin that has room and no conflict.  Bins stand in
order of their room left; the search begins at the tightest one that fits and moves
to the next larger until one is compatible.  Each bin carries two bitmaps: one for
duplicate clusters, which may appear once, and one for sources, which may take a few
places each.  Sources and clusters that cannot conflict need no bits.

Tables often hold a source or a group of copies side by side, which cannot share bins.
So the pieces, without their texts, are first dealt evenly over all tasks.  Each task packs
a bounded number at a time, the longest first, and a large source or cluster burdens no
single task.  The pieces of bins that stay under-filled are then packed again together.

Defined results: texts longer than a bin are cut into whole bins and a rest.  Empty
and null texts take a place of length 0.  Null sources and null clusters never
conflict.  Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.session import scratch_path, shuffle_partitions

#: Pieces packed together; more would need more memory.
ROUND = 16_384
#: Bins filled to less than this share are packed again.
FULL = 0.95


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int, places: int) -> list[int]:
    """The bin of each piece, longest first; bins are numbered from 0."""
    many = [s for s, n in Counter(sources).items() if n > places and s is not None]
    block = (1 << places) - 1
    source_bits = {s: block << (places * k) for k, s in enumerate(many)}
    cluster_bit = {c: 1 << k for k, c in enumerate(
        c for c, n in Counter(clusters).items() if n > 1 and c is not None)}
    room: list[tuple[int, int]] = []  # (left, bin) in order
    held: list[list[int]] = []  # source and cluster bitmaps of each bin
    home = [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        size, own, once = lengths[item], source_bits.get(sources[item], 0), cluster_bit.get(clusters[item], 0)
        at = bisect_left(room, (size, -1))
        while at < len(room):
            taken = held[room[at][1]]
            if not taken[1] & once and (not own or taken[0] & own != own):
                break
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(held)
            held.append([0, 0])
        free = own & ~held[chosen][0]
        held[chosen][0] |= free & -free
        held[chosen][1] |= once
        insort(room, (left - size, chosen))
        home[item] = chosen
    return home


def _pack_rows(capacity: int, places: int, tasks_before: int = 0):
    """Adds ``bin_id`` and the tokens ``held`` by the bin; ids go on after those of ``tasks_before`` tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = (tasks_before + TaskContext.get().partitionId()) << 36
        waiting: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            nonlocal first
            table = pa.Table.from_batches(waiting).combine_chunks()
            home = best_fit(*(table[c].to_pylist() for c in ("n_tokens", "source", "cluster")), capacity, places)
            bins = pa.array([first + k for k in home], pa.int64())
            first += max(home) + 1
            held = np.bincount(home, table["n_tokens"].to_numpy()).astype(np.int64)[home]
            return table.append_column("bin_id", bins).append_column("held", pa.array(held)).to_batches()[0]

        for batch in batches:
            for part in (batch.slice(at, ROUND) for at in range(0, batch.num_rows, ROUND)):
                if waiting and sum(x.num_rows for x in waiting) + part.num_rows > ROUND:
                    yield packed()
                    waiting = []
                waiting.append(part)
        if waiting:
            yield packed()
    return run


def pack(docs: DataFrame, length: Column, source: Column, cluster: Column, capacity: int = 8192,
         places: int = 8, id_col: str = "doc_id") -> DataFrame:
    """``(bin_id, doc_id, source, start, n_tokens)``: which part of which document each bin holds.

    ``length`` counts a document's tokens; a bin holds ``capacity`` of them, at most
    ``places`` documents of one source and one document of each duplicate cluster.
    """
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), source.cast("string").alias("source"),
                        cluster.alias("cluster"), F.coalesce(length, F.lit(0)).cast("long").alias("_length"))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("_length") - 1, F.lit(0)),
                                  F.lit(capacity).cast("long")))
    pieces = sized.withColumn("start", starts).select(
        "doc_id", "source", "start", F.least(F.col("_length") - F.col("start"), F.lit(capacity)).alias("n_tokens"),
        "cluster")
    spark = docs.sparkSession
    path, tasks = scratch_path(spark, "packing"), shuffle_partitions(spark)
    schema = ", ".join(f"{k} {kind}" for k, kind in [*pieces.dtypes, ("bin_id", "long"), ("held", "long")])
    # Rows of one input split arrive together, so each task mixes its rows as well.
    mixed = F.xxhash64("doc_id", "start", "cluster")
    pieces.repartition(tasks).sortWithinPartitions(mixed) \
        .mapInArrow(_pack_rows(capacity, places), schema).write.parquet(path)
    packed = spark.read.parquet(path)
    full = F.col("held") >= FULL * capacity
    loose = packed.filter(~full).select(pieces.columns)
    again = loose.repartition(-(-loose.count() // ROUND) or 1).sortWithinPartitions(mixed) \
        .mapInArrow(_pack_rows(capacity, places, tasks), schema)
    return packed.filter(full).unionByName(again).select("bin_id", "doc_id", "source", "start", "n_tokens")


def pack_texts(docs: DataFrame, capacity: int = 8192, places: int = 8, text_col: str = "text") -> DataFrame:
    """Pack whole texts by their words; texts that are equal but for case and white space are one cluster."""
    words = F.regexp_count(F.col(text_col), F.lit(r"\S+"))
    same = F.when(words > 0, F.xxhash64(F.regexp_replace(F.lower(F.trim(F.col(text_col))), r"\s+", " ")))
    return pack(docs, words, F.col("source"), same, capacity, places)
