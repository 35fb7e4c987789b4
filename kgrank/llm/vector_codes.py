"""Vectors as short codes: each part of a vector by the nearest entry of its codebook.

Components become integers and vectors are cut into equal parts.  Each part position has a
codebook, which starts as that part of the vectors with the smallest ids and is moved to the
means of the parts nearest to each entry a few times.

The nearest entries are found on a trie over the distinct parts of a block.  The distances of
all entries are added up dimension by dimension on the way down, depth first, so parts that
begin alike share that work and repeated parts cost nothing.  At a leaf, the nearest entry takes
the part's sum, weighted by how often the part occurs.  All arithmetic is in whole numbers, so
results do not depend on how rows are dealt to tasks.

Defined results: vectors that are null or hold null or non-finite components have no row.
Repeated rows are encoded each.  Among equally near entries, the first counts.  An entry that no
part is nearest to stays as it is.  Vectors of different lengths, of a length that the number
of parts does not divide, or with components too large for whole numbers of 64 bits end the job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.operators.skew import hot_keys, hot_threshold, lookup_or_null
from kgrank.session import scratch_path, shuffle_partitions


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null for a vector that is not wholly finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def stacked(lists: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    sizes = np.unique(np.diff(lists.offsets.to_numpy()))
    if len(sizes) > 1:
        raise ValueError(f"vectors of different lengths: {sizes[0]} and {sizes[-1]}")
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` and its squared distance, for sorted distinct ``parts``."""
    code, error = np.zeros((2, len(parts)), np.int64)
    # Rows below a node share their first ``depth`` components, whose distances are added up in ``shared``.
    nodes = [(0, len(parts), 0, np.zeros(len(book), np.int64))]
    while nodes:
        start, end, depth, shared = nodes.pop()
        if depth == parts.shape[1]:
            code[start], error[start] = shared.argmin(), shared.min()
            continue
        column = parts[start:end, depth]
        cuts = start + np.concatenate(([0], np.flatnonzero(np.diff(column)) + 1, [end - start]))
        sizes = np.diff(cuts)
        for k in np.flatnonzero(sizes > 1):
            step = parts[cuts[k], depth] - book[:, depth]
            nodes.append((cuts[k], cuts[k + 1], depth + 1, shared + step * step))
        leaves = cuts[:-1][sizes == 1]
        if len(leaves):  # nothing branches below: finish them together
            total = np.tile(shared, (len(leaves), 1))
            for at in range(depth, parts.shape[1]):
                step = parts[leaves, at, None] - book[None, :, at]
                total += step * step
            code[leaves], error[leaves] = total.argmin(1), total.min(1)
    return code, error


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, and which of them each row is."""
    order = np.lexsort(rows.T[::-1])
    new = np.concatenate(([False], (rows[order[1:]] != rows[order[:-1]]).any(1)))
    which = np.empty(len(rows), np.int64)
    which[order] = np.cumsum(new)
    return rows[order[np.concatenate(([True], new[1:]))]], which


def _blocks(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each part position with the block's distinct parts and which of them each row has."""
    vectors = stacked(batch.column("x"))
    if vectors.shape[1] != books.shape[0] * books.shape[2]:
        raise ValueError(f"a vector has {vectors.shape[1]} components, others {books.shape[0] * books.shape[2]}")
    if vectors.size and float(np.abs(vectors).max()) ** 2 * 4 * books.shape[2] >= 2**63:
        raise ValueError("a component is too large to be squared in 64 bits")
    for part, rows in enumerate(np.split(vectors, len(books), axis=1)):
        yield part, *_distinct(rows)


def _entry_sums(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, uses = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            if batch.num_rows:
                for part, rows, which in _blocks(batch, books):
                    weight, (code, _) = np.bincount(which), nearest(rows, books[part])
                    np.add.at(totals[part], code, rows * weight[:, None])
                    np.add.at(uses[part], code, weight)
        part, entry = np.nonzero(uses)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
            "n": pa.array(uses[part, entry]), "total": pa.array(list(totals[part, entry]), pa.list_(pa.int64()))})
    return run


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, turns: int = 4) -> np.ndarray:
    """Codebooks as ``[part, entry, component]`` from ``(vec_id, x)``, after ``turns`` moves to the means."""
    seeds = [r.x for r in vectors.orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).collect()]
    if not seeds:
        return np.zeros((parts, 0, 0), np.int64)
    if len(set(map(len, seeds))) > 1:
        raise ValueError("vectors of different lengths")
    first = np.array(seeds, np.int64)
    if first.shape[1] % parts:
        raise ValueError(f"{parts} parts do not divide {first.shape[1]} components")
    books = np.stack(np.split(first, parts, axis=1))
    for _ in range(turns):
        sums = vectors.select("x").mapInArrow(_entry_sums(books), "part int, entry int, n long, total array<long>")
        moved = sums.groupBy("part", "entry").agg(F.sum("n"), F.array(
            *(F.sum(F.col("total")[k]) for k in range(books.shape[2])))).collect()  # a row for each entry at most
        books = books.copy()
        for part, entry, n, total in moved:
            books[part, entry] = np.array(total) // n
    return books


def _coded(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, errors = np.zeros((batch.num_rows, len(books)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for part, rows, which in _blocks(batch, books):
                code, error = nearest(rows, books[part])
                codes[:, part] = code[which]
                errors += error[which]
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "code": pa.array([row.tobytes() for row in codes], pa.binary()), "error": pa.array(errors)})
    return run


def compress(rows: DataFrame, parts: int = 4, entries: int = 256, turns: int = 4, scale: int = 1024,
             id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") \
        -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error, label_error)`` for each vector, and the codebooks.

    ``code`` has one byte a part, so ``entries`` may be 256 at most.  ``error`` is the squared distance
    between the vector and what its code stands for, and ``label_error`` its sum over the vector's label.
    """
    if entries > 256:
        raise ValueError("a code has one byte a part: 256 entries at most")
    spark, base = rows.sparkSession, scratch_path(rows.sparkSession, "vector-codes")
    rows.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                whole_numbers(F.col(vector_col), scale).alias("x")).filter("x is not null").write.parquet(f"{base}/whole")
    whole = spark.read.parquet(f"{base}/whole")
    books = learn_codebooks(whole.select("vec_id", "x"), parts, entries, turns)
    kinds = {f.name: f.dataType.simpleString() for f in whole.schema}
    whole.mapInArrow(_coded(books), f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long") \
        .write.parquet(f"{base}/coded")
    coded = spark.read.parquet(f"{base}/coded").withColumn("_label", F.struct("label"))  # nulls are equal in a struct
    sums = coded.groupBy("_label").agg(F.sum("error").alias("label_error"))
    hot = hot_keys(coded, "_label", hot_threshold(coded.count(), shuffle_partitions(spark)))
    return lookup_or_null(coded, sums, "_label", hot).drop("_label"), books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
