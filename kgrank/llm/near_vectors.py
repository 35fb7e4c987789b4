"""Near-duplicate embeddings by Euclidean hashing and exact cosine checks.

Vectors are scaled to length 1, where a cosine is a Euclidean distance.  Each of
several tables hashes a vector by quantised random projections; near vectors often
fall into the same bucket.  Most vectors meet only strangers there, so a first pass
compares 256 sign bits of each and sends on those that may have a partner.  Their
vectors alone follow into the buckets, which are compared in blocks of bounded size with
exact cosines in double precision.  A pair counts in the first table that brings
it together, so links are counted without listing them.  Equal vectors are hashed and
compared once, with the weight of their number.

The number of projections grows with the logarithm of the table's rows, which keeps
buckets of unrelated vectors small, and the number of tables follows from the recall
asked for at the lowest similarity.

Defined results: vectors that are null, zero or hold null or non-finite components
link with nothing.  Vectors of different lengths never link.  Rows that repeat an id
share one component.  A null id links with nothing, gets a null component and is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.llm.words import mix
from kgrank.operators.linkage import connect
from kgrank.operators.skew import hot_keys, hot_threshold, lookup_or_null
from kgrank.session import scratch_path, shuffle_partitions

#: Width of a projection's steps; vectors compared in one block of a bucket.
WIDTH, BLOCK = 2.5, 1024
#: Sign bits of a vector; rows of the first pass in one call, about.
BITS, CHUNK = 256, 16_384


def meeting_chance(distance: float) -> float:
    """How often one quantised projection agrees for two points this far apart."""
    r = WIDTH / distance
    return erf(r / sqrt(2)) - 2 / (sqrt(2 * pi) * r) * (1 - exp(-r * r / 2))


def plan_tables(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Projections a table, and tables, for unrelated vectors to meet about once a table."""
    near, far = meeting_chance(max(sqrt(2 - 2 * cosine), 0.05)), meeting_chance(sqrt(2))
    projections = max(4, ceil(log(max(rows, 2)) / -log(far)))
    return projections, ceil(log(1 - recall) / log(1 - near ** projections))


def most_different_bits(cosine: float) -> int:
    """Sign bits in which two vectors of this cosine differ at most, but for one pair in a billion."""
    share = acos(max(-1.0, min(1.0, cosine))) / pi
    return ceil(BITS * share + 6 * sqrt(BITS * share * (1 - share)))


def _hashed(projections: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, tuple[np.ndarray, ...]] = {}
        for batch in batches:
            units, keys, signs = [], [], []
            for value in batch.column(1):
                v = np.array(value.as_py() or [], dtype=float)  # null components become nan
                size = np.linalg.norm(v) if len(v) and np.isfinite(v).all() else 0.0
                if not size or not np.isfinite(size):
                    units.append(None)
                    keys.append([])
                    signs.append(None)
                    continue
                if len(v) not in planes:
                    rng = np.random.default_rng(len(v))
                    planes[len(v)] = (rng.normal(size=(tables * projections, len(v))),
                                      rng.uniform(0, WIDTH, tables * projections), rng.normal(size=(BITS, len(v))))
                slope, shift, sides = planes[len(v)]
                steps = np.floor((slope @ (v / size) + shift) / WIDTH).astype(np.int64).view(np.uint64)
                key = np.arange(tables, dtype=np.uint64) + np.uint64(len(v) << 20)
                for column in steps.reshape(tables, projections).T:
                    key = mix(key + np.uint64(0x9E3779B97F4A7C15)) ^ column
                units.append(v.tobytes())
                signs.append(np.packbits(sides @ v > 0).tobytes())
                keys.append(mix(key).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(units, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(signs, pa.binary())], ["vec_id", "vector", "keys", "signs"])
    return run


def _with_likely_partner(limit: int):
    """The rows of many units that differ from another row of their unit in ``limit`` sign bits or fewer."""
    def run(rows: pa.Table) -> pa.Table:
        unit = rows["unit"].to_numpy()
        order = np.argsort(unit, kind="stable")
        unit = unit[order]
        signs = np.frombuffer(b"".join(rows["signs"].to_pylist()), np.uint64).reshape(len(unit), -1)[order]
        likely, first, step = np.zeros(len(unit), bool), np.arange(len(unit)), 1
        while True:  # each row with the next of its unit, the next but one, and so on
            first = first[first + step < len(unit)]
            first = first[unit[first] == unit[first + step]]
            if not len(first):
                break
            near = first[np.bitwise_count(signs[first] ^ signs[first + step]).sum(1) <= limit]
            likely[near] = likely[near + step] = True
            step += 1
        return rows.select(["table", "key", "vec_id"]).take(pa.array(order[likely]))
    return run


def _compare(cosine: float):
    def run(unit: pa.Table) -> pa.Table:
        vectors = np.frombuffer(b"".join(unit["vector"].to_pylist()), float).reshape(unit.num_rows, -1)
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        rows = unit["rows"].to_numpy()  # how many have this vector
        ids, table = unit["vec_id"].to_numpy(), unit["table"][0].as_py()
        keys = np.array(unit["keys"].to_pylist(), np.int64).reshape(unit.num_rows, -1)[:, :table]
        own, left, right = (unit[c].to_numpy() for c in ("own", "left", "right"))
        mine, other = np.flatnonzero(own == left), np.flatnonzero(own == right)
        near = vectors[mine] @ vectors[other].T >= cosine
        if left[0] == right[0]:
            np.fill_diagonal(near, False)
        for k in range(table):  # counted there already
            near &= keys[mine, k][:, None] != keys[other, k][None, :]
        counts, least = np.zeros(len(ids), np.int64), ids.copy()
        counts[mine] += near @ rows[other]
        if left[0] != right[0]:
            counts[other] += rows[mine] @ near
        while len(mine):  # the smallest id that links of this unit lead to
            before, last = least.copy(), np.iinfo(np.int64).max
            least[mine] = np.minimum(least[mine], np.where(near, least[other][None, :], last).min(1, initial=last))
            least[other] = np.minimum(least[other], np.where(near, least[mine][:, None], last).min(0, initial=last))
            if (before == least).all():
                break
        linked = np.flatnonzero(counts)
        a, n, b = ids[linked], counts[linked], least[linked]
        return pa.table({"a": pa.array(a, pa.int64()), "n": pa.array(n, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _buckets(members: DataFrame) -> DataFrame:
    """``(table, key, size)`` of the buckets with two members or more."""
    return members.groupBy("table", "key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")


def _in_blocks(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """``members`` of ``buckets`` dealt into units ``(left, right)``, one for each pair of blocks."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("vec_id", F.lit("block")), blocks).cast("int")
    return members.join(buckets, ["table", "key"]) \
        .select(*members.columns, own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("to")) \
        .withColumns({"left": F.least("own", "to"), "right": F.greatest("own", "to")}).drop("to")


def _partnered(members: DataFrame, buckets: DataFrame, cosine: float) -> DataFrame:
    """``(table, key, vec_id)``: the bucket members that may link with another member, by their sign bits."""
    units = _in_blocks(members, buckets).withColumn("unit", F.xxhash64("table", "key", "left", "right"))
    calls = (buckets.agg(F.sum(F.col("size") * F.ceil(F.col("size") / BLOCK))).first()[0] or 0) // CHUNK + 1
    return units.select("table", "key", "vec_id", "signs", "unit").groupBy(F.pmod("unit", F.lit(calls))) \
        .applyInArrow(_with_likely_partner(most_different_bits(cosine)), "table int, key long, vec_id long").distinct()


def near_vectors(rows: DataFrame, cosine: float = 0.95, recall: float = 0.97,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``(vec_id, n_links, component_id, kept)``.

    ``n_links`` counts the other vectors with a cosine of at least ``cosine``;
    ``recall`` is the share of such pairs found when all lie at that limit.
    """
    spark = rows.sparkSession
    base = scratch_path(spark, "near-vectors")
    projections, tables = plan_tables(rows.count(), cosine, recall)
    rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>")) \
        .mapInArrow(_hashed(projections, tables), "vec_id long, vector binary, keys array<long>, signs binary") \
        .write.parquet(f"{base}/hashed")
    hashed = spark.read.parquet(f"{base}/hashed")
    # Equal vectors share two independent hashes; the row of their smallest id stands for all of them.
    same = F.when(F.col("vector").isNotNull() & F.col("vec_id").isNotNull(),
                  F.struct(*(F.xxhash64(F.lit(k), "vector").alias(f"mark{k}") for k in (1, 2))))
    rows = hashed.select("vec_id", same.alias("same"))
    rows.filter("same is not null").groupBy("same").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("rows")) \
        .write.parquet(f"{base}/different")
    different = spark.read.parquet(f"{base}/different")
    # An id may be repeated, with its vector or another one.
    standing = hashed.withColumn("same", same).join(different.withColumnRenamed("first", "vec_id"), ["vec_id", "same"])
    standing.dropDuplicates(["same"]).write.parquet(f"{base}/compared")
    compared = spark.read.parquet(f"{base}/compared")
    members = compared.select("vec_id", "signs", F.posexplode("keys").alias("table", "key"))
    _buckets(members).write.parquet(f"{base}/buckets")
    _partnered(members, spark.read.parquet(f"{base}/buckets"), cosine).write.parquet(f"{base}/partnered")
    partnered = spark.read.parquet(f"{base}/partnered")
    units = _in_blocks(partnered, _buckets(partnered)).join(compared.drop("signs", "same"), "vec_id")
    units.groupBy("table", "key", "left", "right").applyInArrow(_compare(cosine), "a long, n long, b long") \
        .write.parquet(f"{base}/links")
    links = spark.read.parquet(f"{base}/links")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n_links"))
    parts = connect(spark, links.select("a", "b")).select(F.col("node").alias("first"), "component")
    found = different.join(counts, "first", "left").join(parts, "first", "left").select(
        "same", (F.coalesce("n_links", F.lit(0)) + F.col("rows") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    hot = hot_keys(rows, "same", hot_threshold(rows.count(), shuffle_partitions(spark)))
    return lookup_or_null(rows, found, "same", hot).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
