"""Near-duplicate documents by SetSketch registers, likelihood and exact checks.

A document is the set of its word shingles.  Each set is summarised by registers
that hold exponentially spaced, truncated minimums: sketches of parts merge by
maximum, and similar sets agree in many registers.  Four registers at a time form
a band; documents that agree in a band are candidates.

1. Documents with equal sets become one class, so thousands of copies cost one.
2. Every band bucket is compared with its most central member, the class that
   shares most buckets with others.  This links a large group of variants with
   about one comparison a member.
3. Candidates are first estimated by the joint likelihood of both sketches and
   then confirmed on the full sets.
4. Members of a bucket that are still in different components are compared with
   each other in blocks of bounded size, so no link between two texts is lost.

Defined results: null and empty texts have an empty set and link with nothing.
Rows that repeat an id share one component, reached by any of their texts.  A
null id gets a null component and is kept.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.llm.words import mix, shingles
from kgrank.operators.linkage import connect
from kgrank.session import scratch_path

BANDS, ROWS = 24, 4
REGISTERS = BANDS * ROWS
#: Register scale: value k covers minimums around base^-k; 16 bits hold the range.
BASE, RATE, TOP = 1.001, 20.0, 65535
#: Shingles held on either side of one block comparison; a short text counts as LEAST of them, which bounds the texts too.
BLOCK, LEAST = 1_000_000, 200

_FACTOR = np.random.default_rng(7).integers(1, 2**63, (REGISTERS, 1), dtype=np.uint64) | np.uint64(1)


def registers(members: np.ndarray) -> np.ndarray:
    """The 96 16-bit registers of a set of 64-bit hashes."""
    low = np.full(REGISTERS, np.uint64(2**64 - 1))
    for at in range(0, len(members), 1024):
        values = members[at:at + 1024] * _FACTOR
        np.minimum(low, values.min(axis=1), out=low)
    share = (low.astype(np.float64) + 1) / 2.0**64
    point = -np.log1p(-np.minimum(share, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(point) / np.log(BASE)), 0, TOP).astype("<u2")


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of set pairs that makes their registers most likely.

    ``a`` and ``b`` hold one row of registers a pair.  The likelihood uses how
    often the first, the second or neither register is larger, given both sizes.
    """
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 201)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)

    def larger(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    p, q = larger(u - (1 - u) * grid), larger((1 - u) - u * grid)
    tiny = 1e-12
    fit = more * np.log(p + tiny) + less * np.log(q + tiny) \
        + (a.shape[1] - more - less) * np.log(np.maximum(1 - p - q, 0) + tiny)
    return np.take_along_axis(grid, fit.argmax(1)[:, None], 1)[:, 0]


def _sketch_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, one, two, regs = [], [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), size)
                count.append(len(found))
                one.append(int(np.bitwise_xor.reduce(found)) if len(found) else 0)
                two.append(int(mix(found ^ np.uint64(11)).sum(dtype=np.uint64)) if len(found) else 0)
                regs.append(registers(found).tobytes() if len(found) else None)
            as_long = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (one, two)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()), *as_long, pa.array(regs, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "registers"])
    return run


def _set_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), size).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "members"])
    return run


def _estimates(floor: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 2000) for at in range(0, batch.num_rows, 2000)):
                a, b = (np.frombuffer(b"".join(part.column(k).to_pylist()), "<u2").reshape(-1, REGISTERS)
                        for k in (2, 3))
                sizes = (part.column(k).to_numpy(zero_copy_only=False).astype(float) for k in (4, 5))
                likely = likely_similarity(a, b, *sizes) >= floor
                yield part.select([0, 1]).filter(pa.array(likely))
    return run


def _block_links(percent: int):
    """Links between members of different components in one block of a bucket."""
    def run(block: pa.Table) -> pa.Table:
        ids, parts = block["id"].to_numpy(), block["component"].to_numpy()
        asks = block["asks"].to_numpy(zero_copy_only=False).astype(bool)
        lists = block["members"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        values = lists.flatten().to_numpy()
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, column, seen = np.unique(values, return_inverse=True, return_counts=True)
        shared = seen[column] > 1  # only these can be in an intersection
        _, column = np.unique(column[shared], return_inverse=True)
        owner = owner[shared]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        asking, width = np.flatnonzero(asks), 2048
        a, b = [], []
        for at in range(0, len(asking), 512):
            rows = asking[at:at + 512]
            common = np.zeros((len(rows), len(ids)), np.float32)
            for left in range(0, int(column[-1]) + 1 if len(column) else 0, width):
                lo, hi = np.searchsorted(column, (left, left + width))
                dense = np.zeros((len(ids), width), np.float32)
                dense[owner[lo:hi], column[lo:hi] - left] = 1
                common += dense[rows] @ dense.T
            union = sizes[rows][:, None] + sizes[None, :] - common
            hit = (100 * common >= percent * union) & (parts[rows][:, None] != parts[None, :])
            for k, row in enumerate(rows):
                near = np.flatnonzero(hit[k])
                for j in near[np.unique(parts[near], return_index=True)[1]]:  # one link to each component
                    a.append(int(ids[row]))
                    b.append(int(ids[j]))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``(doc_id, n_shingles, component_id, kept)``.

    Documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  ``component_id`` is the smallest
    id reachable by links; the document that has it is kept.
    """
    spark = docs.sparkSession
    base = scratch_path(spark, "near-copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(texts.mapInArrow(
        _sketch_rows(words), "doc_id long, n_shingles long, set_a long, set_b long, registers binary"), "sketches")
    sets = sketches.filter("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles") \
        .agg(F.min("doc_id").alias("class_id"))
    rows = stored(sketches.select("doc_id", "n_shingles", "set_a", "set_b")
                  .join(sets, ["set_a", "set_b", "n_shingles"], "left")
                  .select("doc_id", "n_shingles", "class_id"), "rows")
    classes = sketches.join(sets.select("set_a", "set_b", "class_id"), ["set_a", "set_b"]) \
        .filter("doc_id = class_id").dropDuplicates(["set_a", "set_b"]) \
        .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "registers")
    classes = stored(classes, "classes")

    # Band buckets with two members or more, and each one's most central member.
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                        lambda k: F.xxhash64(k, F.substring("registers", k * (2 * ROWS) + 1, F.lit(2 * ROWS))))
    buckets = classes.select("id", "n", F.explode(bands).alias("band"))
    sizes = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = stored(buckets.join(sizes, "band"), "buckets")
    weight = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    centre = shared.join(weight, "id").groupBy("band") \
        .agg(F.max(F.struct("weight", F.negative("id").alias("rank"), "n")).alias("top")) \
        .select("band", F.negative("top.rank").alias("a"), F.col("top.n").alias("na"))
    close = F.expr(f"100 * least(na, n) >= {percent} * greatest(na, n)")  # else no link is possible
    pairs = shared.join(centre, "band").filter("a <> id").filter(close) \
        .select("a", F.col("id").alias("b")).distinct()

    # Estimated by both sketches, then confirmed on the full sets.
    p = percent / 100
    floor = p - 5 * (p * (1 - p) / REGISTERS) ** 0.5
    half = classes.select(F.col("id").alias("a"), F.col("registers").alias("ra"), F.col("n").alias("na"))
    other = classes.select(F.col("id").alias("b"), F.col("registers").alias("rb"), F.col("n").alias("nb"))
    likely = pairs.join(half, "a").join(other, "b").select("a", "b", "ra", "rb", "na", "nb") \
        .mapInArrow(_estimates(floor), "a long, b long")
    full = stored(texts.withColumnRenamed("doc_id", "id").join(shared.select("id").distinct(), "id", "left_semi")
                  .mapInArrow(_set_rows(words), "id long, members array<long>"), "sets")
    common = F.size(F.array_intersect("ma", "mb"))
    links = likely.join(full.select(F.col("id").alias("a"), F.col("members").alias("ma")), "a") \
        .join(full.select(F.col("id").alias("b"), F.col("members").alias("mb")), "b") \
        .filter(100 * common >= percent * (F.size("ma") + F.size("mb") - common)).select("a", "b")
    links = stored(links, "links")

    links = links.unionByName(stored(_rest_of_buckets(shared, connect(spark, links), full, percent), "more-links"))
    parts = connect(spark, links).withColumnRenamed("node", "class_id")
    out = rows.join(parts, "class_id", "left") \
        .withColumn("component_id", F.coalesce("component", "class_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id",
                      F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _rest_of_buckets(shared: DataFrame, parts: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: links between bucket members that the central ones left apart.

    In each bucket, members outside its main component ask all members whose size allows
    a link.  Askers and members are dealt into blocks of about ``BLOCK`` shingles, and a
    unit holds one block of either, so members are copied once for each block of askers,
    however large the bucket is.  Buckets with equal members count once.
    """
    members = shared.filter("size > 2").join(parts.withColumnRenamed("node", "id"), "id", "left") \
        .select("band", "id", "n", F.coalesce("component", "id").alias("component"))
    load = F.greatest("n", F.lit(LEAST))
    by_part = members.groupBy("band", "component").agg(
        F.count(F.lit(1)).alias("k"), F.sum(load).alias("load"), F.bit_xor(F.xxhash64("id")).alias("mark"))
    open_buckets = by_part.groupBy("band").agg(
        F.max(F.struct("k", "component", "load")).alias("main"), F.count(F.lit(1)).alias("parts"),
        F.sum("load").alias("load"), F.sum("k").alias("k"), F.bit_xor("mark").alias("mark")) \
        .filter("parts > 1").groupBy("mark", "k").agg(F.min_by(F.struct(
            "band", F.col("main.component").alias("main"), F.ceil(F.col("load") / BLOCK).cast("int").alias("blocks"),
            F.ceil((F.col("load") - F.col("main.load")) / BLOCK).cast("int").alias("ask_blocks")), "band").alias("one")) \
        .select("one.*")
    dealt = members.join(open_buckets, "band").withColumn("outside", F.col("component") != F.col("main"))
    reach = dealt.filter("outside").groupBy("band").agg(F.min("n").alias("least"), F.max("n").alias("most"))

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    answers = dealt.join(reach, "band").filter(f"100 * n >= {percent} * least and {percent} * n <= 100 * most") \
        .select("band", "id", "component", F.lit(False).alias("asks"), own("blocks").alias("to"),
                every("ask_blocks").alias("of"))
    askers = dealt.filter("outside").select("band", "id", "component", F.lit(True).alias("asks"),
                                            every("blocks").alias("to"), own("ask_blocks").alias("of"))
    return answers.unionByName(askers).join(full, "id") \
        .groupBy("band", "of", "to").applyInArrow(_block_links(percent), "a long, b long")
