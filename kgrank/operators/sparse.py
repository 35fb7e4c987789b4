"""Distributed sparse matrices and vectors in coordinate form.

A matrix is a DataFrame ``(i long, j long, value double)`` with at most one
row per ``(i, j)``; a vector is ``(i long, value double)``.  Cells that are
not stored are zero.  Every operator is a plain DataFrame plan, so Catalyst
prunes columns, pushes filters into the scan and picks join strategies.

Division follows IEEE 754 (``x / 0.0`` is an infinity, ``0 / 0`` is NaN)
instead of raising, as a numeric library is expected to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.operators.skew import hot_threshold
from kgrank.session import shuffle_partitions

#: Cells of the right matrix that a product sends to every executor at most.
BROADCAST_CELLS = 2_000_000
#: Products that a task sums at a time, few enough for its memory.
PRODUCTS_PER_TASK = 1_000_000


def coalesce_cells(cells: DataFrame) -> DataFrame:
    """Sum repeated coordinates into one stored cell each (a stored 0.0 stays)."""
    # Spark's sum starts from 0.0, which would turn a single stored -0.0 into 0.0.
    return cells.groupBy("i", "j").agg(
        F.when(F.count(F.lit(1)) == 1, F.first("value")).otherwise(F.sum("value")).alias("value"))


def matrix_from_cells(cells: DataFrame, name: str) -> DataFrame:
    """The named matrix of a ``(name, i, j, value)`` table, one cell per coordinate."""
    return coalesce_cells(cells.filter(F.col("name") == name).select("i", "j", "value"))


def vector_from_cells(cells: DataFrame, name: str) -> DataFrame:
    """The named column vector (cells with ``j = 0``) as ``(i, value)``."""
    return (
        cells.filter((F.col("name") == name) & (F.col("j") == 0))
        .groupBy("i").agg(F.sum("value").alias("value"))
    )


def matrix_shape(m: DataFrame) -> DataFrame:
    """One row ``(n_rows, n_cols)``: the largest stored index plus one."""
    return m.agg(
        (F.max("i") + 1).cast("long").alias("n_rows"),
        (F.max("j") + 1).cast("long").alias("n_cols"),
    )


def matrix_shapes(cells: DataFrame) -> DataFrame:
    """Shape of every named matrix of a ``(name, i, j, value)`` table."""
    return cells.groupBy("name").agg(
        (F.max("i") + 1).cast("long").alias("n_rows"),
        (F.max("j") + 1).cast("long").alias("n_cols"),
    )


def matrix_transpose(m: DataFrame) -> DataFrame:
    return m.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")


def matrix_scale(m: DataFrame, factor: float) -> DataFrame:
    return m.select("i", "j", (F.col("value") * F.lit(float(factor))).alias("value"))


def ieee_divide(x: Column, y: Column) -> Column:
    """``x / y`` with IEEE 754 results for a zero divisor instead of an error.

    ``pow(+-0.0, -1)`` is +-Infinity, so ``x * pow(y, -1)`` gives the signed
    infinity or NaN that float division gives, without ANSI mode raising.
    """
    return F.when(y == 0, x * F.pow(y, F.lit(-1.0))).otherwise(x / y)


def matrix_divide_scalar(m: DataFrame, divisor: float) -> DataFrame:
    return m.select("i", "j", ieee_divide(F.col("value"), F.lit(float(divisor))).alias("value"))


def matrix_reciprocal(m: DataFrame) -> DataFrame:
    """``1 / value`` on every stored cell (zero cells become infinities)."""
    return m.select("i", "j", ieee_divide(F.lit(1.0), F.col("value")).alias("value"))


def matrix_multiply(left: DataFrame, right: DataFrame, salt_hot: bool = True) -> DataFrame:
    """Sparse product ``left . right``; sums that come to zero are kept.

    The join is on ``left.j = right.i``.  A shared index with many cells on both sides has
    far more products than cells.  When ``salt_hot`` is set, the few indexes with the most
    products are therefore multiplied where their sums are made: ``left``'s cells are dealt by
    row and meet a broadcast copy of these rows of ``right``, so their products are never
    shuffled.  Other crowded indexes are spread over several buckets, to which the other side's
    cells are copied.  Those products, and all the rest, are shuffled once.
    """
    l = left.select(F.col("i"), F.col("j").alias("k"), F.col("value").alias("lv"))
    r = right.select(F.col("i").alias("k"), F.col("j"), F.col("value").alias("rv"))
    if not salt_hot:
        return _summed(l.join(r, "k").select("i", "j", (F.col("lv") * F.col("rv")).alias("value")))
    near, salts, n_products = _crowded_indexes(l, r)
    rest_l, rest_r = (side.join(near, "k", "left_anti") if near else side for side in (l, r))
    if salts:
        rest_l = rest_l.join(salts, "k", "left").select("i", "k", "lv", _spread("i", "l_salts").alias("l_salt"),
                                                        _copied("r_salts").alias("r_salt"))
        rest_r = rest_r.join(salts, "k", "left").select("j", "k", "rv", _spread("j", "r_salts").alias("r_salt"),
                                                        _copied("l_salts").alias("l_salt"))
    products = rest_l.join(rest_r, ["k", "l_salt", "r_salt"] if salts else ["k"]) \
        .select("i", "j", (F.col("lv") * F.col("rv")).alias("value"))
    if not near:
        return _summed(products)
    # Finished products have no k, so they pass the join as they are.
    no_index = F.lit(None).cast("long")
    dealt = products.select("i", "j", no_index.alias("k"), "value").unionByName(
        l.join(near, "k", "left_semi").select("i", no_index.alias("j"), "k", F.col("lv").alias("value"))) \
        .repartition(max(shuffle_partitions(left.sparkSession), -(-n_products // PRODUCTS_PER_TASK)), "i")
    rows = F.broadcast(r.join(near, "k", "left_semi").withColumnRenamed("j", "rj"))
    done = F.col("k").isNull()
    return _summed(dealt.join(rows, "k", "left").select(
        "i", F.when(done, F.col("j")).otherwise(F.col("rj")).alias("j"),
        F.when(done, F.col("value")).otherwise(F.col("value") * F.col("rv")).alias("value")))


def _summed(products: DataFrame) -> DataFrame:
    return products.groupBy("i", "j").agg(F.sum("value").alias("value"))


def _crowded_indexes(l: DataFrame, r: DataFrame) -> tuple[DataFrame | None, DataFrame | None, int]:
    """Indexes to multiply by broadcast ``(k)``, those to spread ``(k, l_salts, r_salts)``, and the number of products.

    An index is crowded if its cells on one side, or its products, would overfill a partition.
    At most a few per shuffle partition are.
    """
    spark = l.sparkSession
    width = shuffle_partitions(spark)
    counts = l.groupBy("k").agg(F.count(F.lit(1)).alias("ln")).join(
        r.groupBy("k").agg(F.count(F.lit(1)).alias("rn")), "k")
    n_products = F.col("ln") * F.col("rn")
    totals = [int(n or 0) for n in counts.agg(F.sum("ln"), F.sum("rn"), F.sum(n_products)).first()]
    l_most, r_most, most = (hot_threshold(n, width) for n in totals)
    crowded = counts.filter((F.col("ln") >= l_most) | (F.col("rn") >= r_most) | (n_products >= most)).collect()
    near, spread, room = [], [], BROADCAST_CELLS
    for k, ln, rn in sorted(crowded, key=lambda c: (-c.ln * c.rn, c.k)):
        if rn <= min(ln, room):
            near.append((k,))
            room -= rn
        else:
            spread.append((k, min(width, -(-ln // l_most)), min(width, -(-rn // r_most))))
    return (F.broadcast(spark.createDataFrame(near, "k long")) if near else None,
            F.broadcast(spark.createDataFrame(spread, "k long, l_salts int, r_salts int")) if spread else None,
            totals[2])


def _spread(by: str, salts: str) -> Column:
    return F.pmod(F.xxhash64(by), F.coalesce(salts, F.lit(1))).cast("int")


def _copied(salts: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(salts, F.lit(1)) - 1))


def matrix_multiply_reciprocal(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left . R'`` where ``R'`` holds ``1 / value`` on each stored cell of ``right``."""
    return matrix_multiply(left, matrix_reciprocal(right))


def matrix_vector_multiply(m: DataFrame, x: DataFrame) -> DataFrame:
    """``m . x`` for a vector ``x`` ``(i, value)``; rows with no match are absent."""
    as_matrix = x.select("i", F.lit(0).cast("long").alias("j"), "value")
    return matrix_multiply(m, as_matrix).select("i", "value")


class ShapeMismatch(ValueError):
    pass


def matrix_add(a: DataFrame, b: DataFrame, how: str = "outer",
               shape_a: tuple[int, int] | None = None,
               shape_b: tuple[int, int] | None = None) -> DataFrame:
    """Cell-wise sum of two matrices.

    ``how='outer'`` keeps every cell stored in either input (absent counts as
    zero); ``how='inner'`` keeps only cells stored in both.  When both shapes
    are declared they must agree in rows and columns.
    """
    if shape_a is not None and shape_b is not None and tuple(shape_a) != tuple(shape_b):
        raise ShapeMismatch(f"cannot add a {shape_a} matrix to a {shape_b} matrix")
    if how not in ("outer", "inner"):
        raise ValueError("how must be 'outer' or 'inner'")
    if how == "inner":
        return a.join(b.withColumnRenamed("value", "bv"), ["i", "j"]).select(
            "i", "j", (F.col("value") + F.col("bv")).alias("value"))
    # Outer: union then sum, which is a single partial aggregate instead of a
    # full outer join.
    return a.unionByName(b).groupBy("i", "j").agg(F.sum("value").alias("value"))


def constant_vector(spark: SparkSession, n: int, value: float) -> DataFrame:
    """Indexes ``0 .. n-1``, each with ``value``; generated in parallel."""
    return spark.range(int(n)).select(F.col("id").alias("i"), F.lit(float(value)).alias("value"))


def euclidean_distance(x: DataFrame, y: DataFrame) -> DataFrame:
    """One row: ``sqrt(sum((x[i] - y[i])^2))``, pairing entries by index.

    An index stored in only one vector counts as zero in the other.  Pairing is
    a union plus a keyed aggregate, so it needs no outer join.
    """
    paired = (
        x.select("i", F.col("value").alias("d"))
        .unionByName(y.select("i", (-F.col("value")).alias("d")))
        .groupBy("i").agg(F.sum("d").alias("d"))
    )
    return paired.agg(F.sqrt(F.coalesce(F.sum(F.col("d") * F.col("d")), F.lit(0.0))).alias("distance"))
