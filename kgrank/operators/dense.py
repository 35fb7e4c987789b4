"""Distributed dense matrices: one row per record, ``(i long, values array<double>)``.

Row order is carried by the explicit index ``i``, never by position in the
DataFrame.  Extra key columns (such as a matrix ``name``) pass through the
row-wise operators.  Element-wise work uses higher-order array functions, which
run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.operators.sparse import coalesce_cells


def dense_scale(rows: DataFrame, factor: float) -> DataFrame:
    """Every element times ``factor``; keys and lengths unchanged."""
    f = F.lit(float(factor))
    return rows.withColumn("values", F.transform("values", lambda x: x * f))


def dense_to_entries(rows: DataFrame) -> DataFrame:
    """Cells ``(*keys, i, j, value)`` of every element, zeros included."""
    keys = [c for c in rows.columns if c != "values"]
    return rows.select(*keys, F.posexplode("values").alias("j", "value")) \
        .withColumn("j", F.col("j").cast("long"))


def entries_to_dense(cells: DataFrame, width: int | None = None) -> DataFrame:
    """Rows ``(i, values)`` from sparse cells, in column order, gaps filled with 0.0.

    Repeated coordinates are summed first.  ``width`` defaults to the largest
    stored ``j`` plus one.  Only rows with a stored cell appear.  Each output
    row is assembled in one task, so this suits matrices whose rows fit in
    memory; keep tall-and-wide data in sparse form.
    """
    merged = coalesce_cells(cells)
    if width is None:
        top = merged.agg(F.max("j")).first()[0]
        width = 0 if top is None else int(top) + 1
    if width < 0:
        raise ValueError("width must not be negative")
    if merged.filter((F.col("j") >= width) | (F.col("j") < 0)).limit(1).count():
        raise ValueError(f"a stored column index is outside width {width}")
    grouped = merged.groupBy("i").agg(F.array_sort(F.collect_list(F.struct("j", "value"))).alias("_cells"))

    def zeros(after: Column, before: Column) -> Column:
        return F.array_repeat(F.lit(0.0), (before - after - 1).cast("int"))

    # Each cell brings the zeros between it and the cell before it.
    filled = F.flatten(F.transform("_cells", lambda cell, k: F.concat(
        zeros(F.coalesce(F.get("_cells", k - 1)["j"], F.lit(-1)), cell["j"]), F.array(cell["value"]))))
    rest = zeros(F.element_at("_cells", -1)["j"], F.lit(width))
    return grouped.select("i", F.concat(filled, rest).alias("values"))


def check_rectangular(rows: DataFrame) -> int:
    """Length shared by every row; raises on ragged rows."""
    lengths = rows.agg(F.min(F.size("values")), F.max(F.size("values"))).first()
    if lengths[0] is None:
        return 0
    if lengths[0] != lengths[1]:
        raise ValueError(f"ragged dense matrix: rows have {lengths[0]} to {lengths[1]} elements")
    return int(lengths[0])


def dense_transpose(rows: DataFrame) -> DataFrame:
    """Old column ``c`` becomes row ``i = c``; its ``k``-th element comes from
    the ``k``-th old row in ascending order of ``i``.

    Each output row gathers one element from every old row, so an output row
    holds as many values as the matrix has rows.
    """
    check_rectangular(rows)
    cells = rows.select("i", F.posexplode("values").alias("c", "value"))
    return cells.groupBy(F.col("c").cast("long").alias("i")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("i").alias("k"), "value"))),
                    lambda x: x["value"]).alias("values")
    )
