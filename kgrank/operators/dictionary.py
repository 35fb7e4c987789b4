"""Dense, stable numeric ids for distinct keys.

``row_number() OVER (ORDER BY key)`` would pull every key through one task.
Instead each task of the (already distinct) input numbers its own rows, the
numbered rows are written once, and a tiny table of per-partition offsets turns
(partition, position) into ids ``0 .. n-1``.  The offsets table has one row per
written partition, so it is bounded by the shuffle width and is broadcast.

Stored layout under ``path``:

* ``body``    -- the input columns plus ``_part`` and ``_pos``
* ``offsets`` -- ``_part``, ``_offset``

Every read of the stored dictionary yields the same ids, because ids are a
pure function of stored values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_POS_MASK = (1 << 33) - 1  # monotonically_increasing_id keeps the row number in its low 33 bits


def write_dense_ids(df: DataFrame, path: str, mode: str = "errorifexists",
                    observation: Observation | None = None, metrics: list | None = None) -> int:
    """Store ``df`` (distinct rows) so that :func:`read_dense_ids` numbers them.

    The rows must already be unique; numbering follows the physical partitions
    of ``df`` and needs no extra shuffle.  A retried task rewrites its whole
    partition, so ``_pos`` is always ``0 .. k-1`` inside each stored partition.
    Returns the number of rows.  ``observation`` with ``metrics`` collects
    aggregates of ``df`` during the same write.
    """
    if observation is not None:
        df = df.observe(observation, *metrics)
    staged = df.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK)).alias("_pos"),
        *df.columns,
    )
    staged.write.mode(mode).parquet(f"{path}/body")
    spark = df.sparkSession
    counts = (
        spark.read.parquet(f"{path}/body")
        .groupBy("_part")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("_part")
        .collect()
    )
    offsets, total = [], 0
    for row in counts:
        offsets.append((int(row["_part"]), total))
        total += int(row["n"])
    schema = "_part int, _offset long"
    spark.createDataFrame(offsets, schema).coalesce(1).write.mode(mode).parquet(f"{path}/offsets")
    return total


def read_dense_ids(spark: SparkSession, path: str, id_col: str) -> DataFrame:
    """Read a stored dictionary with its ids in column ``id_col``."""
    body = spark.read.parquet(f"{path}/body")
    offsets = spark.read.parquet(f"{path}/offsets")
    cols = [c for c in body.columns if c not in ("_part", "_pos")]
    return body.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_pos")).alias(id_col), *cols
    )
