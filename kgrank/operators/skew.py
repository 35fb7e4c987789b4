"""Joins that stay balanced when a few keys hold a large share of the rows.

Knowledge graphs have hubs: a class IRI or a common predicate can fill a
third of all triple positions.  A plain shuffle join on such a key sends all
of its rows to one task.  The helpers here split the work: rows whose key is
hot meet a broadcast copy of the (bounded) hot part of the other side and never
shuffle; the rest take an ordinary shuffle join, whose largest key is then
bounded by the hot threshold.

The hot set is always chosen by a threshold on a count, so its size is bounded
by ``total / threshold`` whatever the data holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_threshold(total: int, partitions: int, share: float = 0.25) -> int:
    """Smallest count that makes a key hot.

    A key is hot when its rows alone would fill ``share`` of an evenly sized
    partition.  At most ``partitions / share`` keys can reach this, so the hot
    set (and anything broadcast for it) is bounded by the shuffle width.
    """
    return max(2, int(total * share / max(1, partitions)))


def hot_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Keys of ``df`` that occur in at least ``threshold`` rows (bounded set).

    The count is a partial (map-side) aggregate, so hubs collapse before the
    shuffle.
    """
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= threshold)
        .select(key)
    )


def lookup_join(big: DataFrame, lookup: DataFrame, key: str, hot: DataFrame | None,
                how: str = "inner") -> DataFrame:
    """``big`` joined to ``lookup`` (at most one row per key) on ``key``.

    ``hot`` is a bounded DataFrame with a ``key`` column naming the hub keys.
    Hub rows of ``big`` join a broadcast copy of their lookup rows; the other
    rows use a shuffle join.  ``how`` is ``inner`` or ``left_semi``.
    """
    if hot is None:
        return big.join(lookup, key, how)
    hot_keys_b = F.broadcast(hot.select(key).distinct())
    hot_lookup = lookup.join(hot_keys_b, key, "left_semi")
    hot_part = big.join(F.broadcast(hot_lookup), key, how)
    cold_big = big.join(hot_keys_b, key, "left_anti")
    cold_lookup = lookup.join(hot_keys_b, key, "left_anti")
    cold_part = cold_big.join(cold_lookup, key, how)
    return hot_part.unionByName(cold_part)


def lookup_or_null(big: DataFrame, lookup: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """All rows of ``big`` with the columns of their ``lookup`` row, or nulls (at most one row per key).

    Rows with a hub key take their values from a broadcast copy.  In the shuffle join
    that follows they carry a salt that matches nothing, which spreads them evenly, so
    ``big`` is read once however many such joins follow each other.
    """
    values = [c for c in lookup.columns if c != key]
    hubs = F.broadcast(hot.select(key).distinct())
    of_hubs = F.broadcast(hubs.join(lookup, key, "left").select(
        key, F.lit(True).alias("_hub"), *(F.col(c).alias(f"_hub_{c}") for c in values)))
    spread = F.pmod(F.monotonically_increasing_id(), F.lit(1 << 20)) + 1
    salted = big.join(of_hubs, key, "left").withColumn("_salt", F.when(F.col("_hub"), spread).otherwise(0))
    return salted.join(lookup.withColumn("_salt", F.lit(0).cast("long")), [key, "_salt"], "left").select(
        *(F.col(c) for c in big.columns), *(F.coalesce(f"_hub_{c}", c).alias(c) for c in values))
