"""Positions and top-k.

A global position needs a total order, but a window without partitioning
would move every row into one task.  ``dense_positions`` sorts with a range
shuffle instead, stores the sorted partitions once, and turns per-partition
row numbers into global positions using the row counts of the preceding
partitions (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.sources.storage import materialize


def dense_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a column ``name`` numbering its rows 1..n in ``order``."""
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    stored = materialize(tagged)
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    local_index = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        stored.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local_index + 1).cast("bigint"))
        .drop("_part", "_row_id", "_offset")
    )


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with ranks 1..k.

    ``limit`` after ``orderBy`` plans as a per-partition top-k followed by a
    merge of k rows per partition, so only k rows per partition move.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
