"""Exact duplicates by sorting the content.

Rows are range-partitioned on the start and the hash of their text by
splitters that Spark samples, so equal texts meet in one partition and no
splitter is longer than a few bytes.  Each partition is sorted externally,
which puts equal texts next to each other, and the window below opens a new
group wherever a row's whole text differs from its neighbour's.

A text with very many copies would overfill one partition.  Such texts (at
most four per shuffle partition) are found by counting digests with a map-side
combine; their copies are sorted in slices, and the slices' common survivor
and size come from that count.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import shuffle_partitions

SPLITTER_CHARS = 16


def mark_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = lambda text: text,
    keep: str = "smallest",
) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with ``keep_id`` (id of the row
    that stays of its group of equal texts), ``group_size``, ``kept`` and
    ``text_sha256`` (lowercase hex of the normalised text in UTF-8).

    ``keep`` is "smallest" or "largest" (id).  A null text counts as empty.  Of
    rows that repeat the surviving id, one is kept.  A null id loses to any
    other.  An empty table gives an empty result.  Extra columns of any name
    travel inside ``row``.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    parts = shuffle_partitions(docs.sparkSession)
    best = F.max if keep == "largest" else F.min
    rows = docs.select(F.struct("*").alias("row"))
    row_id, text = F.col("row")[id_column], normalise(F.coalesce(F.col("row")[text_column], F.lit("")))

    copies = rows.groupBy(F.sha2(text, 256).alias("hot_digest")).agg(
        F.count(F.lit(1)).alias("hot_size"), best(row_id).alias("hot_keep")
    )
    total = docs.agg(F.count(F.lit(1)).alias("total"))
    # Fewer than 4 x partitions texts can each hold more than this share.
    hot = (
        copies.join(F.broadcast(total), F.col("hot_size") * (4 * parts) > F.greatest(F.col("total"), F.lit(400 * parts)))
        .withColumn("slices", F.ceil(F.col("hot_size") * (4 * parts) / F.col("total")))
        .drop("total")
    )

    placed = (
        rows.withColumn("text_sha256", F.sha2(text, 256))
        .join(F.broadcast(hot), F.col("text_sha256") == F.col("hot_digest"), "left")
        .withColumn("head", F.substring(text, 1, SPLITTER_CHARS))
        .withColumn("slice", F.coalesce(F.pmod(F.xxhash64(row_id), F.col("slices")), F.lit(0)))
        .drop("hot_digest", "slices")
        .repartitionByRange(parts, "head", "text_sha256", "slice")
    )
    equal = Window.partitionBy("head", "text_sha256", "slice", text)
    order = row_id.desc_nulls_last() if keep == "largest" else row_id.asc_nulls_last()
    return (
        placed.withColumn("place", F.row_number().over(equal.orderBy(order)))
        .withColumn("first_id", F.first(row_id).over(equal.orderBy(order)))
        .withColumn("size", F.count(F.lit(1)).over(equal))
        .withColumn("keep_id", F.when(F.col("hot_size").isNull(), F.col("first_id")).otherwise(F.col("hot_keep")))
        .select(
            "row",
            "keep_id",
            F.coalesce("hot_size", "size").alias("group_size"),
            ((F.col("place") == 1) & F.col("first_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            "text_sha256",
        )
    )


def drop_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that ``mark_duplicates`` does not keep."""
    return mark_duplicates(docs, **options).filter("kept").select("row.*")
