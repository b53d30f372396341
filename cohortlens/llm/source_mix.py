"""Mixing sources to target weights by hash thresholds.

Each source has a budget of words.  A document's place in its source is a hash
of its id, so "the documents below a threshold" is a random part of the source
that needs no sort and is the same in every run.  To find the threshold that
meets a budget, words are summed by source and hash bucket; running totals
show the bucket in which the budget ends, and only that boundary bucket is
split further, until it holds no more than one hash.  A source whose target
exceeds its size takes every document once or twice in full and the part below
the threshold once more.

Everything runs as Spark SQL expressions; what reaches the driver are a few
totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import WORD, stored
from cohortlens.operators.ranking import dense_positions

BUCKET_BITS = 12
HASH_BITS = 60


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``.

    Sources in code-point order, null last, take the weights in turn and share
    the total size by them.  No target exceeds ``most`` times the source's
    size; what a source cannot take is shared among the others by weight.
    """
    ranked = dense_positions(sizes, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = stored(ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * float(most)).alias("ceiling")))
    # The level of water: words per unit of weight.  Each pass fixes the
    # sources that the level would overfill; there are at most as many passes
    # as sources, and in practice a few.
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, fixed = 0.0, -1
    while True:
        full = F.col("ceiling") <= F.col("weight") * level
        row = weighed.agg(
            F.count(F.when(full, 1)).alias("n"),
            F.coalesce(F.sum(F.when(full, F.col("ceiling"))), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if row["n"] == fixed or not row["open"]:
            break
        fixed, level = row["n"], (total - row["given"]) / row["open"]
    return weighed.select("source", "source_size", F.least("ceiling", F.col("weight") * level).alias("target"))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    most: float = 3.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (both of its source), ``copies`` (times the mix
    takes the document, 0 to the next whole number above ``most``) and
    ``taken`` (size times copies).

    A null text has size 0, a null source is a source of its own, and an empty
    table gives an empty result.  Documents without words get the copies of
    their threshold too.  Rows with one id share their fate.
    """
    sized = _sized(docs, id_column, text_column, source_column)
    plan = _plan(sized, weights, most)
    joined = sized.withColumnRenamed("source", "doc_source").join(plan, F.col("doc_source").eqNullSafe(F.col("source")))
    return joined.withColumn("copies", _copies(F.col("hash"))).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_rows(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    most: float = 3.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """``docs`` as the mix takes them: each row, with all its columns, as many
    times as its copies."""
    plan = _plan(_sized(docs, id_column, text_column, source_column), weights, most)
    rows = docs.select(F.struct("*").alias("row"))
    taken = rows.join(plan, F.col("row")[source_column].eqNullSafe(F.col("source"))).withColumn(
        "copies", _copies(_place(F.col("row")[id_column]))
    )
    return taken.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def _place(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id), 64 - HASH_BITS)


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    return stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
            _place(F.col(id_column)).alias("hash"),
        )
    )


def _copies(place: Column) -> Column:
    return F.col("whole") + (place < F.col("threshold")).cast("int")


def _plan(sized: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Per source: size, target, whole copies of every document, and the hash
    below which a document is taken once more."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = stored(
        source_targets(sizes, weights, most)
        .withColumn("whole", whole.cast("int"))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    cuts = _thresholds(sized, plan.filter("budget > 0"))
    return stored(
        plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
            "source", "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold")
        )
    )


def _thresholds(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source (``cut_source``), the hash below which its documents come
    nearest to the budget."""
    # The open interval of hashes [low, low + 2 ** bits) in which the budget ends.
    state = plan.select(F.col("source").alias("cut_source"), "budget", F.lit(0).cast("long").alias("low"))
    bits = HASH_BITS
    while bits > 0:
        bits -= BUCKET_BITS
        inside = sized.join(
            state,
            sized["source"].eqNullSafe(state["cut_source"])
            & (F.shiftright("hash", bits + BUCKET_BITS) == F.shiftright("low", bits + BUCKET_BITS)),
        )
        histogram = inside.groupBy("cut_source", "budget", F.shiftright("hash", bits).alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("hash").alias("least"), F.max("hash").alias("most")
        )
        running = Window.partitionBy("cut_source").orderBy("bucket")
        cumulated = histogram.withColumn("before", F.sum("words").over(running) - F.col("words"))
        # The bucket that the budget falls into, or the last one.
        boundary = cumulated.filter(F.col("before") <= F.col("budget")).groupBy("cut_source").agg(
            F.max(F.struct("bucket", "before", "words", "least", "most", "budget")).alias("b")
        )
        state = stored(
            boundary.select(
                "cut_source",
                (F.col("b.budget") - F.col("b.before")).alias("budget"),
                F.shiftleft("b.bucket", bits).alias("low"),
                F.col("b.words").alias("words"),
                F.col("b.least").alias("least"),
                F.col("b.most").alias("most"),
            )
        )
        if state.filter(F.col("least") < F.col("most")).isEmpty():
            break
    # One hash is left in the boundary bucket: take it if that comes nearer.
    return state.select(
        "cut_source",
        F.when(F.col("budget") * 2 > F.col("words"), F.col("most") + 1).otherwise(F.col("least")).alias("threshold"),
    )

