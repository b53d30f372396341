"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before kept, and the folder of the stored tables, and returns a
table; all but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm import content_sort, packing, quality, simhash, source_mix
from cohortlens.llm.common import stored
from cohortlens.llm.jobs import labelled_quality


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject the documents that the quality classifier scores low.  A null text
    scores like an empty one; repeated rows share their score and their fate."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good(docs, quality.quality_scorer(labelled_quality(docs, labels)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id.  Null counts
    as empty; of rows that are equal in text and id, one stays."""
    return content_sort.drop_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.  All texts without
    words, null or not, are one group."""
    return simhash.drop_near_duplicates(docs, width=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take and repeat documents so that the sources meet their weights.  A null
    source is one of its own; texts without words add nothing and may go."""
    return source_mix.mixed_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and join the documents into training sequences.  A text without words,
    null or not, is just its end token; a repeated row is packed each time."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
