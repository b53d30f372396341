"""The corpus operators applied to the stored tables.

Every job takes the session and the folder that holds ``<table>.parquet`` and
returns the operator's result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import content_sort, decontamination, language, packing, page_text, ppm, quality, simhash, source_divergence, source_mix, token_alignment, url_rules, vector_search
from cohortlens.llm.common import split_remainder

#: Which parts of the web the page table may keep.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def labelled_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and quality labels of the documents to learn from; a fifth, picked
    by id, is held out."""
    known = labels.filter(split_remainder(F.col("doc_id"), 5) != 0).select("doc_id", F.col("quality").alias("label"))
    return docs.select("doc_id", "text").join(known, "doc_id")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether it passes."""
    docs = _table(spark, sf_dir, "documents")
    scorer = quality.quality_scorer(labelled_quality(docs, _table(spark, sf_dir, "labels")))
    return docs.select("doc_id", (split_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), scorer(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return vector_search.nearest(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with the same text; the latest id stays."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    marked = content_sort.mark_duplicates(docs, keep="largest")
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(_table(spark, sf_dir, "pages"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often the training mix takes each document."""
    return source_mix.mix(_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens."""
    return packing.pack(_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the crawl rules allow each page's url."""
    return url_rules.judge_urls(_table(spark, sf_dir, "pages"), URL_RULES)


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter is held out from learning."""
    docs = _table(spark, sf_dir, "documents")
    held_out = split_remainder(F.col("doc_id"), 4) == 2
    predict = language.language_predictor(docs.filter(~held_out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the corpus; a fifth
    is held out from learning."""
    scored = ppm.score_texts(_table(spark, sf_dir, "documents"), split_remainder(F.col("doc_id"), 5) != 1)
    return scored.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, sf_dir, "documents"), width=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark too, and in which
    of its items."""
    found = decontamination.find_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("bigint"), lambda total, p: total + p["end"] - p["start"])
    items = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def source_vocabularies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the vocabularies of the sources lie apart."""
    found = source_divergence.audit_sources(_table(spark, sf_dir, "documents"))
    return found.select("lang", "source", "part", "item", "value", "rank")


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the ids of a byte-level and a piece tokenizer meet in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.alignment_counts(_table(spark, sf_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
