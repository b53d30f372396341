"""The corpus pipeline, stage by stage, on stored documents and odd rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """What goes into each stage, with nulls, empty, tied and repeated rows
    added before the first one, and the last one's result."""
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = docs.filter(F.length("text") > 400).orderBy("doc_id").first()["text"]
    changed = text.replace(text.split()[50], "changed", 1)
    made_up = [(10_001, None), (10_002, ""), (10_003, " \n"), (10_004, text), (10_005, text), (10_005, text), (10_006, changed), (10_007, "word " * 40_000)]
    odd = spark.createDataFrame([(i, t, None, None, None) for i, t in made_up], docs.schema)
    held = [docs.unionByName(odd)]
    for _, stage in corpus_pipeline.STAGES:
        held.append(stage(spark, held[-1], folder))
        held[-1] = spark.createDataFrame(held[-1].collect(), held[-1].schema)
    return held


def test_stages_keep_the_columns_and_only_drop_rows(stages):
    for before, after in zip(stages[:3], stages[1:4], strict=True):
        assert after.columns == stages[0].columns
        assert after.exceptAll(before).count() == 0
    assert stages[4].columns == stages[0].columns


def test_copies_leave_one_document_each(stages):
    before, after = ([r["text"] or "" for r in docs.select("text").collect()] for docs in stages[1:3])
    assert len(before) > len(after) and set(before) == set(after) and max(Counter(after).values()) == 1
    left = {r["doc_id"] for r in stages[3].filter("doc_id > 10000").select("doc_id").collect()}
    assert len(left & {10_004, 10_005, 10_006}) <= 1


def test_packing_takes_every_token_of_the_mix_once(stages):
    copies = Counter(r["doc_id"] for r in stages[4].select("doc_id").collect())
    packed, filled = Counter(), defaultdict(int)
    sizes = {}
    for r in stages[5].collect():
        packed[r["doc_id"]] += r["length"]
        sizes[r["doc_id"]] = r["doc_tokens"]
        filled[r["sequence_id"]] += r["length"]
    assert packed == {i: n * sizes[i] for i, n in copies.items()}
    assert all(n == 4096 or n & (n - 1) == 0 for n in filled.values())


def test_empty_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
