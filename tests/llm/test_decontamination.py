"""Benchmark passages in documents against a plain search for every window."""

import hashlib
import re

import numpy as np
import pytest

from cohortlens.llm import decontamination, jobs

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain_search(text, items):
    """Positions of the words hit, and the ids of the items met."""
    own, hit, met = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        size = min(10, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if theirs else set()
        for i in range(len(own) - size + 1) if windows else ():
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                met.add(item_id)
    return len(own), hit, met


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts over few words, so that partial matches and ties abound."""
    rng = np.random.default_rng(5)

    def text(count, vocabulary=6):
        return " ".join(f"w{i}" for i in rng.integers(0, vocabulary, count))

    items = [(i, text(int(n), 40)) for i, n in enumerate(rng.integers(10, 40, 25))]
    items += [(100 + i, text(n)) for i, n in enumerate((1, 3, 5, 9, 10, 11, 60))]
    items += [(200, None), (201, ""), (202, " .,; "), (203, "É ß 漢字 a9"), (3, "one id with a second text of some ten words in it"), (None, "w1 w2")]
    texts = [None, "", "...", "w1", "W1,w2;W3", "x" * 70_000, "é ß 漢字 a9 É ß 漢字 A9", "same " * 500, text(3000), text(30_000, 40)]
    for _ in range(150):
        parts = []
        for _ in range(3):
            item = words(items[int(rng.integers(len(items) - 6))][1])
            low, size = int(rng.integers(0, max(1, len(item) - 8))), int(rng.integers(5, 20))
            parts += [text(int(rng.integers(0, 15)), 40), ", ".join(item[low:low + size]).upper()]
        texts.append(" ".join(parts))
    return [(i, t) for i, t in enumerate(texts)] + [(7, "same " * 500), (12, "another text under the same id w1")], items


def test_passages_equal_a_plain_search(spark, corpus):
    documents, items = corpus
    docs = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, grams string, n_words int").repartition(4)
    bench = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, item string").repartition(2)
    found = decontamination.find_passages(docs, bench).collect()
    as_found = sorted((r["doc_id"], r["n_words"], tuple(w for a, b in r["passages"] for w in range(a, b)), tuple(r["item_ids"])) for r in found)
    known = [i for i in items if i[0] is not None]
    expected = [(d, *plain_search(t, known)) for d, t in documents]
    assert as_found == sorted((d, n, tuple(sorted(hit)), tuple(sorted(met))) for d, n, hit, met in expected)
    assert any(100 < len(e[2]) for e in expected) and any(not e[2] for e in expected)
    for row in found:
        assert all(a["end"] < b["start"] for a, b in zip(row["passages"], row["passages"][1:], strict=False))


def test_job_over_stored_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    rows = jobs.benchmark_passages(spark, folder).collect()
    texts = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    assert len(rows) == len(texts) and any(r["contaminated"] for r in rows)
    for row in rows:
        count, hit, met = plain_search(texts[row["doc_id"]], items)
        digest = hashlib.sha256(",".join(sorted(map(str, met))).encode()).hexdigest()
        assert tuple(row)[1:] == (count, len(hit), len(met), digest, bool(hit))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert sorted(map(tuple, decontamination.find_passages(docs, bench).collect())) == [(1, 2, [], []), (2, 0, [], [])]
    assert decontamination.find_passages(docs.limit(0), bench).count() == 0
