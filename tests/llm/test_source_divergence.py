"""Divergences of sources against whole-number arithmetic in plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortlens.llm import jobs, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, least=10, top=10):
    documents, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = Counter(TERM.findall(text.translate({c: c + 32 for c in range(65, 91)})))
        sources[lang].add(source)
        documents[lang].update(terms.keys())
        counts[lang, source].update(terms)
    found = set()
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        own = {s: shares(counts[lang, s]) for s in names}
        between = lambda p, q: {t: (p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept}
        for s in names:
            apart = {o: sum(between(own[s], own[o]).values()) for o in names if o != s}
            over = {t: v for t, v in between(own[s], whole).items() if counts[lang, s][t] and own[s][t] > whole[t]}
            for part, values in (("pair", apart), ("term", over)):
                order = sorted(values, key=lambda i: (-values[i], i.encode()))
                found |= {(lang, s, part, i, values[i], k) for k, i in enumerate(order, 1) if part == "pair" or k <= top}
    return found


def test_made_up_corpus_equals_plain_arithmetic(spark):
    rng = np.random.default_rng(2)
    words = ["the", "The", "zürich", "ÉTÉ", "été", "漢字", "a1b", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = []
    for i in range(400):
        weights = rng.random(len(words)) ** (1 + i % 4)
        text = " ,\n\x00-"[i % 5].join(rng.choice(words, int(rng.integers(0, 60)), p=weights / weights.sum()))
        rows.append((text, ["en", "de", None, "", "en"][i % 5], ["a", "b", None, "é", "a", "z", "a"][i % 7]))
    rows += [(None, "en", "only empty"), ("", "xx", "a"), ("rare", "xx", "b"), ("long " * 50_000, "en", "b"), *[("copy of a text", "en", "a")] * 20]
    docs = spark.createDataFrame([(*r, "t", 1) for r in rows], "text string, lang string, source string, term string, language int").repartition(5)
    found = [tuple(r) for r in source_divergence.audit_sources(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit(rows)


def test_job_over_stored_tables(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("text", "lang", "source").collect()
    found = [tuple(r) for r in jobs.source_vocabularies(spark, f"{data_dir}/odd").collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit([tuple(r) for r in rows])


def test_empty_table(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


@pytest.mark.parametrize("total", [7, 10**9 + 7, 9 * 10**14])
def test_shares_stay_exact_for_large_counts(total):
    counts = [2, total // 3, total - 1, total]
    assert source_divergence.shares(np.array(counts), total).tolist() == [1 + 10**9 * c // total for c in counts]
