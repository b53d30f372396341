"""Token alignment against a plain version that goes byte by byte."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlens.llm import jobs, token_alignment

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]


def plain_alignment(texts, files):
    """Per text: ids of both, groups as text, and links with repeats."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    letter = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled_a = [bytes(letter[c] for c in first.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or b"".join(spelled_a) != (" " + text).encode() or b"".join(spelled_b) != (" " + text).encode():
            found.append(([], [], "", []))
            continue
        owner_a = [i for i, s in enumerate(spelled_a) for _ in s]
        owner_b = [i for i, s in enumerate(spelled_b) for _ in s]
        links = [(a[i], b[j]) for i, j in sorted(set(zip(owner_a, owner_b, strict=True)))]
        ends = sorted(set(np.cumsum([len(s) for s in spelled_a])) & set(np.cumsum([len(s) for s in spelled_b])))
        groups, low = [], 0
        for end in ends:
            own = [",".join(str(ids[i]) for i in dict.fromkeys(owner[low:end])) for ids, owner in ((a, owner_a), (b, owner_b))]
            groups.append("|".join(own))
            low = end
        found.append((a, b, ";".join(groups), links))
    return found


def plain_counts(texts, files):
    aligned = plain_alignment(texts, files)
    count = Counter(pair for *_, links in aligned for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [
        (len(a), len(b), groups.count(";") + bool(groups), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for a, b, groups, links in aligned
    ]


ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n\na\n\n\nb \t c", "x\n", "one two\none  two", "▁", "a▁b c", "<|endoftext|> and <s> </s> <0x0A>",
    "\x00 null", "été naïve ﬁ ½ é", "漢字かな交じり文 한국어 🙂🙂", " x   y　z", "don't we'll it's", "1234567 89.5", "w" * 3000, "x y " * 5000, "​zero﻿", "A\r\nB",
]


def test_counts_equal_the_plain_version(spark, files, data_dir):
    stored = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("text").limit(150).collect()
    texts = [*ODD, *(r[0] for r in stored), "x y " * 5000, "a"]
    rows = [(i % (len(texts) - 2), t, "p", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, n_a int").repartition(3)
    expected = sorted((i, *e) for (i, *_), e in zip(rows, plain_counts(texts, files), strict=True))
    for sent in (token_alignment.SENT_PAIRS, 0):
        assert sorted(map(tuple, token_alignment.alignment_counts(docs, *files, sent_pairs=sent).collect())) == expected
    groups = sorted((r["doc_id"], r["groups"]) for r in token_alignment.aligned_groups(docs, *files).collect())
    assert groups == sorted((i, a[2]) for (i, *_), a in zip(rows, plain_alignment(texts, files), strict=True))


def test_a_full_memory_changes_nothing(files, monkeypatch):
    texts = ["some words here", None, "and other words there", "  odd", "some words again"]
    aligner = token_alignment.Aligner(token_alignment.byte_level(files[0]), token_alignment.pieces(files[1]))
    before = aligner(texts)["groups"]
    monkeypatch.setattr(token_alignment, "KEPT", 2)
    assert [aligner([t])["groups"][0] for t in texts] == before == [a[2] for a in plain_alignment(texts, files)]


def test_empty_table_and_job(spark, data_dir, files):
    assert token_alignment.alignment_counts(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
    found = jobs.tokenizer_alignment(spark, f"{data_dir}/sf0.001")
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    texts = [r[0] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").orderBy("doc_id").select("text").collect()]
    assert [tuple(r)[1:] for r in found.orderBy("doc_id").collect()] == plain_counts(texts, files)
