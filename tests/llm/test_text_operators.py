"""Text operators against plain versions on small rows."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import content_sort, packing, ppm, simhash, source_mix

SCHEMA = "doc_id long, text string, source string, keep_id string, row string"
ODD = [None, "", "  \t", "a", "Ünï cödé  ß", "a b c d", "A  b\nc d", "x " * 3000, "w" * 5000]


def make(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "k", "r") for i, t, s in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: odd ones, copies, near copies and a hot source."""
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD)
    for _ in range(40):
        base = list(rng.choice(words, 120))
        texts += [" ".join(base)] * int(rng.integers(1, 4))
        for _ in range(3):
            base[int(rng.integers(120))] = "changed"
            texts.append(" ".join(base))
    texts += ["one hot text"] * 900
    sources = [None, "a", "b", "é", "a", "a"]
    return [(i, t, sources[i % 6]) for i, t in enumerate(texts)]


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_duplicates_equal_grouping(spark, corpus, keep):
    groups = defaultdict(list)
    for i, t, _ in corpus:
        groups[t or ""].append(i)
    best = max if keep == "largest" else min
    expected = {
        i: (best(ids), len(ids), i == best(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    }
    found = content_sort.mark_duplicates(make(spark, corpus), keep=keep).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    left = content_sort.drop_duplicates(make(spark, corpus), keep=keep)
    assert left.columns == ["doc_id", "text", "source", "keep_id", "row"]
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(i for i, e in expected.items() if e[2])


def test_exact_duplicates_keep_one_of_repeated_rows(spark):
    left = content_sort.drop_duplicates(make(spark, [(1, "a", None)] * 3 + [(None, "a", None), (None, "b", None)]))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == [(0, "b"), (1, "a")]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, distance):
    """Smallest index reachable over links of at most ``distance`` bits."""
    label = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j in range(i):
                if (a ^ values[j]).bit_count() <= distance:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_near_duplicates_equal_brute_force(spark, corpus):
    prints = {i: plain_fingerprint(t) for i, t, _ in corpus}
    distinct = sorted(set(prints.values()))
    group = dict(zip(distinct, components(distinct, 4)))
    least = defaultdict(lambda: 10**9)
    for i, p in prints.items():
        least[group[p]] = min(least[group[p]], i)
    found = {r[0]: (r[1] % 2**64, r[2]) for r in simhash.near_duplicates(make(spark, corpus)).collect()}
    assert found == {i: (p, least[group[p]]) for i, p in prints.items()}
    left = simhash.drop_near_duplicates(make(spark, corpus))
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(least.values()))


def test_links_of_dense_groups_are_complete(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 8)
    rng = np.random.default_rng(1)
    centres = [int(x) for x in rng.integers(0, 2**63, 4)]
    values = sorted({c ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(d)) for c in centres for a, b, d in rng.integers(0, 63, (60, 3))})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "print long"), 4).collect()
    assert all((r["a"] ^ r["b"]).bit_count() < 64 for r in links)
    at = {v: i for i, v in enumerate(values)}
    label = simhash.forest(len(values), np.array([at[r["a"]] for r in links]), np.array([at[r["b"]] for r in links]))
    assert label.tolist() == components(values, 4)


def test_mix_meets_targets(spark, corpus):
    rows = source_mix.mix(make(spark, corpus)).collect()
    size = {i: len((t or "").encode().split()) for i, t, _ in corpus}
    assert {r["doc_id"]: r["size"] for r in rows} == size
    source = {i: s for i, _, s in corpus}
    per = defaultdict(lambda: [0, 0, 0.0])
    for r in rows:
        own = per[source[r["doc_id"]]]
        own[0] += r["size"]
        own[1] += r["taken"]
        own[2] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    assert sum(t for _, _, t in per.values()) == pytest.approx(sum(size.values()))
    shares = {s: t / w for (s, (_, _, t)), w in zip(sorted(per.items(), key=lambda x: (x[0] is None, x[0] or "")), (1, 2, 3, 1))}
    free = [shares[s] for s, (n, _, t) in per.items() if t < 3 * n - 1e-6]
    assert max(free) == pytest.approx(min(free)) and all(t <= 3 * n + 1e-6 for n, _, t in per.values())
    for n, taken, target in per.values():
        assert abs(taken - target) <= max(size.values()) / 2 + 1
    copies = {r["doc_id"]: r["copies"] for r in rows}
    mixed = source_mix.mixed_rows(make(spark, corpus))
    assert mixed.columns == ["doc_id", "text", "source", "keep_id", "row"]
    seen = defaultdict(int)
    for r in mixed.select("doc_id").collect():
        seen[r[0]] += 1
    assert dict(seen) == {i: c for i, c in copies.items() if c}


def test_packing_round_trip(spark, corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in corpus}
    pieces = packing.pack(make(spark, corpus), window=256).collect()
    at, sequences = defaultdict(int), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        part = ids[p["doc_id"]][p["start"]:p["start"] + p["length"]]
        assert p["start"] == at[p["doc_id"]] and p["doc_tokens"] == len(ids[p["doc_id"]]) and len(part) == p["length"] > 0
        assert p["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        at[p["doc_id"]] += p["length"]
    assert at == {i: len(x) for i, x in ids.items()}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sequences[p["sequence_id"]]
        sequences[p["sequence_id"]] += p["length"]
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())


def test_encoder_agrees_with_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [
        "It's plain TEXT, isn't it? 1234 x2", "\u0130stanbul \u00df\u1e9e \u00b2x\u00bd \u0149a a\u00adb a\u0085b a\u00a0b", "\u039f\u0394\u039f\u03a3 e\u0301t\u00e9 \u4f60\u597d",
        "a<|EndOfText|>b <|endoftext|> c", " \x1f a\x7fb ", "",
    ]
    tokenizer = Tokenizer.from_file(path)
    wanted = [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert [ids.tolist() for ids in packing.Encoder(path, 2)(pa.array(texts))] == wanted
    for text, ids in zip(texts, wanted):
        assert packing.Encoder(path, 2)(pa.array([text]))[0].tolist() == ids


def test_new_latin_words_are_encoded_at_once():
    """They agree with the library, and none is kept by itself."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    dice = random.Random(5)
    texts = ["".join(dice.choice("aabehinostTHÉß1'.,- ") for _ in range(60)) for _ in range(300)] + ["a" * n for n in range(40)]
    wanted = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    encoder = packing.Encoder(path, 2)
    assert [ids.tolist() for ids in encoder(pa.array(texts))] == [[*found.ids, 2] for found in wanted]
    assert not encoder.known
    encoder(pa.array(["\u4f60 word"]))
    assert list(encoder.known) == ["\u4f60"]


def test_packing_joins_related_documents():
    """Made-up ids: two vocabularies that take turns."""
    rng = np.random.default_rng(0)
    documents = [rng.integers(1000 * (i % 2), 1000 * (i % 2) + 200, 100).astype("<u4") for i in range(40)]
    packer = packing.Packer(400, 0)
    packer.pack(list(range(40)), documents)
    together = defaultdict(set)
    for piece in packer.pieces:
        together[piece[5]].add(piece[0] % 2)
    assert sum(len(kinds) == 1 for kinds in together.values()) >= 9


def test_packing_splits_large_groups_by_content(spark, monkeypatch):
    """Made-up texts of 20 topics in turn, all with the same frequent words:
    related ones lie far apart by id but share sequences."""
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 30)
    rng = np.random.default_rng(5)
    frequent = " ".join(f"common{i}" for i in range(40))
    texts = [f"{frequent} " + " ".join(f"topic{i % 20}x{j}" for j in rng.permutation(12)) for i in range(600)]
    together = defaultdict(list)
    for piece in packing.pack(make(spark, [(i, t, None) for i, t in enumerate(texts)]), window=1024).collect():
        together[piece["sequence_id"]].append(piece["doc_id"] % 20)
    same = [a == b for topics in together.values() for i, a in enumerate(topics) for b in topics[:i]]
    assert np.mean(same) > 0.6


def test_document_counts_and_signature(spark, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = packing.stored(packing.encoded(make(spark, corpus), path, 2))
    counts = packing.document_counts(documents)
    # The end of a document counts as a word.
    assert counts.sum() == sum(len({*(t or "").lower().split()}) + 1 for _, t, _ in corpus)
    assert counts.max() == len(corpus)
    keys = documents.join(make(spark, corpus), "doc_id").select("text", packing.signature(counts).alias("key")).collect()
    assert len({r["key"] for r in keys if r["text"] == "one hot text"}) == 1 and all(r["key"] >= 0 for r in keys)


def test_encoded_texts_are_stored_small(spark):
    """Two bytes an id where they suffice, and each distinct word once."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["word Word other", None, "a a a a"]
    wanted = [ids.tolist() for ids in packing.Encoder(path, 2)(pa.array(texts))]
    rows = make(spark, [(i, t, None) for i, t in enumerate(texts)])
    for end, width in ((2, 2), (70_000, 4)):
        found = packing.encoded(rows, path, end).orderBy("doc_id").collect()
        assert [np.frombuffer(r["ids"], f"<u{width}").tolist() for r in found] == [[*ids[:-1], end] for ids in wanted]
        # The end of a document counts as a word.
        assert [len(r["slots"]) // 4 for r in found] == [3, 1, 2]
    lengths = {r["doc_id"]: r["doc_tokens"] for r in packing.pack(rows, end=70_000).collect()}
    assert lengths == {i: len(ids) for i, ids in enumerate(wanted)}


def test_probabilities_of_a_context_sum_to_one():
    texts = [b"abracadabra", b"", b"cab cab", b"a" * 30]
    runs = np.concatenate([r for _, r in ppm.runs(texts, 3)])
    grams, counts = np.unique(runs, return_counts=True)
    pairs = np.zeros((256, 256))
    np.add.at(pairs, ((grams >> np.uint64(8) & np.uint64(255)).astype(int), (grams & np.uint64(255)).astype(int)), counts)
    for context in (b"bra", b"zab", b"zzz", b"\xff\xff\xff"):
        asked = np.array([int.from_bytes(context + bytes([s]), "big") for s in range(256)], np.uint64)
        shard = (grams >> np.uint64(8) & np.uint64(0xFFFF)) == (asked[0] >> np.uint64(8) & np.uint64(0xFFFF))
        every = np.concatenate([grams[shard], np.setdiff1d(asked, grams[shard])])
        value = ppm.log_probabilities(every, np.concatenate([counts[shard], np.zeros(len(every) - shard.sum(), int)]), pairs, 3)
        assert (10 ** value[np.isin(every, asked)]).sum() == pytest.approx(1)


def test_text_scores(spark, corpus, monkeypatch):
    monkeypatch.setattr(ppm, "BLOCK_BYTES", 20_000)
    learns = {i: i % 5 != 1 for i, _, _ in corpus}
    docs = make(spark, corpus)
    found = {r["doc_id"]: r for r in ppm.score_texts(docs, docs["doc_id"] % 5 != 1).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t, _ in corpus}
    counts = defaultdict(int)
    for i, words in tokens.items():
        for word in words if learns[i] else []:
            counts[word] += 1
    n, v = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        known = [counts.get(w, 0) for w in words]
        r = found[i]
        assert (r["learns"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (learns[i], len(words), sum(c > 0 for c in known), n)
        assert r["base_score"] == pytest.approx(sum(np.log10((c + 0.5) / (n + 0.5 * (v + 1))) for c in known))
        assert r["score"] < 0
    assert found[len(corpus) - 1]["score"] > -5


@pytest.mark.parametrize("job", [
    lambda d: content_sort.drop_duplicates(d), lambda d: simhash.near_duplicates(d), lambda d: simhash.drop_near_duplicates(d),
    lambda d: source_mix.mix(d), lambda d: source_mix.mixed_rows(d), lambda d: packing.pack(d), lambda d: ppm.score_texts(d, d["doc_id"] > 0),
])
def test_empty_table(spark, job):
    assert job(make(spark, [])).count() == 0
