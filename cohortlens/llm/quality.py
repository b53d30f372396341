"""Document quality by attention over passages.

A document is a bag of passages of about 600 bytes.  Every passage is encoded
from its hashed byte trigrams; gated attention (a tanh branch times a sigmoid
branch) weighs the passages, and the weighted mean of their codes gives the
score.  Labels exist only per document; which passages matter is learned from
them.  The network is small enough to train in numpy on a bounded sample of
labelled documents and is then applied to whole texts in Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import Adam, hash_sample, utf8_bytes

PASSAGE_BYTES = 600
BUCKETS = 1024
SHAPE = 3
CODE = 24
GATE = 12
PASSAGES_AT_ONCE = 4096


def passages(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of equal passages of each text and the number of the text they
    belong to.  An empty text has one empty passage."""
    lengths = np.diff(starts)
    counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    owner = np.repeat(np.arange(len(lengths)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    bounds = starts[owner] + lengths[owner] * place // counts[owner]
    return np.append(bounds, starts[-1]), owner


def features(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Damped counts of hashed byte trigrams of each passage, and how varied
    they are: distinct trigrams per byte, the weight of the frequent ones, and
    the passage's length."""
    n, size = len(bounds) - 1, int(bounds[-1] - bounds[0])
    part = np.zeros(size + 2, np.uint32)
    part[:size] = raw[bounds[0]:bounds[-1]]
    mixed = part[:size] * np.uint32(0x9E3779B1) + part[1:size + 1] * np.uint32(0x85EBCA77) + part[2:] * np.uint32(0xC2B2AE3D)
    slots = (mixed * np.uint32(0x27D4EB2F) >> np.uint32(22)).astype(np.int64)
    slots += np.repeat(np.arange(n) * BUCKETS, np.diff(bounds))
    counts = np.bincount(slots, minlength=n * BUCKETS).reshape(n, BUCKETS)
    out = np.empty((n, BUCKETS + SHAPE), np.float32)
    np.log1p(counts, out=out[:, :BUCKETS], casting="same_kind")
    length = np.maximum(np.diff(bounds), 1)
    out[:, BUCKETS] = 5 * np.count_nonzero(counts, 1) / length
    out[:, BUCKETS + 1] = 5 * np.sqrt(np.einsum("ij,ij->i", out[:, :BUCKETS], out[:, :BUCKETS]) / length)
    out[:, BUCKETS + 2] = np.log1p(length)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _encode(w: dict[str, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, ...]:
    code = np.tanh(x @ w["encode"] + w["encode_bias"])
    value, gate = np.tanh(code @ w["value"]), _sigmoid(code @ w["gate"])
    return code, value, gate, np.exp((value * gate) @ w["attend"])


def train(texts: list[str], labels: np.ndarray, epochs: int = 12, seed: int = 7) -> dict[str, np.ndarray]:
    """Learn the weights from document labels (0 or 1)."""
    rng = np.random.default_rng(seed)
    w = {
        "encode": rng.normal(0, 0.03, (BUCKETS + SHAPE, CODE)), "encode_bias": np.zeros(CODE),
        "value": rng.normal(0, 0.3, (CODE, GATE)), "gate": rng.normal(0, 0.3, (CODE, GATE)),
        "attend": rng.normal(0, 0.3, GATE), "score": rng.normal(0, 0.3, CODE), "score_bias": np.zeros(1),
    }
    w = {k: v.astype(np.float32) for k, v in w.items()}
    if not texts:
        return w
    raw, starts = utf8_bytes(pa.array(texts, pa.string()))
    bounds, owner = passages(starts)
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    optimiser = Adam(w, 0.003)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, -(-len(order) // 64)):
            x = np.concatenate([features(raw, bounds[first[d]:first[d + 1] + 1]) for d in batch])
            sizes = first[batch + 1] - first[batch]
            at, bag = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(batch)), sizes)
            code, value, gate, pull = _encode(w, x)
            share = (pull / np.add.reduceat(pull, at)[bag])[:, None]
            pooled = np.add.reduceat(share * code, at)
            error = ((_sigmoid(pooled @ w["score"] + w["score_bias"]) - labels[batch]) / len(batch))[:, None]
            d_pooled = (error * w["score"])[bag]
            # Through the softmax: a passage's pull counts by how far its code
            # lies from the pooled one.
            d_logit = share * (d_pooled * (code - pooled[bag])).sum(1, keepdims=True)
            d_gated = d_logit * w["attend"]
            d_value, d_gate = d_gated * gate * (1 - value**2), d_gated * value * gate * (1 - gate)
            d_code = (share * d_pooled + d_value @ w["value"].T + d_gate @ w["gate"].T) * (1 - code**2)
            optimiser.step({
                "encode": x.T @ d_code + 1e-5 * w["encode"], "encode_bias": d_code.sum(0),
                "value": code.T @ d_value, "gate": code.T @ d_gate, "attend": (value * gate * d_logit).sum(0),
                "score": (error * pooled).sum(0), "score_bias": error.sum(0),
            })
    return w


def score(w: dict[str, np.ndarray], texts: pa.Array) -> np.ndarray:
    """Scores of whole texts, a block of passages at a time."""
    raw, starts = utf8_bytes(texts)
    n = len(starts) - 1
    if not n:
        return np.zeros(0)
    bounds, owner = passages(starts)
    total, pooled = np.zeros(n), np.zeros((n, CODE))
    for a in range(0, len(owner), PASSAGES_AT_ONCE):
        b = min(a + PASSAGES_AT_ONCE, len(owner))
        code, _, _, pull = _encode(w, features(raw, bounds[a:b + 1]))
        at = np.flatnonzero(np.diff(owner[a:b], prepend=-1))
        total[owner[a:b][at]] += np.add.reduceat(pull, at)
        pooled[owner[a:b][at]] += np.add.reduceat(pull[:, None] * code, at)
    return _sigmoid(pooled / total[:, None] @ w["score"] + w["score_bias"])


def quality_scorer(labelled: DataFrame, sample_size: int = 4000):
    """A function from a text column to a score column (0 to 1, higher: label 1
    is likelier), learned from ``labelled`` (doc_id, text, label).

    Training uses the whole texts of a sample of ``sample_size`` rows, picked by
    the hash of the id.  A
    null text scores like an empty one.  Rows without a label are not used,
    and without any labelled row every score is near one half.
    """
    rows = hash_sample(labelled.filter(F.col("label").isNotNull()), "doc_id", sample_size)
    sample = rows.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").toPandas()
    sample = sample.sort_values(["doc_id", "text"], ignore_index=True)
    weights = train(sample["text"].tolist(), sample["label"].to_numpy(np.float32))

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array(score(weights, texts), pa.float64())

    return lambda text: quality(text)


def keep_good(docs: DataFrame, scorer, threshold: float = 0.3, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``."""
    return docs.filter(scorer(F.col(text_column)) >= threshold)
