"""Language identification by a convolutional network over bytes.

Filters of several widths slide over the bytes of a fixed-length window; the
strongest response of each filter feeds a softmax over the languages.  With
bytes as one-hot input, a filter is one row of numbers per tap and byte, so a
convolution is a sum of table look-ups.  The network is trained in numpy on a
bounded sample of labelled text and applied to every window of every text; the
windows' log-probabilities are averaged.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import Adam, utf8_bytes

WINDOW = 256
WIDTHS = (2, 3)
FILTERS = 8
WINDOWS_AT_ONCE = 64
#: Bytes with A-Z lower-cased.
FOLD = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def windows(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each window and the text it belongs to.  A text's last
    window ends with the text, so only texts below one window are padded."""
    lengths = np.diff(starts)
    counts = np.maximum(1, -(-lengths // WINDOW))
    owner = np.repeat(np.arange(len(lengths)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts[owner] + np.minimum(place * WINDOW, np.maximum(lengths[owner] - WINDOW, 0)), owner


def gather(raw: np.ndarray, first: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The windows' bytes, one row each; zeros beyond the end of a text."""
    at = first[:, None] + np.arange(WINDOW)
    inside = at < ends[:, None]
    return np.where(inside, FOLD[raw[np.where(inside, at, 0)]] if len(raw) else 0, 0).astype(np.uint8)


def respond(w: dict[str, np.ndarray], x: np.ndarray, where: bool = False) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The strongest response of each filter, and where it was if asked."""
    best, places = [], {}
    for width in WIDTHS:
        taps, span = w[f"taps{width}"], WINDOW - width + 1
        response = taps[0][x[:, :span]]
        for j in range(1, width):
            response += taps[j][x[:, j:j + span]]
        if where:
            places[width] = response.argmax(1)
        best.append(response.max(1))
    return np.concatenate(best, 1), places


def train(texts: list[str], labels: np.ndarray, classes: int, epochs: int = 6, seed: int = 11) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    w = {f"taps{k}": rng.normal(0, 0.3, (k, 256, FILTERS)).astype(np.float32) for k in WIDTHS}
    w |= {"out": rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, classes)).astype(np.float32), "bias": np.zeros(classes, np.float32)}
    raw, starts = utf8_bytes(pa.array(texts, pa.string()))
    first, owner = windows(raw, starts)
    optimiser = Adam(w, 0.01)
    for _ in range(epochs):
        order = rng.permutation(len(first))
        for batch in np.array_split(order, -(-len(order) // 128)):
            x = gather(raw, first[batch], starts[owner[batch] + 1])
            best, places = respond(w, x, where=True)
            logits = best @ w["out"] + w["bias"]
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(batch)), labels[owner[batch]]] -= 1
            p /= len(batch)
            d_best = p @ w["out"].T
            gradients = {"out": best.T @ p + 1e-4 * w["out"], "bias": p.sum(0)}
            for i, width in enumerate(WIDTHS):
                d, taps = d_best[:, i * FILTERS:(i + 1) * FILTERS], np.zeros_like(w[f"taps{width}"])
                for j in range(width):
                    byte = np.take_along_axis(x, places[width] + j, 1)
                    np.add.at(taps[j], (byte, np.arange(FILTERS)[None, :]), d)
                gradients[f"taps{width}"] = taps
            optimiser.step(gradients)
    return w


def pair_table(w: dict[str, np.ndarray]) -> np.ndarray:
    """Summed responses of every filter's first two taps to each pair of
    bytes, so that scoring needs one look-up for both."""
    return np.concatenate([(w[f"taps{k}"][0][:, None] + w[f"taps{k}"][1]).reshape(-1, FILTERS) for k in WIDTHS], 1)


def probabilities(w: dict[str, np.ndarray], texts: pa.Array) -> np.ndarray:
    """One row per text: the probability of each language."""
    raw, starts = utf8_bytes(texts)
    first, owner = windows(raw, starts)
    pairs = pair_table(w)
    total = np.zeros((len(starts) - 1, len(w["bias"])))
    for a in range(0, len(first), WINDOWS_AT_ONCE):
        own = owner[a:a + WINDOWS_AT_ONCE]
        x = gather(raw, first[a:a + WINDOWS_AT_ONCE], starts[own + 1])
        both = np.take(pairs, x[:, :-1].astype(np.intp) * 256 + x[:, 1:], 0)
        best = []
        for i, width in enumerate(WIDTHS):
            response = both[:, :WINDOW - width + 1, i * FILTERS:(i + 1) * FILTERS]
            for j in range(2, width):
                response = response + np.take(w[f"taps{width}"][j], x[:, j:WINDOW - width + 1 + j], 0)
            best.append(response.max(1))
        logits = np.concatenate(best, 1) @ w["out"] + w["bias"]
        logits -= logits.max(1, keepdims=True)
        np.add.at(total, own, logits - np.log(np.exp(logits).sum(1, keepdims=True)))
    total /= np.maximum(1, np.bincount(owner, minlength=len(total)))[:, None]
    p = np.exp(total - total.max(1, keepdims=True)) if len(total) else total
    return p / p.sum(1, keepdims=True)


def sample_languages(known: DataFrame, per_language: int) -> DataFrame:
    """The rows of each language with the ``per_language`` smallest id hashes.
    The largest hash to take is found for all languages in one pass over the ids."""
    place = F.xxhash64(F.lit("sample"), "doc_id")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    first = known.select("lang", place.alias("place")).withColumn("nth", nth).filter(F.col("nth") <= per_language)
    limits = first.groupBy("lang").agg(F.max("place").alias("limit")).collect()
    taken = [(F.col("lang") == r["lang"]) & (place <= r["limit"]) for r in limits]
    return known.filter(reduce(Column.__or__, taken, F.lit(False)))


def language_predictor(labelled: DataFrame, per_language: int = 250):
    """A function from a text column to a struct column (lang, score), learned
    from ``labelled`` (doc_id, text, lang).

    Training uses the whole texts of up to ``per_language`` rows of each
    language, picked by the hash of the id.  Texts that are null or hold no
    letter get ``und`` with score 0, and so do all texts if there is nothing to
    learn from.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = sample_languages(known, per_language).select("lang", "text", "doc_id").toPandas().sort_values(["lang", "doc_id", "text"])
    names = sorted(rows["lang"].unique())
    texts, labels = rows["text"].tolist(), [names.index(lang) for lang in rows["lang"]]
    if not names:
        return lambda text: F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    weights = train(texts, np.array(labels), len(names))

    @F.arrow_udf("struct<lang: string, score: double>")
    def language(column: pa.Array) -> pa.Array:
        p = probabilities(weights, column)
        best = p.argmax(1) if len(p) else np.zeros(0, int)
        return pa.StructArray.from_arrays(
            [pa.array([names[i] for i in best], pa.string()), pa.array(p[np.arange(len(p)), best], pa.float64())], ["lang", "score"]
        )

    def predict(text: Column) -> Column:
        unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), language(text)).otherwise(unknown)

    return predict
