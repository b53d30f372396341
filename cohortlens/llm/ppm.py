"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts counted over the whole training corpus.  A
byte is predicted from its longest known context; if it never followed there,
the model pays for an escape and tries the next shorter context, in which the
bytes already ruled out no longer compete (symbol exclusion).  An escape is as
likely as half the share of distinct bytes among all that followed.

The corpus is cut into blocks of some megabytes.  A block contributes one row
for each distinct run of bytes and each distinct word, so what is shuffled
follows the variety of the text, not its length.  Counts are summed over the
corpus, the trie is evaluated in shards that hold all contexts with the same
last two bytes, and each block gets back the numbers of just its own runs and
words.  No model as a whole passes through the driver or a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import stored
from cohortlens.llm.shingles import shingle_hashes

ORDER = 5
BLOCK_BYTES = 24_000_000
AT_ONCE = 1 << 20
#: A byte that UTF-8 never uses; it stands before, between and after texts.
END = 255
#: Words have negative keys, runs of bytes positive ones.
WORD_BIT = np.uint64(1 << 63)
END_WORD = WORD_BIT


def runs(texts: list[bytes], order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Parts of (number of the text, run): for every byte of every text, and
    for its end, the byte with the ``order`` bytes before it.  A-Z is
    lower-cased."""
    gap = bytes([END]) * order
    held, first, size = [], 0, 0

    def part(pieces: list[bytes], low: int, ends: bool) -> tuple[np.ndarray, np.ndarray]:
        joined = np.frombuffer(gap + b"".join(x + bytes([END]) + gap[1:] if ends else x for x in pieces), np.uint8)
        run = np.zeros(len(joined) - order, np.uint64)
        for j in range(order + 1):
            run = (run << np.uint64(8)) | joined[j:len(joined) - order + j]
        lengths = np.array([len(x) + order for x in pieces]) if ends else np.array([len(pieces[0])])
        owner = np.repeat(np.arange(low, low + len(pieces)), lengths)[:len(run)]
        if not ends:
            return owner, run
        place = np.arange(len(run)) - np.repeat(np.cumsum(lengths) - lengths, lengths)[:len(run)]
        real = place <= np.repeat(lengths - order, lengths)[:len(run)]
        return owner[real], run[real]

    for i, text in enumerate(texts):
        text = text.lower()
        if len(text) > 2 * AT_ONCE:
            if held:
                yield part(held, first, True)
            for at in range(0, len(text) + 1, AT_ONCE):
                piece = text[max(0, at - order):at + AT_ONCE]
                if at + AT_ONCE > len(text):
                    piece += bytes([END])
                owner, run = part([piece], i, False)
                skip = min(at, order)
                yield owner[skip:], run[skip:]
            held, first, size = [], i + 1, 0
            continue
        held.append(text)
        size += len(text) + order
        if size >= AT_ONCE:
            yield part(held, first, True)
            held, first, size = [], i + 1, 0
    if held:
        yield part(held, first, True)


def words(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Parts of (number of the text, key) for every word."""
    for owner, hashes in shingle_hashes(texts, 1):
        yield owner, hashes | WORD_BIT | np.uint64(1)


def _tally(parts: Iterator[tuple[np.ndarray, np.ndarray]], learns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs in texts to learn from."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for owner, key in parts:
        weight = learns[owner]
        own, n = np.unique(key[weight], return_counts=True)
        other = np.unique(key[~weight])
        both = np.concatenate([keys, own, other])
        keys, at = np.unique(both, return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, n, np.zeros(len(other), np.int64)]), len(keys)).astype(np.int64)
    return keys, counts


class Lookup:
    """Values by key, in an open hash table that answers many keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys, self.values = np.append(keys, np.uint64(0)), np.append(values, 0.0)
        self.slots = np.full(1 << self.bits, len(keys), np.int32)
        left, place = np.arange(len(keys)), self._start(keys)
        while len(left):
            free = self.slots[place] == len(keys)
            self.slots[place[free]] = left[free]
            lost = self.slots[place] != left
            left, place = left[lost], (place[lost] + 1) & ((1 << self.bits) - 1)

    def _start(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The values of ``keys``, which must all be in the table."""
        place = self._start(keys)
        found = self.slots[place]
        wrong = np.flatnonzero(self.keys[found] != keys)
        at = place[wrong]
        while len(wrong):
            at = (at + 1) & ((1 << self.bits) - 1)
            found[wrong] = self.slots[at]
            still = self.keys[found[wrong]] != keys[wrong]
            wrong, at = wrong[still], at[still]
        return self.values[found]


class Level:
    """Counts of one order within a shard."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        seen = counts > 0
        self.grams, at = np.unique(grams[seen], return_inverse=True)
        self.counts = np.bincount(at, counts[seen], len(self.grams))
        self.contexts, self.at = np.unique(self.grams >> np.uint64(8), return_inverse=True)
        self.total = np.bincount(self.at, self.counts, len(self.contexts))
        self.distinct = np.bincount(self.at, minlength=len(self.contexts)).astype(float)

    @staticmethod
    def _find(where: np.ndarray, what: np.ndarray, values: np.ndarray) -> np.ndarray:
        if not len(where):
            return np.zeros(len(what))
        at = np.minimum(np.searchsorted(where, what), len(where) - 1)
        return np.where(where[at] == what, values[at], 0)

    def count(self, grams: np.ndarray) -> np.ndarray:
        return self._find(self.grams, grams, self.counts)

    def of_context(self, grams: np.ndarray, values: np.ndarray) -> np.ndarray:
        return self._find(self.contexts, grams >> np.uint64(8), values)


def log_probabilities(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray, order: int) -> np.ndarray:
    """log10 of the probability of each run's last byte after the bytes before.

    ``grams`` are all runs, seen or asked for, whose context ends in the same
    two bytes; ``pairs[a, b]`` counts b after a in the whole corpus."""
    singles = pairs.sum(0)
    a, b = np.divmod(np.flatnonzero(pairs), 256)
    low = {
        1: Level((a * 256 + b).astype(np.uint64), pairs[a, b]),
        0: Level(np.arange(256, dtype=np.uint64), singles),
    }
    out, open_, above = np.zeros(len(grams)), np.ones(len(grams), bool), None
    for j in range(order, -1, -1):
        here = grams & np.uint64((1 << (8 * (j + 1))) - 1)
        level = low[j] if j < 2 else Level(here, counts)
        total, distinct = level.of_context(here, level.total), level.of_context(here, level.distinct)
        if above is not None:
            # What followed the longer context no longer competes.
            mass = np.bincount(above.at, level.count(above.grams & np.uint64((1 << (8 * (j + 1))) - 1)), len(above.contexts))
            longer = grams & np.uint64((1 << (8 * (j + 2))) - 1)
            total = total - above.of_context(longer, mass)
            distinct = distinct - above.of_context(longer, above.distinct)
        found = level.count(here)
        hit, miss = open_ & (found > 0), open_ & (found == 0) & (distinct > 0)
        out[hit] += np.log10((found[hit] - 0.5) / total[hit])
        out[miss] += np.log10(distinct[miss] / (2 * total[miss]))
        open_ &= found == 0
        above = level
    # Bytes that never occurred are equally likely.
    out[open_] -= np.log10(max(1, 256 - np.count_nonzero(singles)))
    return out


def score_texts(docs: DataFrame, learns: Column, order: int = ORDER, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``learns``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows that the condition ``learns`` marks.
    ``score`` is the log10 probability of the whole text and its end.
    ``base_score`` is that of the words under their smoothed frequencies, for
    comparison: a text's tokens are its words, split at ASCII white space, and
    one end; ``n_known`` counts those that occur in the training texts, which
    have ``train_tokens``.  A-Z is lower-cased.  A null text is an empty one.
    Without training texts every byte and every token is equally unknown.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    placed = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int"))

    def gather(table: pa.Table) -> pa.Table:
        texts, known = _texts(table), table["learns"].to_numpy()
        found = [_tally(runs(texts, order), known), _tally(words(texts), known)]
        keys = np.concatenate([*(k for k, _ in found), np.array([END_WORD])])
        counts = np.concatenate([*(c for _, c in found), np.array([known.sum()])])
        return pa.table({"block": pa.array(np.full(len(keys), table["block"][0].as_py(), np.int32)), "key": pa.array(keys.view(np.int64)), "n": pa.array(counts.astype(np.int64))})

    gathered = stored(placed.groupBy("block").applyInArrow(gather, "block int, key long, n long"))
    counts = stored(gathered.groupBy("key").agg(F.sum("n").alias("n")))
    is_word = F.col("key") < 0
    facts = counts.filter(is_word).agg(F.sum("n").alias("tokens"), F.count(F.when(F.col("n") > 0, 1)).alias("distinct")).first()
    tokens, distinct = facts["tokens"] or 0, facts["distinct"]
    # At most 65,536 pairs of bytes.
    pairs = np.zeros((256, 256))
    for row in counts.filter(~is_word & (F.col("n") > 0)).groupBy(F.col("key").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).collect():
        pairs[row["pair"] >> 8, row["pair"] & 255] = row["n"]

    def evaluate(table: pa.Table) -> pa.Table:
        value = log_probabilities(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy(), pairs, order)
        return pa.table({"key": table["key"], "value": pa.array(value)})

    shard = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    values = (
        counts.filter(~is_word).withColumn("shard", shard).groupBy("shard").applyInArrow(evaluate, "key long, value double")
        .union(counts.filter(is_word).select("key", F.col("n").cast("double")))
    )
    slices = gathered.select("block", "key").join(values, "key").select("block", "key", "value")

    def score(table: pa.Table, model: pa.Table) -> pa.Table:
        texts, n = _texts(table), table.num_rows
        value = Lookup(model["key"].to_numpy().view(np.uint64), model["value"].to_numpy())
        total, base, known, length = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n)
        for owner, run in runs(texts, order):
            total += np.bincount(owner, value(run), n)
        below = np.log10(tokens + 0.5 * (distinct + 1))
        end = value(np.array([END_WORD]))[0]
        base += np.log10(end + 0.5) - below
        known += end > 0
        for owner, word in words(texts):
            count = value(word)
            base += np.bincount(owner, np.log10(count + 0.5) - below, n)
            known += np.bincount(owner, count > 0, n)
            length += np.bincount(owner, minlength=n)
        return pa.table({
            "doc_id": table["doc_id"], "learns": table["learns"], "n_tokens": pa.array(length.astype(np.int64)),
            "n_known": pa.array(known.astype(np.int64)), "base_score": pa.array(base), "score": pa.array(total),
        })

    id_type = rows.schema["doc_id"].dataType.simpleString()
    scored = placed.groupBy("block").cogroup(slices.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, learns boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select("doc_id", "learns", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _texts(table: pa.Table) -> list[bytes]:
    return table["text"].cast(pa.binary()).to_pylist()
