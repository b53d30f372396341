"""Finding benchmark passages in training documents by winnowing.

A text's words are hashed in grams of ``GRAM`` words, and of every
``WINDOW - GRAM + 1`` neighbouring grams the one with the smallest hash becomes
a fingerprint.  Two texts that share ``WINDOW`` words in a row choose the same
gram there, so joining fingerprints misses no such passage.  Each joined pair is
then extended, word by word, to the passage that it lies in.

An item with fewer than ``WINDOW`` words can only be found as a whole: all grams
of its length are fingerprints.

Documents drop most fingerprints at once by a table of ``SLOTS`` bits that says
which hashes the benchmark has.  Its size is fixed; with a very large benchmark
it lets more through, and the join decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import LOWER, stored, text_blocks, utf8_bytes
from cohortlens.llm.shingles import hash_slices

#: Words of a passage that count as contamination, and words of a gram.
WINDOW, GRAM = 10, 5
SLOTS = 1 << 22
#: Letters, digits and everything outside ASCII.
IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
#: A gram: its first word's place in the text, its hash, its words and those
#: around it, the nearest first.
GRAMS = "array<struct<width:int,hash:bigint,place:bigint,words:array<string>,before:array<string>,after:array<string>>>"


class Words:
    """The lower-case words of many texts, their hashes and each text's share."""

    def __init__(self, texts: pa.Array):
        raw, bounds = utf8_bytes(texts)
        raw = LOWER[raw]
        inside = IN_WORD[raw]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        # A word never runs on into the next text.
        edges = bounds[(bounds > 0) & (bounds < len(raw))]
        begins[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
        self.text = raw.tobytes()
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, bounds)
        self.hashes = hash_slices(self.text, self.starts, self.ends, 0)
        self.until = np.repeat(self.first[1:], np.diff(self.first))

    def read(self, places: Iterable[int]) -> list[str]:
        return [self.text[self.starts[i]:self.ends[i]].decode() for i in places]

    def grams(self, width: int, fingerprints: bool) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of the grams of ``width`` words, or of the
        fingerprints among them."""
        count = len(self.hashes) - width + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        with np.errstate(over="ignore"):
            mixed = np.full(count, width, np.uint64)
            for i in range(width):
                mixed = (mixed ^ self.hashes[i:count + i]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
        places = np.arange(count)
        if not fingerprints:
            chosen = places[places + width <= self.until[:count]]
        else:
            steps = WINDOW - width
            whole = max(0, count - steps)
            least, at = mixed[:whole].copy(), places[:whole].copy()
            for i in range(1, steps + 1):
                later = mixed[i:whole + i] <= least
                least[later], at[later] = mixed[i:whole + i][later], places[i:whole + i][later]
            marked = np.zeros(count, bool)
            marked[at[places[:whole] + WINDOW <= self.until[:whole]]] = True
            chosen = np.flatnonzero(marked)
        return chosen, mixed[chosen].view(np.int64)

    def around(self, owner: int, place: int, width: int, code: int) -> dict:
        low, high, reach = self.first[owner], self.first[owner + 1], WINDOW - width
        return {
            "width": width, "hash": code, "place": place - low, "words": self.read(range(place, place + width)),
            "before": self.read(range(place - 1, max(low, place - reach) - 1, -1)),
            "after": self.read(range(place + width, min(high, place + width + reach))),
        }


def _with_grams(rows: DataFrame, short: list[int], known: np.ndarray | None) -> DataFrame:
    """``rows`` with the number of words of ``text`` and its grams: those whose
    hash ``known`` has, or all that an item is found by."""
    kind = pa.struct([("width", pa.int32()), ("hash", pa.int64()), ("place", pa.int64()), *((c, pa.list_(pa.string())) for c in ("words", "before", "after"))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = Words(block.column("text"))
            sizes = np.diff(words.first)
            found: list[list[dict]] = [[] for _ in sizes]
            for width, fingerprints in [(GRAM, True), *((n, False) for n in short)]:
                places, codes = words.grams(width, fingerprints)
                owners = np.searchsorted(words.first, places, "right") - 1
                picked = known[codes & (SLOTS - 1)] if known is not None else fingerprints | (sizes[owners] == width)
                for owner, place, code in zip(owners[picked].tolist(), places[picked].tolist(), codes[picked].tolist()):
                    found[owner].append(words.around(owner, place, width, code))
            kept = [block.column(c) for c in block.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sizes, pa.int64()), pa.array(found, pa.list_(kind))],
                names=[*(c for c in block.schema.names if c != "text"), "n_words", "grams"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(read, f"{fields}, n_words bigint, grams {GRAMS}")


def _equal_run(ours: str, theirs: str) -> Column:
    """How many words are equal from the start of both lists on."""
    same = F.zip_with(ours, theirs, lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(same, False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(same))


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of each document stand in a passage of a benchmark item.

    Reads ``doc_id`` and ``text`` of the documents and ``item_id`` and ``text``
    of the benchmark; other columns don't matter.  A passage is ``WINDOW`` words
    in a row that an item has too, or all words of a shorter item.  Words are
    runs of letters, digits and characters outside ASCII, in lower case.

    Returns ``doc_id``, ``n_words``, ``passages`` (first word and the one after
    the last of each passage, in order, joined where they touch) and
    ``item_ids`` (the items met, each once, sorted).  There is one row per row
    of the documents, repeated ones too.  A null or empty text has no words; a
    document without passages has empty lists, as all have if the benchmark is
    empty.  Items with a null id take no part.
    """
    items = _with_grams(benchmark.filter("item_id is not null").select("item_id", "text"), list(range(1, WINDOW)), None)
    items = stored(items.select("item_id", F.explode("grams").alias("item")))
    # At most SLOTS numbers, and at most nine lengths.
    slots = items.select(F.col("item.hash").bitwiseAND(SLOTS - 1).cast("int").alias("slot")).distinct().toArrow()
    known = np.zeros(SLOTS, bool)
    known[slots["slot"].to_numpy()] = True
    is_short = F.size("item.before") + F.size("item.after") == 0
    short = sorted(r["width"] for r in items.filter(is_short).select("item.width").distinct().collect())

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    rows = stored(_with_grams(rows, short, known))
    clean = F.size("grams") == 0
    none = F.array().cast("array<struct<start:bigint,end:bigint>>"), F.array().cast(f"array<{benchmark.schema['item_id'].dataType.simpleString()}>")

    pairs = rows.filter(~clean).select("doc_id", "text_hash", F.explode("grams").alias("ours")).distinct().join(
        items, (F.col("ours.hash") == F.col("item.hash")) & (F.col("ours.words") == F.col("item.words"))
    )
    before, after = _equal_run("ours.before", "item.before"), _equal_run("ours.after", "item.after")
    whole = F.size("item.before") + F.size("item.after") == 0
    width, place = F.col("ours.width"), F.col("ours.place")
    reached = pairs.filter(whole | (before + width + after >= WINDOW)).select(
        "doc_id", "text_hash", "item_id",
        F.struct(
            F.when(whole, place).otherwise(place - before).alias("start"),
            F.when(whole, place + width).otherwise(place + width + after).alias("end"),
        ).alias("span"),
    )
    met = reached.groupBy("doc_id", "text_hash").agg(
        _joined(F.array_sort(F.collect_set("span"))).alias("passages"), F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    suspects, met = rows.filter(~clean).alias("d"), met.alias("m")
    same_row = F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("d.text_hash") == F.col("m.text_hash"))
    checked = suspects.join(met, same_row, "left").select(
        "d.doc_id", "n_words", F.coalesce("passages", none[0]).alias("passages"), F.coalesce("item_ids", none[1]).alias("item_ids")
    )
    return rows.filter(clean).select("doc_id", "n_words", none[0].alias("passages"), none[1].alias("item_ids")).unionByName(checked)


def _joined(spans: Column) -> Column:
    """Sorted spans, those that touch or overlap made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        others = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(last["end"] >= span["start"], F.concat(others, F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.array().cast("array<struct<start:bigint,end:bigint>>"), add)
