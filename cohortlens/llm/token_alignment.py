"""Aligning two tokenizers' ids over the same texts.

Where a text has single spaces only, no token reaches over one.  So each distinct
word is encoded by both tokenizers and aligned once, and looked up after that.

Other texts are encoded whole and cut into windows of token ids where a token of
each tokenizer ends at the same byte and both next ones begin with a space.  Each
distinct window, a pair of id tuples, is aligned once too.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import stored, text_blocks
from cohortlens.llm.packing import byte_letters

#: Words and windows that a Python worker keeps; beyond that it starts anew.
KEPT = 400_000
#: Bytes of text whose ids a worker holds at once.
BLOCK = 1 << 20
#: Id pairs that are sent to every task, 17 bytes each; more are joined.
SENT_PAIRS = 4_000_000
#: Bits of an id in the code of a pair.
ID_BITS = 24
#: Stands for the window of a word whose texts are encoded whole.
UNKNOWN = -1
#: How byte-level tokenizers split a text before they merge bytes, and the entry
#: of their vocabulary that stands for no text.
WORD_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NOT_TEXT = ("<|endoftext|>",)


class Vocabulary:
    """A tokenizer as a function from a text that begins with a space to its
    ids, and the bytes of each id."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.spaced = np.array([t.startswith(b" ") for t in tokens])

    def whole(self, text: str) -> np.ndarray | None:
        """The ids of a text, if they spell it."""
        ids = self.encode(text)
        return np.array(ids, np.uint32) if b"".join(map(self.tokens.__getitem__, ids)) == text.encode() else None

    def words(self, words: list[str]) -> list[list[int] | None]:
        """The ids of each word, all encoded in one text; None if they don't
        spell it."""
        ids = self.whole(" " + " ".join(words))
        if ids is not None:
            every, cuts = ids.tolist(), [*np.flatnonzero(self.spaced[ids]).tolist(), len(ids)]
            return [every[a:b] for a, b in pairwise(cuts)]
        if len(words) == 1:
            return [None]
        half = len(words) // 2
        return self.words(words[:half]) + self.words(words[half:])


def byte_level(path: str) -> Vocabulary:
    """A byte-level tokenizer, from a file of the tokenizers library.  Its ids
    follow the order of its merges, so tiktoken, which is several times as fast,
    gives the same ones."""
    from tiktoken import Encoding

    with open(path, encoding="utf-8") as file:
        entries = json.load(file)["model"]["vocab"]
    written = byte_letters()
    byte = {chr(written.get(b, b)): b for b in range(256)}
    ids = {bytes(byte[c] for c in entry): i for entry, i in entries.items() if entry not in NOT_TEXT}
    encoding = Encoding("byte_level", pat_str=WORD_PARTS, mergeable_ranks=ids, special_tokens={})
    tokens = [b""] * (max(entries.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    return Vocabulary(encoding.encode_ordinary, tokens)


def pieces(path: str) -> Vocabulary:
    """A sentencepiece model that puts a space before the text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    tokens = [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return Vocabulary(lambda text: model.encode(text[1:], num_threads=1), tokens)


class Aligner:
    """Aligns blocks of texts; each distinct window once."""

    def __init__(self, first: Vocabulary, second: Vocabulary):
        self.first, self.second = first, second
        self.lengths = first.sizes.tolist(), second.sizes.tolist()
        self.names = [str(i) for i in range(len(first.tokens))], [str(i) for i in range(len(second.tokens))]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.number: dict[tuple[int, ...], int] = {}
        self.groups: list[str] = []
        self.sizes_a, self.sizes_b, self.group_counts = array("q"), array("q"), array("q")
        self.link_ends, self.links = array("q", [0]), array("q")

    def _learn(self, new: set[str]) -> None:
        """Align new words."""
        # After an empty word or before white space, tokens may join several spaces.
        odd = {w for w in new if not w or w[0].isspace()}
        self.known.update(dict.fromkeys(odd, UNKNOWN))
        words = list(new - odd)
        if words:
            for word, a, b in zip(words, self.first.words(words), self.second.words(words), strict=True):
                self.known[word] = UNKNOWN if a is None or b is None else self._align(a, b)

    def _whole(self, text: str) -> list[int]:
        """The windows of a text that is encoded whole; none if a tokenizer
        changes it."""
        a, b = self.first.whole(" " + text), self.second.whole(" " + text)
        if a is None or b is None:
            return []
        ends_a, ends_b = np.cumsum(self.first.sizes[a]), np.cumsum(self.second.sizes[b])
        _, cut_a, cut_b = np.intersect1d(ends_a, ends_b, return_indices=True)
        cut_a, cut_b = cut_a + 1, cut_b + 1
        anchor = np.append(self.first.spaced[a], True)[cut_a] & np.append(self.second.spaced[b], True)[cut_b]
        all_a, all_b, windows, low_a, low_b = a.tolist(), b.tolist(), [], 0, 0
        for high_a, high_b in zip(cut_a[anchor].tolist(), cut_b[anchor].tolist(), strict=True):
            key = *all_a[low_a:high_a], -1, *all_b[low_b:high_b]
            at = self.number.get(key)
            if at is None:
                at = self.number[key] = self._align(all_a[low_a:high_a], all_b[low_b:high_b])
            windows.append(at)
            low_a, low_b = high_a, high_b
        return windows

    def _align(self, a: list[int], b: list[int]) -> int:
        """Align a new window: its groups end where tokens of both end."""
        sizes_a, sizes_b, names_a, names_b = self.lengths[0], self.lengths[1], self.names[0], self.names[1]
        groups, links = [], self.links
        ids_a, ids_b, ahead = "", "", 0
        rest = iter(b)
        for i in a:
            ids_a = f"{ids_a},{names_a[i]}" if ids_a else names_a[i]
            if ahead:  # the last token of b reaches into this one
                links.append(i << ID_BITS | j)
            ahead -= sizes_a[i]
            while ahead < 0:
                j = next(rest)
                ids_b = f"{ids_b},{names_b[j]}" if ids_b else names_b[j]
                links.append(i << ID_BITS | j)
                ahead += sizes_b[j]
            if not ahead:
                groups.append(f"{ids_a}|{ids_b}")
                ids_a = ids_b = ""
        self.groups.append(";".join(groups))
        self.sizes_a.append(len(a))
        self.sizes_b.append(len(b))
        self.group_counts.append(len(groups))
        self.link_ends.append(len(links))
        return len(self.groups) - 1

    def __call__(self, texts: list[str | None]) -> dict:
        """Per text: numbers of ids, groups and links, the groups as text, and
        the distinct linked id pairs with how often each is linked."""
        split = [t.split(" ") if t else [] for t in texts]
        words = set().union(*split)
        new = words.difference(self.known)
        if len(self.groups) + len(new) > KEPT:
            self._forget()
            new = words
        self._learn(new)
        windows, until = [], []
        for text, own in zip(texts, split, strict=True):
            found = list(map(self.known.__getitem__, own))
            windows += self._whole(text) if UNKNOWN in found else found
            until.append(len(windows))

        at, until = np.array(windows, np.int64), np.array(until, np.int64)
        from_window = np.append(0, until[:-1])
        sizes_a, sizes_b, group_counts, link_ends, links = (
            np.array(x, np.int64) for x in (self.sizes_a, self.sizes_b, self.group_counts, self.link_ends, self.links)
        )
        total = lambda values: np.diff(np.append(0, np.cumsum(values))[np.append(0, until)])
        spread = np.diff(link_ends)[at] if len(at) else at
        place = np.arange(spread.sum()) + np.repeat(link_ends[at] - np.cumsum(spread) + spread, spread)
        n_links = total(spread)
        owner = np.repeat(np.arange(len(texts)), n_links)
        pairs, times = np.unique(owner << 2 * ID_BITS | links[place], return_counts=True) if len(place) else (at, at)
        return {
            "n_a": total(sizes_a[at]), "n_b": total(sizes_b[at]), "n_groups": total(group_counts[at]), "n_links": n_links,
            "groups": [";".join(map(self.groups.__getitem__, windows[x:y])) for x, y in zip(from_window.tolist(), until.tolist(), strict=True)],
            "pair_ends": np.searchsorted(pairs, np.arange(len(texts) + 1) << 2 * ID_BITS), "pairs": pairs & ((1 << 2 * ID_BITS) - 1), "times": times,
        }


#: The aligners that a Python worker keeps from task to task.
_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def _aligned(documents: DataFrame, byte_level_file: str, piece_file: str, columns: dict[str, pa.DataType], read: Callable[[dict], list]) -> DataFrame:
    """``doc_id`` of every document and what ``read`` takes from its alignment."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = byte_level_file, piece_file
        aligner = _ALIGNERS.get(files) or _ALIGNERS.setdefault(files, Aligner(byte_level(files[0]), pieces(files[1])))
        for block in text_blocks(batches, size=BLOCK):
            found = read(aligner(block["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([block["doc_id"], *found], names=["doc_id", *columns])

    return rows.mapInArrow(align, ", ".join([f"doc_id {kind}", *(f"{c} {t}" for c, t in columns.items())]))


def aligned_groups(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """The alignment of every document as text: ``a1,a2|b1;a3|b2,b3`` means that
    the first two ids of the byte-level tokenizer cover the bytes of the other's
    first one, and so on.  Empty for texts that ``alignment_counts`` gives none."""
    return _aligned(documents, byte_level_file, piece_file, {"groups": "string"}, lambda found: [pa.array(found["groups"], pa.string())])


def alignment_counts(documents: DataFrame, byte_level_file: str, piece_file: str, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """How two tokenizers' ids meet in every document, and how usual that is.

    Reads ``doc_id`` and ``text``.  Two ids are linked where their tokens share
    bytes; a pair's count is the number of documents that link it.  Returns one
    row per row of ``documents``, repeated ones too: ``n_a`` and ``n_b`` ids,
    ``n_groups`` and ``n_links``, ``n_best`` links whose count is the highest
    that their first id has anywhere, ``count_sum`` over all links, and
    ``groups_sha256``, the digest of the alignment's text.

    A text that is null or empty, or that either tokenizer changes, has no
    tokens: its numbers are 0 and its digest is empty.

    The table of pairs grows with the vocabularies, not with the documents.  Up
    to ``sent_pairs`` pairs it goes to every task; a larger one is joined.
    """
    numbers = ["n_a", "n_b", "n_groups", "n_links"]

    def read(found: dict) -> list:
        digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found["groups"]]
        ends = pa.array(found["pair_ends"], pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(found[c], t)) for c, t in (("pairs", pa.int64()), ("times", pa.int32()))]
        return [*(pa.array(found[c], pa.int64()) for c in numbers), pa.array(digests, pa.string()), *lists]

    columns = dict.fromkeys(numbers, "bigint") | {"groups_sha256": "string", "pairs": "array<bigint>", "times": "array<int>"}
    rows = stored(_aligned(documents, byte_level_file, piece_file, columns, read))
    pairs = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    # At most one row for each id of the second vocabulary meets in a window.
    same_id = Window.partitionBy(F.shiftright("pair", ID_BITS))
    pairs = stored(pairs.withColumn("best", F.col("documents") == F.max("documents").over(same_id)))
    summed = _looked_up(rows, pairs) if pairs.count() <= sent_pairs else _joined(rows, pairs)
    return summed.select("doc_id", *numbers, "n_best", "count_sum", "groups_sha256")


def _looked_up(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """``rows`` with sums over their links, by a table that every task has."""
    table = pairs.orderBy("pair").toArrow()
    codes, counts, best = (table[c].to_numpy() for c in ("pair", "documents", "best"))
    kept = [f for f in rows.schema if f.name not in ("pairs", "times")]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(codes, batch["pairs"].flatten().to_numpy())
            times = batch["times"].flatten().to_numpy().astype(np.int64)
            ends = np.append(0, np.cumsum(batch["pairs"].value_lengths().to_numpy()))
            sums = [pa.array(np.diff(np.append(0, np.cumsum(times * x[at]))[ends]), pa.int64()) for x in (best, counts)]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *sums], names=[*(f.name for f in kept), "n_best", "count_sum"])

    return rows.mapInArrow(add_up, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "n_best bigint", "count_sum bigint"]))


def _joined(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """``rows`` with sums over their links, by a join."""
    links = rows.select("doc_id", "groups_sha256", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    # Rows with the same id and alignment are equal, so one of them is enough.
    links = links.distinct().select("*", F.col("link.pairs").alias("pair")).join(pairs, "pair")
    sums = links.groupBy("doc_id", "groups_sha256").agg(
        F.sum(F.when(F.col("best"), F.col("link.times")).otherwise(0)).alias("n_best"), F.sum(F.col("link.times") * F.col("documents")).alias("count_sum")
    )
    rows, sums = rows.alias("r"), sums.alias("s")
    same = F.col("r.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("r.groups_sha256") == F.col("s.groups_sha256"))
    total = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return rows.join(sums, same, "left").select("r.*", *total)
