"""Packing documents into training sequences of related text.

Each text is encoded once, and all later steps read its stored token ids and
the hashes of its words.
Documents are range-partitioned on a lexical signature: those three of a text's
words that about as many documents share as a shard holds.  How many documents
have a word is counted over all of them, so the groups that meet stay about as
large as a shard however many documents there are, and larger ones are split by
the next word.  Each partition is packed in shards.  A shard is an inverted index over token ids with BM25 weights: the document that a window
starts with asks for its nearest unused neighbours, and these fill the window
in order of score.  The last one is cut where the window ends, and its rest
starts the next window, so windows are full.  What is left at the end of a
partition goes into sequences whose lengths are powers of two, which need no
padding.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import shuffle_partitions, stored, text_blocks

SHARD_DOCUMENTS = 2000
SHARD_TOKENS = 4_000_000
QUERY_TERMS = 24
K1, B = 1.2, 0.75
CACHED_WORDS = 1_000_000
#: Bytes of text; larger blocks repeat more of their words.
ENCODED_AT_ONCE = 1 << 23
#: Words are told apart by so many bits of their hash; three fit into a long.
SLOT_BITS = 21
#: Document counts travel in rows of so many slots.
SLOTS_A_ROW = 1 << 13


#: Characters other than printed Latin ones, which normalisation leaves alone but
#: for their case, and the dotted I, whose small form has two characters.
NOT_LATIN = r"[^\x{21}-\x{7E}\x{A1}-\x{AC}\x{AE}-\x{12F}\x{131}-\x{24F}]"
#: Longer words are left to the tokenizer's own library.
LONGEST_WORD = 1000


def byte_letters() -> dict[int, int]:
    """The letter by which byte-level tokenizers write each byte: itself if it
    can be printed, else the next one from code 256 on."""
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printed]
    return {b: 256 + i for i, b in enumerate(others)}


class LatinWords:
    """Token ids of Latin words, by a tokenizer file that asks for lower case, one
    pattern, byte letters and a mark at the end of each part of a word.

    With a space as that mark and ids in the order of the merges, tiktoken gives
    the same ids as the tokenizers library and is several times as fast."""

    def __init__(self, steps: dict):
        from tiktoken import Encoding

        model, self.pattern = steps["model"], steps["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        byte = {chr(letter): b for b, letter in {**{b: b for b in range(256)}, **byte_letters()}.items()}
        special, mark = {t["content"] for t in steps["added_tokens"]}, model["end_of_word_suffix"]
        ranks = {
            bytes(byte[c] for c in entry.removesuffix(mark)) + b" " * entry.endswith(mark): i
            for entry, i in model["vocab"].items() if entry not in special
        }
        self.next_word = ranks[b"\n"]
        self.encoding = Encoding("latin", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={"\0": 1 << 30})

    @staticmethod
    def fits(steps: dict) -> bool:
        """Whether the file asks for just these steps."""
        normal = [s["type"] for s in (steps["normalizer"] or {}).get("normalizers", [])]
        cuts, model = (steps["pre_tokenizer"] or {}).get("pretokenizers", []), steps["model"]
        if normal != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"]:
            return False
        if not cuts[0]["invert"] or cuts[0]["behavior"] != "Removed" or "(?" in cuts[0]["pattern"].get("Regex", "(?"):
            return False
        if cuts[1]["use_regex"] or cuts[1]["add_prefix_space"] or model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            return False
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merged = [model["vocab"][a + b] for a, b in pairs]
        return merged == list(range(512, 512 + len(merged)))

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and how many each word has."""
        whole = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), pc.utf8_lower(words))
        lines = pc.binary_join(whole, pa.scalar("\n", words.type))
        marked = pc.replace_substring_regex(lines, self.pattern, r"\0 ")[0].as_py()
        ids = self.encoding.encode_to_numpy(marked + "\n", disallowed_special=())
        ends = np.flatnonzero(ids == self.next_word)[:len(words)]
        return ids[ids != self.next_word], np.diff(ends, prepend=-1) - 1


class Encoder:
    """Token ids of texts, by a tokenizer file of the tokenizers library.

    The tokenizer treats words between white space apart, so each distinct word
    of a block of texts is encoded once.  Most are Latin and encoded in one go.
    The ids of others are kept for their next occurrence; ``CACHED_WORDS``
    bounds the memory, and beyond it they are encoded anew."""

    def __init__(self, path: str, end: int):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.end = end
        #: Two bytes hold the ids of most vocabularies.
        self.id_type = "<u2" if max(end, *self.tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        self.known: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)
        self.latin = LatinWords(steps) if LatinWords.fits(steps) else None
        self.other = "|".join([NOT_LATIN, *(f"(?i:{re.escape(t['content'])})" for t in steps["added_tokens"])])

    def _learn(self, words: list[str]) -> None:
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        cuts = np.searchsorted(np.array([a for a, _ in found.offsets], np.int64), starts)
        ids = np.array(found.ids, "<u4").tobytes()
        self.known.update((word, ids[4 * a:4 * b]) for word, a, b in zip(words, cuts.tolist(), cuts[1:].tolist()))

    def _any_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, words
        for low in range(0, len(new), 2000):
            self._learn(new[low:low + 2000])
        ids = [self.known[word] for word in words]
        return np.frombuffer(b"".join(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids)) // 4

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of distinct words, in an order of their own; how many each word
        has, in that order; and the place of each given word in it."""
        if self.latin is None:
            return *self._any_words(words.to_pylist()), np.arange(len(words))
        other = pc.or_(pc.match_substring_regex(words, self.other), pc.greater(pc.binary_length(words), LONGEST_WORD))
        latin_ids, latin_sizes = self.latin(words.filter(pc.invert(other)))
        other_ids, other_sizes = self._any_words(words.filter(other).to_pylist())
        place = np.empty(len(words), np.int64)
        place[np.argsort(other.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(words))
        return np.concatenate([latin_ids, other_ids]), np.concatenate([latin_sizes, other_sizes]), place

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text and its end; of a null text, the end alone."""
        ids, bounds, _, _ = self.encode(texts)
        return [ids[a:b] for a, b in pairwise(bounds.tolist())]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The same in one array, with the n + 1 positions at which texts start and
        end; and the distinct slots of each text's words and end, likewise."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        ids, sizes, place = self.words(words.dictionary)
        ids, sizes = np.append(ids, self.end).astype(self.id_type), np.append(sizes, 1)
        # The end follows the words of each text like one more word.
        ends = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
        every = np.insert(place[words.indices.to_numpy()], ends, len(place))
        bounds = np.append(0, ends + np.arange(1, len(ends) + 1))
        spelled = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), ids).take(pa.array(every))
        # Sorted by text and slot; the text stands in the upper bits.
        owner = np.repeat(np.arange(len(ends), dtype=np.uint64) << np.uint64(SLOT_BITS), np.diff(bounds))
        slots = np.sort(owner | word_slots(ids, sizes)[every])
        slots = slots[np.append(True, slots[1:] != slots[:-1])] if len(slots) else slots
        slot_bounds = np.searchsorted(slots, np.arange(len(ends) + 1, dtype=np.uint64) << np.uint64(SLOT_BITS))
        slots = (slots & np.uint64((1 << SLOT_BITS) - 1)).astype("<u4")
        return spelled.values.to_numpy(), spelled.offsets.to_numpy()[bounds], slots, slot_bounds


def word_slots(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slot of each word, by a hash of its ids in order; words without ids
    share that of the last word."""
    some = sizes > 0
    first = (np.cumsum(sizes) - sizes)[some]
    every = ids.astype(np.uint32) + np.uint32(1)
    before = np.append(np.uint32(0), every[:-1])
    before[first] = 0
    mixed = every * np.uint32(0x9E3779B1) ^ before * np.uint32(0x85EBCA77)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0xC2B2AE3D)
    found = np.add.reduceat(mixed, first, dtype=np.uint32) >> np.uint32(32 - SLOT_BITS)
    slots = np.full(len(sizes), found[-1], np.uint64)
    slots[some] = found
    return slots


#: Encoders that a Python worker keeps from task to task.
_ENCODERS: dict[tuple[str, int], Encoder] = {}


class Index:
    """An inverted index over token ids with BM25 weights."""

    def __init__(self, documents: list[np.ndarray]):
        self.sizes = np.array([len(d) for d in documents], np.int64)
        owner = np.repeat(np.arange(len(documents)), self.sizes).astype(np.uint64)
        pairs, counts = np.unique((np.concatenate(documents).astype(np.uint64) << np.uint64(32)) | owner, return_counts=True)
        term, self.owner = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        _, first, spread = np.unique(term, return_index=True, return_counts=True)
        self.first = np.append(first, len(term))
        rare = np.log1p((len(documents) - spread + 0.5) / (spread + 0.5))
        damp = K1 * (1 - B + B * self.sizes / self.sizes.mean())
        self.weight = np.repeat(rare, spread) * counts * (K1 + 1) / (counts + damp[self.owner])
        # The terms by which each document asks: its own heaviest.
        order = np.lexsort((-self.weight, self.owner))
        place = np.arange(len(order)) - np.searchsorted(self.owner[order], self.owner[order])
        asked = order[place < QUERY_TERMS]
        self.query = np.searchsorted(self.first, asked, "right") - 1
        self.query_at = np.searchsorted(self.owner[asked], np.arange(len(documents) + 1))

    def neighbours(self, document: int) -> np.ndarray:
        """Documents that share a term with ``document``, best first."""
        terms = self.query[self.query_at[document]:self.query_at[document + 1]]
        spans = [slice(self.first[t], self.first[t + 1]) for t in terms]
        score = np.bincount(np.concatenate([self.owner[s] for s in spans]), np.concatenate([self.weight[s] for s in spans]), len(self.sizes))
        order = np.argsort(-score, kind="stable")
        return order[:np.count_nonzero(score)]


class Packer:
    """Fills windows of ``window`` tokens and lists the pieces."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence, self.filled = window, first_sequence, 0
        self.open: list[tuple] = []
        self.pieces: list[tuple] = []

    def place(self, doc_id, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            length = min(self.window - self.filled, len(ids) - start)
            self.open.append((doc_id, start, ids[start:start + length], len(ids), self.filled))
            start, self.filled = start + length, self.filled + length
            if self.filled == self.window:
                self._close(self.open)
                self.open, self.filled = [], 0

    def _close(self, pieces: list[tuple]) -> None:
        for doc_id, start, ids, size, offset in pieces:
            self.pieces.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), size, self.sequence, offset))
        self.sequence += 1

    def finish(self) -> None:
        """Close the last window as sequences of falling powers of two."""
        waiting, self.open = self.open[::-1], []
        while self.filled:
            room = 1 << (self.filled.bit_length() - 1)
            self.filled -= room
            pieces, offset = [], 0
            while offset < room:
                doc_id, start, ids, size, _ = waiting.pop()
                take = min(room - offset, len(ids))
                pieces.append((doc_id, start, ids[:take], size, offset))
                offset += take
                if take < len(ids):
                    waiting.append((doc_id, start + take, ids[take:], size, 0))
            self._close(pieces)

    def pack(self, doc_ids: list, documents: list[np.ndarray]) -> None:
        """Place all documents of a shard."""
        index, used = Index(documents), np.zeros(len(documents), bool)
        for seed in range(len(documents)):
            if used[seed]:
                continue
            used[seed] = True
            self.place(doc_ids[seed], documents[seed])
            at = seed
            while self.filled:
                # Fill the window with the nearest.  The one that is cut starts
                # the next window and asks for its own neighbours.
                near, sequence = index.neighbours(at), self.sequence
                near = near[~used[near]]
                if not len(near):
                    break
                for at in near:
                    used[at] = True
                    self.place(doc_ids[at], documents[at])
                    if self.sequence != sequence:
                        break


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the values between each two bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def encoded(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """``doc_id``; ``tokens``, the number of token ids of ``text`` and its end;
    ``ids``, these as little-endian numbers of two or four bytes; and ``slots``,
    those of its distinct words as little-endian 32-bit numbers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (tokenizer, end) not in _ENCODERS:
            _ENCODERS[tokenizer, end] = Encoder(tokenizer, end)
        for block in text_blocks(batches, size=ENCODED_AT_ONCE):
            ids, bounds, slots, slot_bounds = _ENCODERS[tokenizer, end].encode(block.column("text"))
            columns = [block.column("doc_id"), pa.array(np.diff(bounds)), binaries(ids, bounds), binaries(slots, slot_bounds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tokens", "ids", "slots"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, tokens long, ids binary, slots binary")


def numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 32-bit numbers of a binary column, and how many each row has."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u4"), pc.binary_length(column).to_numpy() // 4


def document_counts(documents: DataFrame) -> np.ndarray:
    """For each slot, the number of documents with a word in it."""

    def rows(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        counts = pa.array([x.tobytes() for x in found.values()], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), counts], ["part", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << SLOT_BITS, "<i8")
        for batch in batches:
            found += np.bincount(numbers(batch.column("slots"))[0], minlength=len(found))
        yield rows({i: part for i, part in enumerate(found.reshape(-1, SLOTS_A_ROW)) if part.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("documents").to_pylist()):
                found[part] = found.get(part, 0) + np.frombuffer(counts, "<i8")
        yield rows(found)

    schema = "part int, documents binary"
    total = documents.select("slots").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64).reshape(-1, SLOTS_A_ROW)
    for part, found in zip(total["part"].to_pylist(), total["documents"].to_pylist()):
        counts[part] = np.frombuffer(found, "<i8")
    return counts.ravel()


def signature(counts: np.ndarray) -> Column:
    """The three words of a text whose document counts are nearest to the size
    of a shard, as one number that sorts by the nearest first."""
    away = np.abs(np.log(np.maximum(counts, 1) / SHARD_DOCUMENTS))
    rank = np.empty(len(counts), np.int32)
    rank[np.argsort(away, kind="stable")] = np.arange(len(counts))
    last = len(counts) - 1

    @F.arrow_udf("long")
    def nearest(slots: pa.Array) -> pa.Array:
        every, sizes = numbers(slots)
        ranks, key = rank[every], np.zeros(len(sizes), np.int64)
        for _ in range(3 if len(sizes) else 0):
            least = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            key = key << SLOT_BITS | least
            ranks[ranks == np.repeat(least, sizes)] = last
        return pa.array(key)

    return nearest("slots")


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    end: int = 2,
    window: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (place in the sequence).

    A document is its token ids and the id ``end``; every id lies in exactly
    one piece.  All sequences hold ``window`` ids, but for the rest of each
    partition, which fills sequences of smaller powers of two.  ``tokenizer``
    is the path of a tokenizer file (default: ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names); executors read it from the same path.
    Null and empty texts are the end alone.  Repeated rows are packed each.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    documents = stored(encoded(rows, path, end))
    sorted_rows = (
        documents.withColumn("signature", signature(document_counts(documents)))
        .repartitionByRange(shuffle_partitions(docs.sparkSession), "signature", "doc_id")
        .sortWithinPartitions("signature", "doc_id", "ids")
        .select("doc_id", "tokens", "ids")
    )
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        doc_ids, documents, tokens, id_type = [], [], 0, None

        def pieces() -> pa.RecordBatch:
            columns = list(zip(*packer.pieces)) or [[]] * len(names)
            packer.pieces = []
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])], names)

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, size, ids in zip(batch.column("doc_id").to_pylist(), batch.column("tokens").to_pylist(), batch.column("ids")):
                doc_ids.append(doc_id)
                documents.append(np.frombuffer(ids.as_py(), f"<u{len(ids.as_py()) // size}").astype("<u4"))
                tokens += size
                if len(documents) >= SHARD_DOCUMENTS or tokens >= SHARD_TOKENS:
                    packer.pack(doc_ids, documents)
                    doc_ids, documents, tokens = [], [], 0
                    yield pieces()
        if id_type is not None:
            if documents:
                packer.pack(doc_ids, documents)
            packer.finish()
            yield pieces()

    longs = ", ".join(f"{name} long" for name in names[1:])
    return sorted_rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {longs}")
