"""Near-duplicates by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits, each set if it is set in over half the hashes of
the document's word shingles.  Documents whose fingerprints differ in at most
``distance`` bits are linked, and linked documents form components.

Finding the links: the fingerprint is cut into ``distance + 1`` segments
arranged in a ring.  If two fingerprints differ in at most ``distance`` bits,
then from some segment on every chain of l segments differs in at most
l * distance / (distance + 1) bits, rounded down: nothing in the first, one bit
in the first two, and so on.  Hence the first segment and, of four parts of the
second, three are equal.  These bits are the key under which candidates meet;
the rest of the chain prunes them before the full comparison.

Equal fingerprints are merged before the search.  Keys that many different
fingerprints share are compared in cells of bounded size, and each cell returns
a spanning forest of its links instead of all pairs, so dense groups lose no
link and do not blow up the output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import shuffle_partitions, stored
from cohortlens.llm.components import connected_components
from cohortlens.llm.shingles import shingle_hashes

CELL = 1024
PARTS = 4
#: The bits of each byte value, highest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprints(texts: list[bytes], width: int) -> np.ndarray:
    """The fingerprint of each text; zero for a text without words."""
    ones, total = np.zeros((len(texts), 64), np.int64), np.zeros(len(texts), np.int64)
    for owner, hashes in shingle_hashes(texts, width):
        if not len(owner):
            continue
        low, n = owner[0], owner[-1] - owner[0] + 1
        total[low:low + n] += np.bincount(owner - low, minlength=n)
        for j in range(8):
            byte = (hashes >> np.uint64(56 - 8 * j)).astype(np.uint8)
            counts = np.bincount((owner - low) * 256 + byte, minlength=n * 256).reshape(n, 256)
            ones[low:low + n, 8 * j:8 * j + 8] += counts @ BITS
    return np.packbits(ones * 2 > total[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def segment_bounds(distance: int) -> list[int]:
    return [64 * i // (distance + 1) for i in range(distance + 2)]


def _mask(low: int, high: int) -> int:
    """Bits low to high - 1, counted from the highest."""
    return ((1 << (high - low)) - 1) << (64 - high)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def key_masks(distance: int) -> list[tuple[int, int]]:
    """(first segment, mask of the bits that must be equal) of each key."""
    bounds, masks = segment_bounds(distance), []
    for i in range(distance + 1):
        j = (i + 1) % (distance + 1)
        first, low, high = _mask(bounds[i], bounds[i + 1]), bounds[j], bounds[j + 1]
        cuts = [low + (high - low) * k // PARTS for k in range(PARTS + 1)]
        for k in range(PARTS):
            masks.append((i, first | (_mask(low, high) & ~_mask(cuts[k], cuts[k + 1]))))
    return masks


def chain_masks(distance: int) -> np.ndarray:
    """For each first segment, the masks of the chains of 1, 2, ... segments."""
    bounds, m = segment_bounds(distance), distance + 1
    out = np.zeros((m, m), np.uint64)
    for i in range(m):
        mask = 0
        for n in range(m):
            mask |= _mask(bounds[(i + n) % m], bounds[(i + n) % m + 1])
            out[i, n] = mask
    return out


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of n nodes over the links (a, b)."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def _links(cell: np.ndarray, first: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``cell``, as (fingerprint, smaller one of
    its run that it hangs together with)."""
    chains, m = chain_masks(distance), distance + 1
    found_a, found_b, held = [], [], 0
    label, at, step = np.arange(len(prints)), np.arange(len(prints)), 0

    def merge() -> np.ndarray:
        a = np.concatenate([label, *found_a]) if found_a else label
        b = np.concatenate([np.arange(len(label)), *found_b]) if found_b else np.arange(len(label))
        return forest(len(label), a, b)

    while len(at):
        step += 1
        at = at[at + step < len(prints)]
        at = at[cell[at + step] == cell[at]]
        a, b = at, at + step
        differ = prints[a] ^ prints[b]
        for n in range(m):
            near = np.bitwise_count(differ & chains[first[a], n]) <= (n + 1) * distance // m
            a, b, differ = a[near], b[near], differ[near]
        found_a.append(a)
        found_b.append(b)
        held += len(a)
        if held > 1_000_000:
            label, found_a, found_b, held = merge(), [], [], 0
    label = merge()
    linked = np.flatnonzero(label != np.arange(len(label)))
    return prints[linked], prints[label[linked]]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values of the column
    ``print`` that differ in at most ``distance`` bits, directly or through
    others; not all pairs."""
    masks = key_masks(distance)
    keys = F.array(*[
        F.struct(F.lit(i).alias("mask"), F.lit(first).alias("first"), F.col("print").bitwiseAND(F.lit(_signed(mask))).alias("key"))
        for i, (first, mask) in enumerate(masks)
    ])
    keyed = prints.select("print", F.explode(keys).alias("k")).select("print", "k.*")
    full = (
        keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CELL)
        .select(F.col("mask").alias("full_mask"), F.col("key").alias("full_key"), F.ceil(F.col("n") / CELL).alias("blocks"))
    )
    # Members of a full key form blocks; every pair of blocks meets in a cell.
    block = F.pmod(F.xxhash64("print"), F.col("blocks"))
    meets = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: F.least(x, block) * F.col("blocks") + F.greatest(x, block))
    )
    cells = (
        keyed.join(full, (F.col("mask") == F.col("full_mask")) & (F.col("key") == F.col("full_key")), "left")
        .select("print", "first", "mask", "key", F.explode(meets).alias("pair"))
        .select("print", "first", F.xxhash64("mask", "key", "pair").alias("cell"))
        .repartition(shuffle_partitions(prints.sparkSession), "cell")
        .sortWithinPartitions("cell", "first", "print")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            rows = [] if batch is None else [np.asarray(batch.column(i)) for i in range(3)]
            if rest is not None:
                rows = [np.concatenate(x) for x in zip(rest, rows)] if rows else rest
            if not rows or not len(rows[0]):
                continue
            prints_, first, cell = rows
            cut = len(cell) if batch is None else int(np.flatnonzero(cell == cell[-1])[0])
            rest = [x[cut:] for x in rows]
            a, b = _links(cell[:cut], first[:cut], prints_[:cut].view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return cells.mapInArrow(link, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``print`` (the fingerprint as a
    signed long) and ``component_id``, the smallest id of its component.

    Words are split at ASCII white space with A-Z lower-cased.  A text with
    fewer than ``width`` words is one shingle; null and blank texts have
    fingerprint zero and are linked like any other.  Repeated rows are rows of
    one component.  Null ids are never the smallest unless there is no other.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(fingerprints(raw, width).view(np.int64), pa.int64())

    rows = stored(docs.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column)).alias("print")))
    distinct = stored(rows.groupBy("print").agg(F.min("doc_id").alias("least")))
    links = stored(near_links(distinct.select("print"), distance))
    groups = connected_components(links)
    member = distinct.join(groups, F.col("print") == F.col("node"), "left").select(
        F.col("print").alias("member"), "least", F.coalesce("component", "print").alias("component")
    )
    least = member.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = member.join(least, "component").select("member", "component_id")
    return rows.join(labels, F.col("print") == F.col("member")).select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest
    id.  Rows that share an id stay or go together."""
    marked = near_duplicates(docs, id_column=id_column, **options)
    gone = (
        marked.groupBy(F.col("doc_id").alias("gone_id"))
        .agg(F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("stays"))
        .filter(~F.col("stays")).select("gone_id")
    )
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(gone, F.col("row")[id_column].eqNullSafe(F.col("gone_id")), "left_anti").select("row.*")
