"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Every vector is rotated by one random orthogonal matrix and kept as the signs
of its coordinates, packed into bits, with two correction scalars: its length
and how far its signs point its own way.  From these the inner product with a
query can be estimated without bias, and the error has a known bound that
shrinks with the dimension.  Only vectors whose estimate plus bound reaches the
query's mark are compared exactly.  The mark is the score of its k-th nearest in
a part of the sample, which the k nearest of all rows can't fall below.

Vectors lie in cells around centres fitted on a bounded sample.  Each vector is
sent to its own cell only, and each query to the cells whose centres suit it
best.  How many cells a query needs for the wanted recall is measured on the
sample: few where vectors form groups, up to all where they have no structure.
A cell beyond ``BLOCK`` vectors is searched in blocks, so a task holds one
block and reads its queries as a stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.common import hash_sample, shuffle_partitions, stored

#: Most vectors that a task searches at once.
BLOCK = 4096
#: Vectors a cell should hold, and the most cells; beyond, cells grow.
CELL, CELLS = 2048, 4096
#: Bounds of the sample that the centres are fitted on: vectors and components.
SAMPLE, SAMPLE_COMPONENTS = 1 << 16, 1 << 23
#: Most vectors of the sample that set a query's mark; never over a quarter of it.
MARKERS = 1 << 14
QUERIES_AT_ONCE = 64
ROWS_AT_ONCE = 1 << 13


def rotation(dimension: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, length, and the inner product of each rotated unit vector
    with the unit vector of its signs."""
    length = np.linalg.norm(vectors, axis=1)
    turned = vectors @ turn / length[:, None]
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def matrix(column: pa.ChunkedArray | pa.Array, dimension: int) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), np.float64).reshape(-1, dimension)


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the centre at the smallest distance from each vector."""
    half = (centres**2).sum(1) / 2
    parts = [np.argmax(vectors[a:a + ROWS_AT_ONCE] @ centres.T - half, axis=1) for a in range(0, len(vectors), ROWS_AT_ONCE)]
    return np.concatenate([np.zeros(0, np.int64), *parts])


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``cells`` groups of the sample, by k-means."""
    centres = sample[:cells].copy()
    for _ in range(rounds if cells > 1 else 1):
        own = nearest_centre(sample, centres)
        order, sizes = np.argsort(own, kind="stable"), np.bincount(own, minlength=len(centres))
        full = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[full]
        centres[full] = np.add.reduceat(sample[order], starts) / sizes[full][:, None]
    return centres


def cells_needed(sample: np.ndarray, centres: np.ndarray, k: int, recall: float, queries: int = 256) -> int:
    """In how many cells, best first, a query finds the share ``recall`` of its
    ``k`` nearest in the sample."""
    asked = sample[:queries]
    score = asked @ sample.T
    score[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    near = np.argpartition(-score, min(k, len(sample) - 1), axis=1)[:, :k]
    place = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
    ranks = np.sort(np.take_along_axis(place, nearest_centre(sample, centres)[near], axis=1), axis=None)
    return int(ranks[min(len(ranks) - 1, int(np.ceil(recall * len(ranks))))]) + 1


class Block:
    """Some vectors with their codes, ready to be searched.

    ``surety`` is the number of standard deviations that the error bound of an
    estimate covers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, lengths: np.ndarray, aligned: np.ndarray, turn: np.ndarray, surety: float):
        dimension = vectors.shape[1]
        self.ids, self.vectors, self.turn = ids, vectors, turn
        signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
        self.signs = signs.T * (lengths / aligned / np.sqrt(dimension)).astype(np.float32)
        self.spread = (surety * lengths * np.sqrt(np.maximum(1 - aligned**2, 0)) / aligned / np.sqrt(max(dimension - 1, 1))).astype(np.float32)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, marks: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Parts of (query, vector, score) with the ``k`` best of each query
        that reach its mark."""
        for a in range(0, len(queries), QUERIES_AT_ONCE):
            asked, names = queries[a:a + QUERIES_AT_ONCE], query_ids[a:a + QUERIES_AT_ONCE]
            mark = marks[a:a + QUERIES_AT_ONCE]
            estimate = (asked @ self.turn).astype(np.float32) @ self.signs
            estimate += np.linalg.norm(asked, axis=1)[:, None].astype(np.float32) * self.spread
            # A little slack, since estimates are in single precision.
            row, column = np.nonzero(estimate >= (mark - 1e-5 * np.abs(mark)).astype(np.float32)[:, None])
            score = (self.vectors[column] * asked[row]).sum(1)
            good = np.flatnonzero((score >= mark[row]) & (self.ids[column] != names[row]))
            row, column, score = row[good], column[good], score[good]
            order = np.lexsort((self.ids[column], -score, row))
            row = row[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            yield names[row[best]], self.ids[column[order][best]], score[order][best]


def marks_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """The score of each query's ``k``-th nearest among other ``vectors``, a hair
    lower for rounding; minus infinity if there are fewer."""
    if len(ids) <= k:
        return np.full(len(queries), -np.inf)
    marks = [np.zeros(0)]
    for a in range(0, len(queries), QUERIES_AT_ONCE):
        score = queries[a:a + QUERIES_AT_ONCE] @ vectors.T
        score[query_ids[a:a + QUERIES_AT_ONCE, None] == ids] = -np.inf
        marks.append(np.partition(score, -k, axis=1)[:, -k])
    found = np.concatenate(marks)
    return found - 1e-9 * np.abs(found)


def usable(vector: Column, dimension: int) -> Column:
    """Whether a vector has the dimension, only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimension) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    surety: float = 1.8,
    recall: float = 0.97,
) -> DataFrame:
    """The ``k`` nearest of all other rows for each row of ``vectors`` that
    ``is_query`` marks: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``
    (the inner product of the original vectors in double precision), nearest
    first and ties to the smaller id.

    ``recall`` is the share of the nearest that the searched cells should hold;
    at 1 every query visits every cell, and with an infinite ``surety`` besides
    the search is exact.

    Vectors that are null or zero, hold a null or non-finite component, or have
    another dimension than most take no part, nor do rows without an id.  Of
    rows that repeat an id, the smallest vector counts.
    """
    known = vectors.filter(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull())
    facts = known.agg(F.mode(F.size(vector_column)).alias("dimension"), F.count(F.lit(1)).alias("n")).first()
    dimension = max(facts["dimension"] or 1, 1)
    turn = rotation(dimension)
    single = isinstance(vectors.select(vector_column).schema[0].dataType.elementType, T.FloatType)
    kind = "array<float>" if single else "array<double>"
    rows = (
        known.filter(usable(F.col(vector_column), dimension))
        .select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast(kind).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .groupBy("id").agg(F.min(F.struct("vector", "asks")).alias("row")).select("id", "row.*")
    )
    picked = hash_sample(rows, "id", min(SAMPLE, max(1, SAMPLE_COMPONENTS // dimension))).select("id", "vector").toArrow()
    sample = matrix(picked["vector"], dimension)
    markers = min(MARKERS, len(sample) // 4)
    marker_ids, marker_vectors = picked["id"].to_numpy()[:markers], sample[:markers]
    cells = max(1, min(facts["n"] // CELL, CELLS, len(sample) // 16))
    centres = fit_centres(sample, cells) if len(sample) else np.zeros((1, dimension))
    visits = cells
    if recall < 1 and cells > 1:
        # Of the nearest among all rows, the sample holds about its own share.
        visits = cells_needed(sample, centres, max(1, round(k * len(sample) / facts["n"])), recall)

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("vector"), dimension)
            codes, length, aligned = encode(values, turn)
            packed = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, packed, pa.array(length), pa.array(aligned), pa.array(nearest_centre(values, centres), pa.int32())],
                [*batch.schema.names, "code", "length", "aligned", "cell"],
            )

    coded = stored(rows.mapInArrow(add_codes, f"id long, vector {kind}, asks boolean, code binary, length double, aligned double, cell int"))
    # At most CELLS rows.
    blocks = np.ones(cells, np.int64)
    for row in coded.groupBy("cell").count().collect():
        blocks[row["cell"]] = -(-row["count"] // BLOCK)
    first = np.append(0, np.cumsum(blocks))

    stock = coded.select(
        (F.get(F.lit(first[:-1].tolist()), F.col("cell")) + F.pmod(F.xxhash64("id"), F.get(F.lit(blocks.tolist()), F.col("cell")))).cast("int").alias("block"),
        F.lit(False).alias("asks"), "id", "vector", "code", "length", "aligned",
    )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per query and block to search."""
        for batch in batches:
            queries = matrix(batch.column("vector"), dimension)
            suits = np.argsort(-(queries @ centres.T), axis=1, kind="stable")[:, :visits]
            marks = marks_of(batch.column("id").to_numpy(), queries, marker_ids, marker_vectors, k)
            step = max(1, ROWS_AT_ONCE // int(first[-1]))
            for a in range(0, batch.num_rows, step):
                cell = suits[a:a + step]
                owner = np.repeat(np.arange(a, a + len(cell)), blocks[cell].sum(1))
                sizes = blocks[cell].ravel()
                place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first[cell.ravel()], sizes)
                asked = batch.take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), *asked.columns, pa.array(marks[owner])], ["block", "id", "vector", "mark"])

    asked = coded.filter("asks").select("id", "vector").mapInArrow(visit, f"block int, id long, vector {kind}, mark double").withColumn("asks", F.lit(True))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors of a block come first, then its queries."""
        number, held, block = None, [], None
        for batch in batches:
            names, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(names) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(names)]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if names[a] != number:
                    number, held, block = names[a], [], None
                if not asks[a]:
                    held.append(part)
                    continue
                if block is None and held:
                    table = pa.Table.from_batches(held)
                    codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
                    block = Block(table["id"].to_numpy(), matrix(table["vector"], dimension), codes, table["length"].to_numpy(), table["aligned"].to_numpy(), turn, surety)
                    held = []
                if block is not None:
                    for found in block.nearest(part.column("id").to_numpy(), matrix(part.column("vector"), dimension), part.column("mark").to_numpy(), k):
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    met = (
        stock.unionByName(asked, allowMissingColumns=True)
        .repartition(shuffle_partitions(vectors.sparkSession), "block")
        .sortWithinPartitions("block", "asks")
    )
    best = met.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
