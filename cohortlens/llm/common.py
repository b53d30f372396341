"""Helpers that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.storage import shared_root

WORD = r"[^\x20\x09-\x0D]+"
ROWS = 1 << 14


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, so
    that later uses neither recompute it nor depend on the executors that
    computed it."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def split_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id's text modulo ``parts``: a split that depends on the id
    alone and so is the same in every run."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the n + 1 positions at which
    they start and end.  A null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows (never more than a third above), picked by the hash
    of ``key``; all rows of a smaller table."""
    total = max(1, rows.count())
    share = int(min(1.0, 1.15 * size / total) * 2**32)
    picked = rows.filter(F.shiftrightunsigned(F.xxhash64(F.lit("sample"), F.col(key)), 32) < share)
    return picked.limit(size + size // 3)


class Adam:
    """Adam steps on a dictionary of arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9**self.steps)
            square = self.square[k] / (1 - 0.999**self.steps)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in blocks with about ``size`` bytes of text and
    at most ``ROWS`` rows; a longer text has a block of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        until = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        low = 0
        while low < batch.num_rows:
            done = until[low - 1] if low else 0
            high = min(max(low + 1, int(np.searchsorted(until, done + size, "right"))), low + ROWS)
            yield batch.slice(low, high - low)
            low = high


#: A-Z in lower case, other bytes unchanged.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
