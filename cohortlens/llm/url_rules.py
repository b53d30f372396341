"""URL allow and block rules in a sorted digest array.

The rules' 64-bit xxhash keys lie sorted in one file that Spark ships to every
executor.  Workers memory-map it, so all workers of a machine share one copy,
and probe it with a vectorised binary search; the stored text of the rule
confirms each hit, so two texts with one key are never confused.

A rule is a host and a path prefix.  It fits the urls of its host and of all
subdomains whose path starts with the prefix.  For each url every (host
suffix, path prefix) of a length that some rule has is probed at once.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, str, str]
"""Verdict (allow or block), host, path prefix."""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (after the first ``://``, A-Z lower-cased) and the path up to
    ``?`` or ``#``; both empty if the url is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)\A[^?#]*", 0)
    host = F.regexp_extract(rest, r"(?s)\A[^/]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_replace(rest, r"(?s)\A[^/]*", "")


def write_rules(rules: Iterable[Rule], folder: str) -> str:
    """Write the digest array of ``rules`` as one file; its path.

    The file holds the number of rules and of different path lengths, these
    lengths, the sorted keys as an array of their own, one record per rule
    (where its text starts, its length, that of its path, its verdict), and the
    texts.
    """
    texts: dict[bytes, bool] = {}
    for verdict, host, path in rules:
        if verdict not in ("allow", "block") or (path and not path.startswith("/")) or "/" in host:
            raise ValueError(f"not a rule: {(verdict, host, path)!r}")
        text = f"{host}{path}".encode()
        if texts.setdefault(text, verdict == "block") != (verdict == "block"):
            raise ValueError(f"both allowed and blocked: {host}{path}")
    keyed = sorted((xxhash.xxh64_intdigest(t), t) for t in texts)
    table = np.zeros(len(keyed), RuleTable.FIELDS)
    start = 0
    for i, (_, text) in enumerate(keyed):
        path = len(text) - text.index(b"/") if b"/" in text else 0
        table[i] = start, len(text), path, texts[text]
        start += len(text)
    name = os.path.join(folder, f"url-rules-{uuid.uuid4().hex}.bin")
    with open(name, "wb") as file:
        lengths = np.unique(table["path"])
        file.write(np.array([len(table), len(lengths), *lengths, *(key for key, _ in keyed)], "<u8").tobytes())
        file.write(table.tobytes())
        file.write(b"".join(t for _, t in keyed))
    return name


class RuleTable:
    """A digest array file, searched where it is mapped: only the pages that a
    search touches are read, and no task copies the keys."""

    FIELDS = np.dtype([("start", "<u8"), ("length", "<u4"), ("path", "<u4"), ("block", "?")])

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        n, lengths = raw[:16].view("<u8").tolist()
        keys = 16 + 8 * lengths
        rows = keys + 8 * n
        self.path_lengths = raw[16:keys].view("<u8").tolist()
        self.keys = raw[keys:rows].view("<u8")
        self.rows = raw[rows:rows + n * self.FIELDS.itemsize].view(self.FIELDS)
        self.texts = raw[rows + n * self.FIELDS.itemsize:]

    def match(self, hosts: list[str], paths: list[str]) -> Iterator[tuple[str | None, str | None]]:
        """The longest rule that fits each url, and its verdict.  Of rules of
        one length, the one with the longer host wins."""
        owner, probes = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            host, path = host.encode(), path.encode()
            labels = host.split(b".")
            for j in range(len(labels)):
                suffix = b".".join(labels[j:])
                for n in self.path_lengths:
                    if n <= len(path):
                        owner.append(i)
                        probes.append(suffix + path[:n])
        best: list[tuple[int, str, str] | None] = [None] * len(hosts)
        if probes and len(self.keys):
            keys = np.fromiter(map(xxhash.xxh64_intdigest, probes), np.uint64, len(probes))
            left, right = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
            for k in np.flatnonzero(right > left):
                for r in self.rows[left[k]:right[k]]:
                    text = self.texts[int(r["start"]):int(r["start"]) + int(r["length"])].tobytes()
                    old = best[owner[k]]
                    # Probes of a url run from its whole host to the shortest suffix.
                    if text == probes[k] and (old is None or len(text) > old[0]):
                        best[owner[k]] = len(text), text.decode(), "block" if r["block"] else "allow"
        for found in best:
            yield (found[1], found[2]) if found else (None, None)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], otherwise: str = "allow", id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Per row of ``pages``: its id, ``host``, ``path``, the ``rule`` that
    decides (host and path prefix in one text; null if none fits) and the
    ``verdict``: the rule's, else ``otherwise``, since a url on no list is not
    blocked.  Null and odd urls have an empty host and path, which fit no rule
    with a host.
    """
    spark = pages.sparkSession
    file = write_rules(rules, tempfile.mkdtemp(prefix="url-rules-"))
    spark.sparkContext.addFile(file)
    name = os.path.basename(file)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = RuleTable(SparkFiles.get(name))
        for batch in batches:
            found = list(table.match(batch.column("host").to_pylist(), batch.column("path").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([r for r, _ in found], pa.string()), pa.array([v or otherwise for _, v in found], pa.string())],
                [*batch.schema.names, "rule", "verdict"],
            )

    host, path = host_and_path(F.col(url_column))
    split = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    id_type = split.schema[id_column].dataType.simpleString()
    return split.mapInArrow(judge, f"`{id_column}` {id_type}, host string, path string, rule string, verdict string")
