"""How far the vocabularies of a corpus' sources lie apart, language by language.

Arrow kernels split and count the words of whole blocks of documents; Spark adds
the counts up by word.  Each word of a language then has a row with its count in
every source, and tasks turn batches of these rows into shares and divergences,
one column a source.  All arithmetic is in whole numbers, so the result doesn't
depend on how the rows are dealt out.

The shares of words p and q in two sources are smoothed and scaled to ``SCALE``;
the divergence is the triangular one, the sum of (p - q)² / (p + q).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import stored, text_blocks

#: What lies between words: everything in ASCII but letters.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCALE_STEPS, STEP = 3, 1000
SCALE = STEP**SCALE_STEPS
BLOCK = 1 << 24


def count_terms(documents: DataFrame, groups: list[tuple[str, str]]) -> DataFrame:
    """Occurrences of each word in each group of documents, and the number of
    documents with it; a word may have several rows that add up."""
    number = {group: i for i, group in enumerate(groups)}
    languages = {lang: i for i, lang in enumerate(sorted({lang for lang, _ in groups}))}
    language = np.array([languages[lang] for lang, _ in groups], np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=BLOCK):
            owner = np.array([number[g] for g in zip(block["lang"].to_pylist(), block["source"].to_pylist(), strict=True)], np.int32)
            words = pc.split_pattern_regex(pc.ascii_lower(block["text"]), BETWEEN)
            terms = pc.list_flatten(words).dictionary_encode()
            each = pa.table({"row": pc.list_parent_indices(words), "term": terms.indices})
            each = each.group_by(["row", "term"]).aggregate([([], "count_all")])
            each = each.append_column("group", pa.array(owner[each["row"].to_numpy()]))
            counts = each.group_by(["group", "term"]).aggregate([("count_all", "sum"), ([], "count_all")]).combine_chunks()
            found = terms.dictionary.take(counts["term"].combine_chunks())
            group = counts["group"].to_numpy()
            table = pa.table({
                "language": language[group], "term": found, "group": group,
                "occurrences": counts["count_all_sum"], "documents": counts["count_all"],
            })
            yield from table.filter(pc.not_equal(table["term"], "")).combine_chunks().to_batches()

    return documents.mapInArrow(count, "language int, term string, group int, occurrences bigint, documents bigint")


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(SCALE * counts / total), for counts up to the total; dividing
    in steps keeps all numbers within 64 bits."""
    rest, share = counts, np.zeros_like(counts)
    for _ in range(SCALE_STEPS):
        digit, rest = np.divmod(rest * STEP, total)
        share = share * STEP + digit
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def audit_sources(documents: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """The divergence of each source from every other of its language, and the
    words that set it apart.

    Reads ``text``, ``lang`` and ``source``; a null in any of them is an empty
    string, which is a language or source of its own.  Words are runs of letters
    and characters outside ASCII; A-Z are lower-cased.  Only words in at least
    ``least_documents`` documents of the language count; repeated rows are
    documents of their own.

    Rows of part "pair" hold the divergence from the source in ``item``; those
    of part "term" the ``top`` words that are more frequent in the source than
    in the whole language, by what they add to the divergence.  ``rank`` counts
    from the largest value, ties by ``item``.  A source without words takes
    part, with the smoothed shares alone; a language without any counted word
    has divergences of 0.  An empty table gives no rows.

    The result grows with the square of a language's number of sources, so
    their list is taken to be short enough for the driver.
    """
    text, lang, source = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source"))
    named = documents.select(lang, source).distinct()
    groups = sorted((r["lang"], r["source"]) for r in named.collect())
    spark = documents.sparkSession
    sources = spark.createDataFrame(groups, "lang string, source string")

    added = count_terms(documents.select(text, lang, source), groups).repartition("language", "term")
    terms = added.groupBy("language", "term", "group").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
    terms = terms.groupBy("language", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("group", "occurrences")).alias("counts"))
    terms = stored(terms.filter(F.col("documents") >= least_documents).drop("documents"))

    kept = dict(terms.groupBy("language").count().collect())
    totals = dict(terms.select(F.explode("counts").alias("c")).groupBy("c.group").agg(F.sum("c.occurrences")).collect())
    parts = terms.mapInArrow(_compare(groups, kept, totals, top), "lang string, source string, part string, item string, value bigint")

    other = sources.withColumnRenamed("source", "item")
    unlike = sources.join(other, "lang").filter(F.col("source") != F.col("item")).select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("bigint").alias("value"))
    pairs = parts.filter("part = 'pair'").unionByName(unlike).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order))
    return ranked.unionByName(parts.filter("part = 'term'").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))


def _compare(groups: list[tuple[str, str]], kept: dict[int, int], totals: dict[int, int], top: int):
    """Divergences summed over each batch of words, and each batch's best words."""
    languages = sorted({lang for lang, _ in groups})
    members = [[i for i, (lang, _) in enumerate(groups) if lang == own] for own in languages]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number in pc.unique(batch["language"]).to_pylist():
                own = batch.filter(pc.equal(batch["language"], number)).sort_by("term")
                lang, names = languages[number], [groups[g][1] for g in members[number]]
                counts = np.zeros((len(names), own.num_rows), np.int64)
                each = own["counts"].flatten()
                where = np.searchsorted(members[number], each.field("group").to_numpy()), pc.list_parent_indices(own["counts"]).to_numpy()
                counts[where] = each.field("occurrences").to_numpy()
                size = np.array([totals.get(g, 0) for g in members[number]], np.int64)
                smooth = 2 * kept[number]
                p = shares(counts + 2, (size + smooth)[:, None])
                q = shares(counts.sum(0) + 2, int(size.sum()) + smooth)
                for i, name in enumerate(names):
                    apart = divergence(p[i], p[i + 1:]).sum(1).tolist()
                    for other, value in zip(names[i + 1:], apart, strict=True):
                        rows += [(lang, name, "pair", other, value), (lang, other, "pair", name, value)]
                    value = np.where((counts[i] > 0) & (p[i] > q), divergence(p[i], q), -1)
                    best = np.argsort(-value, kind="stable")[:top]
                    best = best[value[best] >= 0]
                    rows += [(lang, name, "term", term, v) for term, v in zip(own["term"].take(pa.array(best)).to_pylist(), value[best].tolist(), strict=True)]
            names = ["lang", "source", "part", "item", "value"]
            kinds = [pa.string()] * 4 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)

    return compare
