"""Accounts that are probably one company under two ids, by similar names.

Names are compared by their trigrams, counted as often as they occur: the
similarity is the size of the smaller counts over that of the larger ones.  A
pair that reaches the threshold must share one of its rarest trigrams, so only
names that share such a trigram are compared.  Long names share some with nearly
all other long ones; these few are compared with each other block by block.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.sources.storage import materialize

#: Trigrams of the longest names that are found by rare trigrams.
SHORT = 64
#: Long names in a block, and trigrams compared at once.
BLOCK = 500
COLUMNS = 4096


def prepared_name(name: Column) -> Column:
    """Lower case, single spaces, and one space at each end."""
    single = F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " ")
    return F.concat(F.lit(" "), F.trim(single), F.lit(" "))


def name_trigrams(names: DataFrame) -> DataFrame:
    """Each trigram of each distinct ``name``, numbered by occurrence so that all
    are different, with the number of the name's trigrams (``size``)."""
    count = F.length("name") - 2
    each = names.filter(count > 0).select("name", count.alias("size"), F.explode(F.sequence(F.lit(1), count)).alias("at"))
    each = each.select("name", "size", F.col("name").substr(F.col("at"), F.lit(3)).alias("letters"), "at")
    nth = F.row_number().over(Window.partitionBy("name", "letters").orderBy("at"))
    return each.select("name", "size", F.concat("letters", nth.cast("string")).alias("trigram"))


def similar_names(names: DataFrame, threshold: float) -> DataFrame:
    """Pairs of distinct names with at least the threshold's similarity, each
    pair once and none with itself."""
    size = F.length("name") - 2
    return similar_short_names(names.filter(size <= SHORT), threshold).unionByName(
        similar_long_names(names.filter(size >= SHORT * threshold), threshold)
    )


def shared_trigrams(a: list[str], b: list[str]) -> np.ndarray:
    """The number of trigrams that each name of ``a`` shares with each of ``b``."""
    rows = [[(letters, nth) for letters, n in Counter(x[i:i + 3] for i in range(len(x) - 2)).items() for nth in range(n)] for x in (*a, *b)]
    column = {t: i for i, t in enumerate({t for r in rows[:len(a)] for t in r} & {t for r in rows[len(a):] for t in r})}
    at = [np.array([column[t] for t in r if t in column], np.int64) for r in rows]
    shared = np.zeros((len(a), len(b)), np.float32)
    for low in range(0, len(column), COLUMNS):
        has = np.zeros((len(rows), COLUMNS), np.float32)
        for row, own in zip(has, at):
            row[own[(own >= low) & (own < low + COLUMNS)] - low] = 1
        shared += has[:len(a)] @ has[len(a):].T
    return shared.astype(np.int64)


def similar_long_names(names: DataFrame, threshold: float) -> DataFrame:
    """Similar pairs of which at least one name is long, from all pairs of blocks."""
    names = materialize(names)
    blocks = max(1, math.ceil(names.count() / BLOCK))
    own = F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int")
    met = names.select("name", own.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    met = met.select("name", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(group: pa.Table) -> pa.Table:
        name, block = group["name"].to_pylist(), group["block"].to_pylist()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        a, b = ([n for n, at in zip(name, block) if at == wanted] for wanted in (low, high))
        shared = shared_trigrams(a, b)
        size_a, size_b = (np.array([len(n) - 2 for n in x], np.int64) for x in (a, b))
        similarity = shared / (size_a[:, None] + size_b - shared)
        hit = (similarity >= threshold) & (np.maximum(size_a[:, None], size_b) > SHORT)
        if low == high:
            hit = np.triu(hit, 1)
        pairs = [(*sorted((a[i], b[j])), similarity[i, j]) for i, j in np.argwhere(hit)]
        columns = list(zip(*pairs)) or [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()))], ["name", "other_name", "similarity"])

    return met.groupBy("low", "high").applyInArrow(compare, "name string, other_name string, similarity double")


def similar_short_names(names: DataFrame, threshold: float) -> DataFrame:
    """Similar pairs of names, found by their rarest trigrams.

    The joins are merge joins by request: trigrams are many times larger than
    the table they come from, by whose size Spark would choose to send them whole
    to every task.
    """
    trigrams = materialize(name_trigrams(names))
    spread = trigrams.groupBy("trigram").agg(F.count(F.lit(1)).alias("names"))
    # One bit per trigram, added without carry: what two names share cancels out,
    # so their marks differ in no more bits than the names do in trigrams.
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(trigram), 64) as int))")
    ranked = trigrams.join(spread.hint("merge"), "trigram").groupBy("name", "size").agg(
        F.array_sort(F.collect_list(F.struct("names", "trigram"))).alias("t"), F.bit_xor(bit).alias("mark")
    )
    ranked = materialize(ranked.select("name", "size", "mark", F.col("t.trigram").alias("trigrams")))
    # A pair that reaches the threshold shares one of the longer name's rarest
    # trigrams, and of the shorter one's even fewer, as it must share more of them.
    among = lambda share: F.col("size") - F.ceil(F.col("size") * share - 1e-9) + 1
    rare = ranked.select("name", "size", "mark", among(2 * threshold / (1 + threshold)).alias("few"),
                         F.posexplode(F.slice("trigrams", 1, among(threshold).cast("int"))).alias("place", "trigram"))
    a, b = rare.drop("few", "place").alias("a"), rare.filter("place < few").drop("few", "place").alias("b")
    most = (F.col("a.size") + F.col("b.size")) * ((1 - threshold) / (1 + threshold)) + 1e-9
    alike = (F.col("a.trigram") == F.col("b.trigram")) & (F.bit_count(F.col("a.mark").bitwiseXOR(F.col("b.mark"))) <= most)
    longer = (F.col("a.size") > F.col("b.size")) | ((F.col("a.size") == F.col("b.size")) & (F.col("a.name") > F.col("b.name")))
    sizes = F.col("b.size") >= F.col("a.size") * threshold - 1e-9
    pairs = a.join(b.hint("merge"), alike & sizes & longer)
    pairs = pairs.select(F.least("a.name", "b.name").alias("name"), F.greatest("a.name", "b.name").alias("other_name")).distinct()
    left = ranked.select("name", F.col("trigrams").alias("own"))
    right = ranked.select(F.col("name").alias("other_name"), F.col("trigrams").alias("others"))
    shared = F.size(F.array_intersect("own", "others"))
    similarity = shared / (F.size("own") + F.size("others") - shared)
    compared = pairs.join(left.hint("merge"), "name").join(right.hint("merge"), "other_name")
    return compared.select("name", "other_name", similarity.alias("similarity")).filter(F.col("similarity") >= threshold)


def account_name_matches(accounts: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of accounts whose names have at least ``threshold`` similarity.

    An account with several names takes part with each, and the best pair
    counts.  Equal names are found by grouping and never compared.
    """
    named = accounts.select("account_id", prepared_name(F.col("account_name")).alias("name")).filter(F.length("name") > 2).distinct()
    named = materialize(named)
    similar = similar_names(named.select("name").distinct(), threshold)
    equal = named.select("name", F.col("name").alias("other_name"), F.lit(1.0).alias("similarity")).distinct()
    other = named.select(F.col("account_id").alias("other_id"), F.col("name").alias("other_name"))
    pairs = named.join(similar.unionByName(equal).hint("merge"), "name").join(other.hint("merge"), "other_name").filter(F.col("account_id") != F.col("other_id"))
    return pairs.groupBy(
        F.least("account_id", "other_id").alias("account_id"), F.greatest("account_id", "other_id").alias("other_account_id")
    ).agg(F.max("similarity").alias("similarity"))
