"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node
    of ``links`` (a, b).

    Each round, a node takes the smallest label among its neighbours' and then
    that label's own label, which about halves the remaining path.  Labels are
    written to the shared folder every round, so the plan stays small and a
    lost executor costs one round at most.
    """
    both = stored(
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        .filter(F.col("node") != F.col("other")).distinct()
    )
    labels = stored(both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("component")))
    while True:
        theirs = labels.select(F.col("node").alias("other"), F.col("component").alias("offered"))
        offers = both.join(theirs, "other").groupBy("node").agg(F.min("offered").alias("offered"))
        stepped = labels.join(offers, "node").select("node", F.col("component").alias("before"), F.least("component", "offered").alias("step"))
        jumps = labels.select(F.col("node").alias("step"), F.col("component").alias("jump"))
        moved = stored(
            stepped.join(jumps, "step", "left").select("node", "before", F.least("step", F.coalesce("jump", "step")).alias("component"))
        )
        labels = moved.select("node", "component")
        if moved.filter(F.col("component") != F.col("before")).isEmpty():
            return labels
