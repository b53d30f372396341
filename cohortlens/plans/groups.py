"""Groups of CRM accounts linked through shared keys.

Two accounts are linked when some row of each carries the same non-empty value
in ``account_number`` or ``recurly_account_code`` (either column against
either).  Groups are the connected components of that relation, found by
iterative minimum-label propagation over the bipartite account-value graph:
every round, each value takes the smallest label of its accounts, each
account the smallest label of its values, and then the label of its label
(pointer jumping: a label is an account of the same component, and its own
label is never larger).  Labels only decrease, so the loop ends; the jump
roughly halves the remaining path each round.  Each round's labels are
checkpointed to the shared folder, which keeps the plan small and lets a
restarted executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.storage import materialize


def account_links(accounts: DataFrame) -> DataFrame:
    """Distinct (account_id, value) edges from both key columns."""
    values = F.explode(F.array(F.col("account_number"), F.col("recurly_account_code")))
    return (
        accounts.select("account_id", values.alias("value"))
        .filter(F.col("value").isNotNull() & (F.col("value") != ""))
        .distinct()
    )


def linked_account_groups(accounts: DataFrame) -> DataFrame:
    """One row per account id: ``group_id`` (the smallest account id of its
    component, binary string order) and ``group_size``."""
    edges = materialize(account_links(accounts))
    labels = materialize(
        accounts.select("account_id").distinct().withColumn("label", F.col("account_id"))
    )
    while True:
        value_labels = (
            edges.join(labels, "account_id")
            .groupBy("value")
            .agg(F.min("label").alias("value_label"))
        )
        offered = (
            edges.join(value_labels, "value")
            .groupBy("account_id")
            .agg(F.min("value_label").alias("offered"))
        )
        stepped = labels.join(offered, "account_id", "left").select(
            "account_id",
            F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label"))).alias("label"),
        )
        parents = stepped.select(F.col("account_id").alias("parent"),
                                 F.col("label").alias("parent_label"))
        updated = materialize(
            stepped.join(parents, F.col("label") == F.col("parent"), "left").select(
                "account_id",
                F.least(F.col("label"), F.coalesce(F.col("parent_label"), F.col("label"))).alias("label"),
                "old",
            )
        )
        labels = updated.select("account_id", "label")
        if updated.filter(F.col("label") < F.col("old")).isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        "account_id", F.col("label").alias("group_id"), "group_size"
    )
