"""What the synced versions of experiments tell about the past.

The experiment feed repeats an experiment whenever it changed.  Its versions in
order of ``last_modified`` give the status at any time since the first one, and
how many experiments ran at once.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortlens.config import ReportParams
from cohortlens.functions.columns import timestamp_ntz_literal
from cohortlens.sources.storage import materialize

_DEFAULT = ReportParams()


def _in_order() -> WindowSpec:
    return Window.partitionBy("experiment_id").orderBy("last_modified")


def experiment_versions(experiments: DataFrame) -> DataFrame:
    """One row per experiment and ``last_modified``; rows equal in both are
    copies.  A maximum, so that copies are dropped before the shuffle."""
    version = F.max(F.struct("status", F.col("account_id").alias("project_id"))).alias("v")
    return experiments.groupBy("experiment_id", "last_modified").agg(version).select("experiment_id", "last_modified", "v.*")


def status_periods(versions: DataFrame) -> DataFrame:
    """Periods of one status per experiment, from its distinct versions.

    A period starts at the first version with its status and ends where the
    next period starts; the last one is open.  NULL is a status of its own.
    """
    before = F.lag("status").over(_in_order())
    place = F.row_number().over(_in_order())
    numbered = versions.select(
        "experiment_id", "status", "last_modified", place.alias("place"), F.count(F.lit(1)).over(Window.partitionBy("experiment_id")).alias("total"),
        ((place == 1) | ~F.col("status").eqNullSafe(before)).alias("starts"),
    )
    following = F.coalesce(F.lead("place").over(_in_order()), F.col("total") + 1)
    return numbered.filter("starts").select(
        "experiment_id", "status", F.col("last_modified").alias("valid_from"), F.lead("last_modified").over(_in_order()).alias("valid_to"),
        (following - F.col("place")).cast("bigint").alias("versions"),
    )


def history_periods(histories: DataFrame) -> DataFrame:
    """The same periods, and the number of versions ``known``, from one row per
    experiment with its ``history``, the distinct (last_modified, status) in any
    order.  Each row is worked on alone, without a shuffle or a sort of the table."""
    ordered = histories.select("experiment_id", F.array_sort("history").alias("h"), F.size("history").alias("known"))
    starts = F.expr("filter(sequence(0, known - 1), i -> i = 0 OR NOT h[i].status <=> get(h, i - 1).status)")
    periods = F.expr("""transform(starts, (i, n) -> struct(
        h[i].status AS status, h[i].last_modified AS valid_from, get(h, get(starts, n + 1)).last_modified AS valid_to,
        CAST(coalesce(get(starts, n + 1), known) - i AS bigint) AS versions))""")
    return ordered.withColumn("starts", starts).select("experiment_id", "known", F.inline(periods))


def status_at(periods: DataFrame, times: Iterable[datetime]) -> DataFrame:
    """The status that each experiment held at each of ``times``, and since when.

    An experiment has no row for a time before its first version.  Each period
    looks up the times that fall into it, so nothing is joined or shuffled.
    """
    asked = F.array(*(timestamp_ntz_literal(t.isoformat(sep=" ")) for t in sorted(set(times)))).cast("array<timestamp_ntz>")
    held = F.filter(asked, lambda t: (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
    return periods.select(F.explode(held).alias("report_time"), "experiment_id", "status", F.col("valid_from").alias("since"))


def peak_concurrency(versions: DataFrame, params: ReportParams = _DEFAULT) -> DataFrame:
    """The most experiments that ever ran at once in each project, and the first
    instant with that many.

    A running version counts in its project until the experiment's next version.
    Starts and ends are summed per instant.  The running sum then takes two
    steps, over whole days and within each day, so that a project with a large
    share of all experiments is spread over its days.
    """
    until = F.lead("last_modified").over(_in_order())
    spans = versions.withColumn("until", until).filter(F.col("status") == params.running_status)
    steps = F.explode(F.array(
        F.struct(F.col("last_modified").alias("at"), F.lit(1).alias("change")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"))
    ))
    steps = spans.select("project_id", steps.alias("step")).filter("step.at is not null")
    instants = materialize(
        steps.groupBy("project_id", F.col("step.at").alias("at")).agg(F.sum("step.change").alias("change")).withColumn("day", F.to_date("at"))
    )
    earlier = Window.partitionBy("project_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = instants.groupBy("project_id", "day").agg(F.sum("change").alias("change"))
    days = days.select("project_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("project_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = instants.withColumn("since_midnight", F.sum("change").over(within)).join(days, ["project_id", "day"])
    running = running.groupBy("project_id", (F.col("before") + F.col("since_midnight")).alias("running")).agg(F.min("at").alias("at"))
    peak = running.groupBy("project_id").agg(F.max(F.struct("running", "at")).alias("peak"))
    return peak.select("project_id", F.col("peak.running").alias("peak"), F.col("peak.at").alias("peak_at"))
