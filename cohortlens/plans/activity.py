"""When admin accounts create experiments, and when they pause.

Everything rests on the first and last creation of each admin and day.  That
table has at most one row per admin and day however many experiments there are,
can be merged from any parts, and is enough to find every pause of a day or more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortlens.config import ReportParams
from cohortlens.operators.filters import started_experiments, web_projects
from cohortlens.sources.storage import materialize

_DEFAULT = ReportParams()


def _by_day() -> WindowSpec:
    return Window.partitionBy("admin_account_id").orderBy("day")


def web_project_pairs(projects: DataFrame, params: ReportParams = _DEFAULT) -> DataFrame:
    """Distinct (admin_account_id, project_id) of web projects with an admin."""
    named = web_projects(projects, params).filter(F.col("admin_account_id").isNotNull())
    return named.select("admin_account_id", "project_id").distinct()


def creation_days(experiments: DataFrame, pairs: DataFrame, *keys: str, params: ReportParams = _DEFAULT) -> DataFrame:
    """First and last creation of started experiments per admin and day, and per
    further ``keys`` of the experiments.  They are combined per project first,
    so a project with very many experiments is small before the join."""
    span = F.min("first").alias("first"), F.max("last").alias("last")
    created = started_experiments(experiments, params).filter(F.col("created_gae").isNotNull()).select(
        "project_id", F.to_date("created_gae").alias("day"), *keys, F.col("created_gae").alias("first"), F.col("created_gae").alias("last")
    )
    per_project = created.groupBy("project_id", "day", *keys).agg(*span)
    return per_project.join(pairs, "project_id").groupBy("admin_account_id", "day", *keys).agg(*span)


def _days(count: int) -> Column:
    return F.make_dt_interval(F.lit(count))


def idle_times(days: DataFrame, idle_days: int = 60) -> DataFrame:
    """Each creation after which an admin created nothing for ``idle_days``, and
    when that time was up.  The last creation of every admin is among them; it
    is for the caller to say whether its time has come."""
    after = F.lead("first").over(_by_day())
    alert_at = F.col("last") + _days(idle_days)
    rows = days.select("admin_account_id", F.col("last").alias("last_created"), alert_at.alias("alert_at"), after.alias("next_created"))
    return rows.filter(F.col("next_created").isNull() | (F.col("next_created") >= F.col("alert_at"))).drop("next_created")


def experiment_bursts(experiments: DataFrame, projects: DataFrame, quiet_days: int = 14, params: ReportParams = _DEFAULT) -> DataFrame:
    """Phases in which an admin creates experiments, parted by ``quiet_days`` or
    more without any: first and last creation and distinct experiments."""
    each = materialize(creation_days(experiments, web_project_pairs(projects, params), "experiment_id", params=params))
    days = each.groupBy("admin_account_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = F.lag("last").over(_by_day())
    opens = before.isNull() | (F.col("first") >= before + _days(quiet_days))
    days = days.select("admin_account_id", "day", "first", "last", F.when(opens, F.col("first")).alias("opened"))
    bursts = days.select("admin_account_id", "day", F.last("opened", ignorenulls=True).over(_by_day()).alias("burst_start"))
    return each.join(bursts, ["admin_account_id", "day"]).groupBy("admin_account_id", "burst_start").agg(
        F.max("last").alias("burst_end"), F.countDistinct("experiment_id").alias("experiments")
    )
