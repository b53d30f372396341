"""Per-key product usage of a cohort.

A cohort reaches product data through its account key: web projects whose
admin id equals the key, and those projects' started experiments.  The reports
join the cohort in twice (once to pick projects, once to pick experiments), so
when k cohort rows share a key each project counts k times and each
experiment k times k.  These operators reproduce those counts exactly without
building the k-by-k fan-out:

* experiments are first aggregated per project (and, for the recency
  buckets, per project, creation date and time-of-day class; both then read
  the cohort's experiments, stored from one scan).  Rows are combined before
  the grouping's shuffle, so a project that holds a large share of all experiments is
  combined map-side and never lands whole on one task;
* the cohort is reduced to per-key row counts ``m`` and per (key, end date)
  counts;
* the small per-project aggregates are joined to the web projects of the
  cohort keys and multiplied by those counts.

Every metric is one row per distinct non-NULL key.
"""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import ReportParams
from cohortlens.functions.columns import day_class, micros_of, time_of_day_micros
from cohortlens.operators.filters import started_experiments, web_projects
from cohortlens.sources.storage import materialize

_DEFAULT = ReportParams()
KEY = "account_number"


STAT_COLUMNS = ("n_started", "n_running", "n_conditional", "n_manual", "n_multivariate", "n_multipage")


def started_in(experiments: DataFrame, projects: DataFrame, params: ReportParams = _DEFAULT) -> DataFrame:
    """The started experiments of ``projects`` (project_id), with the columns
    that the counts below read.

    Store the result before grouping it: a join and a grouping on the project
    id in one stage keep Spark from splitting a project with very many rows.
    """
    return started_experiments(experiments, params).select(
        "project_id", "experiment_id", "status", "activation_mode", "experiment_type", "created_gae"
    ).join(projects.select("project_id").distinct(), "project_id", "left_semi")


def project_experiment_stats(started: DataFrame, params: ReportParams = _DEFAULT) -> DataFrame:
    """Counts of started experiments per project id.

    Columns: project_id and STAT_COLUMNS.  A plain grouping: Spark combines
    partial counts before the shuffle, so a project holding a large share of
    all rows never lands whole on one task.
    """
    cond, manual = params.activation_modes
    mv, mp = params.experiment_types
    return started.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("n_started"),
        F.count_if(F.col("status") == params.running_status).alias("n_running"),
        F.count_if(F.col("activation_mode") == cond).alias("n_conditional"),
        F.count_if(F.col("activation_mode") == manual).alias("n_manual"),
        F.count_if(F.col("experiment_type") == mv).alias("n_multivariate"),
        F.count_if(F.col("experiment_type") == mp).alias("n_multipage"),
    )


def project_day_counts(started: DataFrame, cuts: tuple[time, ...]) -> DataFrame:
    """Started experiments with an id and a creation time, counted per project,
    creation date and time-of-day class relative to ``cuts``.

    Whole days between a creation time and an end date whose time of day is
    one of ``cuts`` depend only on the creation date and this class, so the
    recency buckets can be computed from these counts.  The grouping includes
    the date, so even a project holding a large share of all rows spreads over
    many groups, and partial counts combine before the shuffle.
    """
    dated = started.filter(F.col("experiment_id").isNotNull() & F.col("created_gae").isNotNull())
    return dated.groupBy(
        "project_id",
        F.to_date("created_gae").alias("created_date"),
        day_class(F.col("created_gae"), cuts).alias("created_class"),
    ).agg(F.count(F.lit(1)).alias("n_aged"))


USAGE_COLUMNS = (
    "number_of_web_projects", "number_of_active_web_projects", "max_snippet_revisions",
    "max_js_size", "usage_cumulative", "number_of_experiments", "number_of_active_experiments",
    "conditionally_activated_experiments", "manually_activated_experiments",
    "multivariate_experiments", "multipage_experiments",
)


def bucket_columns(params: ReportParams = _DEFAULT) -> list[str]:
    return [f"number_of_active_experiments_{n}" for n in range(1, params.recency_buckets + 1)]


def key_info(cohort: DataFrame) -> DataFrame:
    """Per non-NULL key: ``m``, its cohort rows, and ``ends``, the distinct
    non-NULL end dates of those rows with their row counts.

    ``ends`` is bounded by the number of distinct end dates (the report time
    and the churn dates), however many rows share the key.
    """
    per_end = (
        cohort.filter(F.col(KEY).isNotNull())
        .groupBy(F.col(KEY).alias(KEY), "end_date")
        .agg(F.count(F.lit(1)).alias("m_t"))
    )
    return per_end.groupBy(KEY).agg(
        F.sum("m_t").alias("m"),
        F.collect_list(
            F.when(F.col("end_date").isNotNull(), F.struct("end_date", "m_t"))
        ).alias("ends"),
    )


def key_usage(cohort: DataFrame, projects: DataFrame, experiments: DataFrame,
              params: ReportParams = _DEFAULT, *, histogram: bool = True) -> DataFrame:
    """Usage metrics per distinct non-NULL cohort key, as the reports count them.

    Columns: account_number, the USAGE_COLUMNS and, with ``histogram``, the
    recency buckets.  Counts are 0 and maxima NULL for a key without web
    projects.  ``cohort`` needs account_number and end_date.

    The key's facts travel with its web project rows from the one join that
    selects them, so every later join is on the project id and every later
    grouping by key combines partial sums before its shuffle: a key owning a
    large share of all projects is never a hot partition.  All per-key sums
    come out of one grouping.
    """
    params = params.resolve()
    keys = key_info(cohort)
    # Web rows of the cohort keys, with the key's facts.
    web = web_projects(projects, params).join(
        keys, F.col("admin_account_id") == F.col(KEY)
    ).drop("admin_account_id")

    # (key, project): w web rows of the project under the key, and their
    # project-level facts.  A small slice of the projects read by three
    # metrics, so it is stored once.
    key_projects = materialize(web.groupBy(KEY, "project_id").agg(
        F.count(F.lit(1)).alias("w"),
        F.any_value("m").alias("m"),
        F.any_value("ends").alias("ends"),
        F.count_if(F.col("project_status") == params.active_project_status).alias("active_rows"),
        F.max("snippet_revision").alias("max_rev"),
        F.max("js_file_size").alias("max_js"),
        F.sum("usage_cumulative").alias("usage_sum"),
    ))
    # Detail rows carry each started experiment of a project once per
    # (cohort row, cohort row, web row) of every key it sits under:
    # sum over keys of m^2 * w.  A key's experiment count sums this over its
    # distinct projects, whichever key the rows came through.
    fan_out = key_projects.groupBy("project_id").agg(
        F.sum(F.col("m") * F.col("m") * F.col("w")).alias("fan_out")
    )
    # With the histogram, two groupings read the experiments: both read the
    # cohort's share, stored from one scan.
    if histogram:
        started = materialize(started_in(experiments, key_projects, params))
    else:
        started = started_experiments(experiments, params)
    stats = project_experiment_stats(started, params)
    kp = key_projects.join(fan_out, "project_id").join(stats, "project_id", "left")
    per_key = kp.groupBy(KEY).agg(
        F.sum("w").alias("web_rows"),
        F.sum("active_rows").alias("active_rows"),
        F.max("max_rev").alias("max_snippet_revisions"),
        F.max("max_js").alias("max_js_size"),
        F.sum("usage_sum").alias("usage_sum"),
        F.sum(F.col("fan_out") * F.col("n_started")).alias("owned_rows"),
        *[F.sum(F.col("w") * F.col(c)).alias(f"s_{c}") for c in
          ("n_running", "n_conditional", "n_manual", "n_multivariate", "n_multipage")],
    )

    m = F.col("m")
    zero = F.lit(0).cast("bigint")

    def count_of(c: str):
        return F.coalesce(F.col(c), zero)

    out = keys.select(KEY, "m").join(per_key, KEY, "left")
    cols = [
        F.col(KEY),
        (m * count_of("web_rows")).alias("number_of_web_projects"),
        (m * count_of("active_rows")).alias("number_of_active_web_projects"),
        F.col("max_snippet_revisions"),
        F.col("max_js_size"),
        (m * F.col("usage_sum")).alias("usage_cumulative"),
        count_of("owned_rows").alias("number_of_experiments"),
        (m * m * count_of("s_n_running")).alias("number_of_active_experiments"),
        (m * m * count_of("s_n_conditional")).alias("conditionally_activated_experiments"),
        (m * m * count_of("s_n_manual")).alias("manually_activated_experiments"),
        (m * m * count_of("s_n_multivariate")).alias("multivariate_experiments"),
        (m * m * count_of("s_n_multipage")).alias("multipage_experiments"),
    ]
    if histogram:
        exact = not ends_fit_cuts(cohort, params.end_times_of_day())
        hist = recency_counts(key_projects, started, params, exact=exact)
        out = out.join(hist, KEY, "left")
        cols += [count_of(c).alias(c) for c in bucket_columns(params)]
    return out.select(*cols)


def ends_fit_cuts(cohort: DataFrame, cuts: tuple[time, ...]) -> bool:
    """Whether every non-NULL end date of ``cohort`` has one of the times of
    day ``cuts`` (a one-row probe of the cohort)."""
    end = F.col("end_date")
    odd = cohort.filter(end.isNotNull() & ~time_of_day_micros(end).isin([micros_of(c) for c in cuts]))
    return odd.limit(1).isEmpty()


def recency_counts(key_projects: DataFrame, started: DataFrame,
                   params: ReportParams, *, exact: bool = False) -> DataFrame:
    """Recency buckets per key: detail rows of the key with an experiment id
    whose age from their own cohort row's end date is in (n-1, n] months of
    ``days_per_month`` whole days.

    ``key_projects`` carries (key, project_id, w, m, ends).  Each end date of a
    key weighs its project's counts by w * m * (rows with that end date).
    Experiments are counted per project, creation date and time-of-day class,
    which is exact when every end date has a time of day in
    ``params.end_times_of_day()``; with ``exact`` they are counted per project
    and creation instant instead, for end dates at any time.
    """
    cuts = params.end_times_of_day()
    dpm, nb = params.days_per_month, params.recency_buckets
    weights = key_projects.select(
        KEY, "project_id", "w", "m", F.explode("ends").alias("end")
    ).select(
        KEY, "project_id", F.col("end.end_date").alias("end_date"),
        (F.col("w") * F.col("m") * F.col("end.m_t")).alias("weight"),
    )
    if exact:
        days = started.filter(
            F.col("experiment_id").isNotNull() & F.col("created_gae").isNotNull()
        ).groupBy("project_id", "created_gae").agg(F.count(F.lit(1)).alias("n_aged"))
        joined = days.join(weights, "project_id")
        whole_days = F.timestamp_diff("DAY", F.col("created_gae"), F.col("end_date"))
    else:
        days = project_day_counts(started, cuts)
        joined = days.join(weights, "project_id")
        end_class = day_class(F.col("end_date"), cuts)
        whole_days = F.datediff(F.to_date("end_date"), F.col("created_date")) - F.when(
            F.col("created_class") > end_class, 1
        ).otherwise(0)
    aged = joined.select(
        KEY,
        F.ceil(whole_days / F.lit(dpm)).alias("bucket"),
        (F.col("n_aged") * F.col("weight")).alias("rows"),
        whole_days.alias("days"),
    ).filter((F.col("days") >= 1) & (F.col("days") <= dpm * nb))
    return aged.groupBy(KEY).agg(
        *[F.sum(F.when(F.col("bucket") == n, F.col("rows")).otherwise(0)).alias(c)
          for n, c in enumerate(bucket_columns(params), start=1)]
    )
