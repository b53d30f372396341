"""Row-level joins from a cohort to its web projects and experiments.

These materialise the rows the reports aggregate, including the fan-out of
shared keys: a key held by k cohort rows repeats each of its project rows k
times, and each experiment k times k.  The per-key metrics in
:mod:`cohortlens.operators.usage` compute the same counts without these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import ReportParams
from cohortlens.operators.filters import started_experiments, web_projects
from cohortlens.operators.shape import experiment_age
from cohortlens.sources.storage import materialize

_DEFAULT = ReportParams()
KEY = "account_number"


def cohort_projects(cohort: DataFrame, projects: DataFrame,
                    params: ReportParams = _DEFAULT) -> DataFrame:
    """Each cohort row paired with every web project row under its key.

    A NULL key matches nothing.  Columns: account_number, cohort_account_id,
    cohort_status, project_id, project_status, snippet_revision, js_file_size,
    usage_cumulative.
    """
    c = cohort.filter(F.col(KEY).isNotNull()).select(
        F.col(KEY), F.col("account_id").alias("cohort_account_id"),
        F.col("status").alias("cohort_status"),
    )
    web = web_projects(projects, params)
    return c.join(web, F.col(KEY) == F.col("admin_account_id")).select(
        KEY, "cohort_account_id", "cohort_status", "project_id", "project_status",
        "snippet_revision", "js_file_size", "usage_cumulative",
    )


DETAIL_COLUMNS = (
    "account_number", "cohort_account_id", "cohort_status", "end_date", "project_id",
    "experiment_id", "status", "activation_mode", "experiment_type", "created_gae",
    "age_days", "age_in_months",
)


def experiment_detail(cohort: DataFrame, cohort_project_rows: DataFrame,
                      experiments: DataFrame, params: ReportParams = _DEFAULT) -> DataFrame:
    """Each cohort row with its key's cohort-project rows and their started
    experiments, aged from the cohort row's end date.

    ``age_days`` is whole days of end_date minus created_gae, truncated toward
    zero; ``age_in_months`` is that over ``days_per_month`` as a fraction.
    """
    c = cohort.filter(F.col(KEY).isNotNull()).select(
        F.col(KEY), F.col("account_id").alias("cohort_account_id"),
        F.col("status").alias("cohort_status"), "end_date",
    )
    p = cohort_project_rows.select(F.col(KEY).alias("_pkey"), "project_id")
    e = started_experiments(experiments, params).select(
        "project_id", "experiment_id", "status", "activation_mode", "experiment_type", "created_gae"
    )
    pairs = c.join(p, F.col(KEY) == F.col("_pkey")).drop("_pkey")
    rows = pairs.join(e, "project_id").select(*DETAIL_COLUMNS[:-2])
    return experiment_age(rows, days_per_month=params.days_per_month)


def owned_experiments(cohort: DataFrame, cohort_project_rows: DataFrame,
                      experiments: DataFrame, params: ReportParams = _DEFAULT) -> DataFrame:
    """For each key of ``cohort_project_rows``, the rows of ``experiment_detail``
    whose project is among that key's projects, whichever key they arrived
    through.

    The pairs of owning and arriving key are small next to the experiments, so
    they are joined and stored first.  The experiments come last, in a join of
    their own that Spark can split where one project has many.
    """
    owned = cohort_project_rows.select(KEY, "project_id").distinct()
    arriving = cohort.select(F.col(KEY).alias("via_account_number")).join(
        cohort_project_rows.select(F.col(KEY).alias("via_account_number"), "project_id"), "via_account_number"
    )
    pairs = materialize(owned.join(arriving, "project_id"))
    e = started_experiments(experiments, params).select(
        "project_id", "experiment_id", "status", "activation_mode", "experiment_type"
    )
    return pairs.join(e, "project_id").select(
        KEY, "via_account_number", "project_id", "experiment_id", "status", "activation_mode",
        "experiment_type",
    )
