"""The churn report and the feature usage report.

Both start from a cohort, attach per-key usage metrics, and shape the rows.
Metrics come from :func:`cohortlens.operators.usage.key_usage`, which counts
what the row-level joins would count (shared keys inflate counts, as in the
original reports) without materialising them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import ReportParams
from cohortlens.functions.columns import mrr_label, per_month_rate, tenure_months
from cohortlens.operators.joins import billing_copies, repeat_by_copies
from cohortlens.operators.ranking import dense_positions
from cohortlens.operators.shape import cohort_record, placeholder_columns, top_coded
from cohortlens.operators.usage import bucket_columns, key_usage
from cohortlens.plans.cohorts import COHORT_COLUMNS, active_cohort_global, cohort_union
from cohortlens.sources.storage import materialize
from cohortlens.sources.tables import Tables

KEY = "account_number"


def feature_columns(params: ReportParams) -> list[str]:
    return [
        "account_id", "account_name", "user_name", "status", "account_number", "start_date",
        "end_date", "vertical", "mrr", "age", "number_of_web_projects", "max_snippet_revisions",
        "max_js_size", "number_of_experiments", "average_number_of_experiments_per_month",
        "number_of_active_experiments", "conditionally_activated_experiments",
        "manually_activated_experiments", "multivariate_experiments", "multipage_experiments",
        *bucket_columns(params),
    ]


def report_cohort(t: Tables, params: ReportParams) -> DataFrame:
    """The churn report's cohort, stored once: every metric reads it, and it is
    small next to the product tables."""
    return materialize(cohort_union(t, params))


def with_usage(cohort: DataFrame, t: Tables, params: ReportParams, *,
               histogram: bool = True) -> DataFrame:
    """Cohort rows with their key's usage metrics; NULL or unmatched keys get
    zero counts and NULL maxima."""
    metrics = key_usage(cohort, t.projects, t.experiments, params, histogram=histogram)
    rows = cohort.join(metrics, KEY, "left")
    counts = [c for c in metrics.columns if c != KEY and not c.startswith("max_")
              and c != "usage_cumulative"]
    return rows.select(
        *[c for c in rows.columns if c not in counts],
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in counts],
    )


def churn_features_from(cohort: DataFrame, t: Tables, params: ReportParams) -> DataFrame:
    """Report rows before top-coding, for a given cohort."""
    rows = with_usage(cohort, t, params)
    rows = rows.withColumn("cohort_mrr", F.col("mrr"))
    rows = repeat_by_copies(billing_copies(rows, t.billing_customers))
    age = tenure_months(F.col("start_date").cast("timestamp_ntz"), F.col("end_date"))
    rows = rows.withColumn("age", age).withColumn(
        "mrr", mrr_label(F.col("cohort_mrr"), params.mrr_cap, params.mrr_cap_label, params.mrr_width)
    ).withColumn(
        "average_number_of_experiments_per_month",
        per_month_rate(F.col("number_of_experiments"), F.col("age")),
    )
    return rows.select(*feature_columns(params), "cohort_mrr", "number_of_active_web_projects",
                       "usage_cumulative")


def churn_features(t: Tables, params: ReportParams) -> DataFrame:
    """Per churn-report cohort row: revenue label, tenure and the web-project
    and experiment metrics of its key, before top-coding.  Rows repeat once per
    billing customer record sharing their key."""
    params = params.resolve()
    return churn_features_from(report_cohort(t, params), t, params).select(*feature_columns(params))


def report_caps(params: ReportParams) -> dict[str, int]:
    """Top-coding caps of the churn report by column."""
    caps = {"number_of_web_projects": params.project_cap,
            "average_number_of_experiments_per_month": params.rate_cap}
    caps.update({c: params.bucket_cap for c in bucket_columns(params)})
    return caps


def churn_report_from(cohort: DataFrame, t: Tables, params: ReportParams) -> DataFrame:
    return top_coded(churn_features_from(cohort, t, params), report_caps(params))


def churn_report(t: Tables, params: ReportParams) -> DataFrame:
    """The churn report: territory accounts, active and churned, with revenue
    label, tenure, product usage and six monthly experiment buckets, top-coded.
    Rows carry no order; see :func:`churn_report_order`."""
    params = params.resolve()
    return churn_report_from(report_cohort(t, params), t, params).select(*feature_columns(params))


def churn_report_legacy(t: Tables, params: ReportParams) -> DataFrame:
    """The churn report in its original 28-column layout: ``account_number``
    holds the whole cohort record (with the rounded revenue, not the label) and
    two constant placeholder columns stand where dormant metrics were."""
    params = params.resolve()
    rows = churn_report_from(report_cohort(t, params), t, params)
    rows = rows.select(*feature_columns(params), "cohort_mrr")
    rows = cohort_record(rows, list(COHORT_COLUMNS), renames={"mrr": "cohort_mrr"})
    rows = placeholder_columns(rows.drop("cohort_mrr"),
                               {"number_of_web_projects": "placeholder_1",
                                "max_js_size": "placeholder_2"})
    return rows


ORDER_COLUMNS = ("status", "account_name", "age")
TIE_COLUMNS = ("account_id", "account_number", "start_date", "end_date", "mrr")


def churn_report_order(t: Tables, params: ReportParams, report: DataFrame | None = None) -> DataFrame:
    """Positions 1..n of the churn report rows ordered by status, account name
    and tenure (ascending, NULLs last, binary string order), ties broken by
    account id, key, dates and revenue label.  Positions are assigned by a
    distributed sort; no single task sees all rows."""
    params = params.resolve()
    rows = report if report is not None else churn_report(t, params)
    order = [F.col(c).asc_nulls_last() for c in (*ORDER_COLUMNS, *TIE_COLUMNS)]
    ranked = dense_positions(rows.select("account_id", "status", "account_name", "age",
                                         "account_number", "start_date", "end_date", "mrr"),
                             order)
    return ranked.select("position", "account_id", "status", "account_name", "age")


def feature_usage_report(t: Tables, params: ReportParams) -> DataFrame:
    """Advanced-feature adoption for every active account in every region:
    experiment count and conditional, manual, multivariate and multipage
    counts per cohort row.  Uncapped, unordered, no billing repetition."""
    params = params.resolve()
    cohort = materialize(active_cohort_global(t, params))
    rows = with_usage(cohort, t, params, histogram=False)
    return rows.select(
        "account_id", "account_name", "user_name", "status", "account_number", "start_date",
        "end_date", "vertical", "number_of_experiments", "conditionally_activated_experiments",
        "manually_activated_experiments", "multivariate_experiments", "multipage_experiments",
    )
