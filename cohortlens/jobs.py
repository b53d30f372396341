"""Ready-to-run jobs: each takes a session and the folder holding the source
tables and returns its result as a DataFrame.

Jobs that keep a table (the two reports, the snapshots and the streams) write
it under the shared folder first and return what a reader of that table sees.
``REPORT_TIME`` is the report time the jobs use unless given other parameters;
pass ``ReportParams().resolve()`` for a live report at the current time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import ReportParams
from cohortlens.functions.columns import account_key as account_key_col
from cohortlens.functions.columns import mrr_label as mrr_label_col
from cohortlens.functions.columns import per_month_rate, rounded_mrr as rounded_mrr_col
from cohortlens.functions.columns import tenure_months as tenure_col
from cohortlens.operators import dates, detail, filters, joins
from cohortlens.operators.usage import bucket_columns, key_usage
from cohortlens.plans import activity, audits, cohorts, forecast, groups, insights, lifetimes, membership, model, names, reports, timeline
from cohortlens.sources.storage import RunTable, materialize, table_location
from cohortlens.sources.tables import load_tables, scan_table
from cohortlens.streaming import jobs as streams

REPORT_TIME = datetime(2016, 7, 1, 12, 0, 0)
SNAPSHOT_TIMES = (
    datetime(2016, 1, 1, 12, 0, 0),
    datetime(2016, 4, 1, 12, 0, 0),
    datetime(2016, 7, 1, 12, 0, 0),
)
KEY = "account_number"


def default_params() -> ReportParams:
    return ReportParams(as_of=REPORT_TIME)


def _setup(spark: SparkSession, location: str, params: ReportParams | None):
    return load_tables(spark, location), (params or default_params()).resolve()


# Sources and row filters -----------------------------------------------------

def scan_experiments(spark: SparkSession, location: str) -> DataFrame:
    """The experiments table with its declared schema, rows as stored."""
    return scan_table(spark, location, "experiments")


def account_key(spark: SparkSession, location: str) -> DataFrame:
    a = scan_table(spark, location, "accounts")
    return a.select("account_id", "account_number", "recurly_account_code",
                    account_key_col().alias("account_key"))


def premium_plan_accounts(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return filters.premium_plans(t.accounts, p)


def external_accounts(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return filters.external_customers(t.accounts, p)


def won_opportunities(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return filters.won_opportunities(t.opportunities, p)


def churn_opportunities(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return filters.churn_opportunities(t.opportunities, p)


def web_projects(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return filters.web_projects(t.projects, p)


def started_experiments(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return filters.started_experiments(t.experiments, p)


def rounded_mrr(spark: SparkSession, location: str) -> DataFrame:
    a = scan_table(spark, location, "accounts")
    return a.select("account_id", "monthly_recurring_revenue", rounded_mrr_col().alias("mrr"))


# Lookups and membership ------------------------------------------------------

def account_owner_industry(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return joins.account_owner_industry(t.accounts, t.users, t.industries)


def account_team(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return joins.account_team(t.accounts, t.team_members, t.users)


def account_billing_state(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return joins.account_billing_state(t.accounts, t.subscriptions, t.billing_customers, t.plans)


def accounts_without_subscription(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return joins.without_subscription(t.accounts, t.subscriptions)


def active_subscribers(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return membership.active_subscribers(t, p)


def churned_subscribers(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return membership.churned_subscribers(t, p)


def territory_accounts(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return membership.territory_accounts(t, p)


def first_won_date(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return dates.first_won_date(t.opportunities, p)


def last_churn_date(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return dates.last_churn_date(t.opportunities, p)


def account_lifecycle(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return cohorts.account_lifecycle(t, p)


# Cohorts ---------------------------------------------------------------------

def active_cohort(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return cohorts.active_cohort(t, p)


def active_cohort_global(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return cohorts.active_cohort_global(t, p)


def churned_cohort(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return cohorts.churned_cohort(t, p)


def cohort_union(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return cohorts.cohort_union(t, p)


def billing_multiplicity(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    rows = joins.billing_copies(cohorts.cohort_union(t, p), t.billing_customers)
    return rows.select("account_id", "status", KEY, "copies")


def mrr_label(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    c = cohorts.cohort_union(t, p)
    return c.select("account_id", "status", "mrr",
                    mrr_label_col(F.col("mrr"), p.mrr_cap, p.mrr_cap_label, p.mrr_width).alias("mrr_label"))


def tenure_months(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    c = cohorts.cohort_union(t, p)
    age = tenure_col(F.col("start_date").cast("timestamp_ntz"), F.col("end_date"))
    return c.select("account_id", "status", "start_date", "end_date", age.alias("age"))


# Product usage ---------------------------------------------------------------

def cohort_projects(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return detail.cohort_projects(cohorts.cohort_union(t, p), t.projects, p)


def experiment_detail(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    c = reports.report_cohort(t, p)
    return detail.experiment_detail(c, detail.cohort_projects(c, t.projects, p), t.experiments, p)


def cohort_experiments(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    c = materialize(cohorts.active_cohort_global(t, p))
    return detail.experiment_detail(c, detail.cohort_projects(c, t.projects, p), t.experiments, p)


def owned_experiments(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    c = reports.report_cohort(t, p)
    cp = materialize(detail.cohort_projects(c, t.projects, p))
    return detail.owned_experiments(c, cp, t.experiments, p)


def _key_metric(spark, location, params, *columns: str) -> DataFrame:
    t, p = _setup(spark, location, params)
    histogram = any(c.startswith("number_of_active_experiments_") for c in columns)
    usage = key_usage(reports.report_cohort(t, p), t.projects, t.experiments, p, histogram=histogram)
    return usage.select(KEY, *columns)


def web_project_count(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    return _key_metric(spark, location, params, "number_of_web_projects")


def active_project_count(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    return _key_metric(spark, location, params, "number_of_active_web_projects")


def project_maxima(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    return _key_metric(spark, location, params, "max_snippet_revisions", "max_js_size")


def cumulative_usage(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    return _key_metric(spark, location, params, "usage_cumulative")


def experiment_count(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    return _key_metric(spark, location, params, "number_of_experiments")


def running_experiment_count(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    return _key_metric(spark, location, params, "number_of_active_experiments")


def activation_counts(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    return _key_metric(spark, location, params, "conditionally_activated_experiments",
                       "manually_activated_experiments")


def type_counts(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    return _key_metric(spark, location, params, "multivariate_experiments", "multipage_experiments")


def recency_histogram(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    p = (params or default_params()).resolve()
    return _key_metric(spark, location, p, *bucket_columns(p))


def experiments_per_month(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    c = reports.report_cohort(t, p)
    usage = key_usage(c, t.projects, t.experiments, p, histogram=False).select(KEY, "number_of_experiments")
    rows = c.join(usage, KEY, "left")
    n = F.coalesce(F.col("number_of_experiments"), F.lit(0).cast("bigint"))
    age = tenure_col(F.col("start_date").cast("timestamp_ntz"), F.col("end_date"))
    return rows.select("account_id", "status", n.alias("number_of_experiments"), age.alias("age"),
                       per_month_rate(n, age).alias("average_number_of_experiments_per_month"))


# Reports ---------------------------------------------------------------------

def churn_features(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return reports.churn_features(t, p)


def churn_report(spark: SparkSession, location: str, params: ReportParams | None = None,
                 output: str | None = None) -> DataFrame:
    """Compute the churn report with one fixed report time, write it as a
    table replacing the previous run's, and return the table."""
    t, p = _setup(spark, location, params)
    table = RunTable(spark, output or table_location(spark, "churn_report", location))
    table.write(reports.churn_report(t, p))
    return table.read()


def churn_report_legacy(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return reports.churn_report_legacy(t, p)


def churn_report_order(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return reports.churn_report_order(t, p)


def feature_usage_report(spark: SparkSession, location: str, params: ReportParams | None = None,
                         output: str | None = None) -> DataFrame:
    """Compute the feature usage report with one fixed report time, write it
    as a table replacing the previous run's, and return the table."""
    t, p = _setup(spark, location, params)
    table = RunTable(spark, output or table_location(spark, "feature_usage_report", location))
    table.write(reports.feature_usage_report(t, p))
    return table.read()


def churn_report_snapshots(spark: SparkSession, location: str,
                           times: tuple[datetime, ...] = SNAPSHOT_TIMES,
                           params: ReportParams | None = None, output: str | None = None) -> DataFrame:
    """Add one churn report per report time to the table of snapshots, keyed by
    ``snapshot_date``, and return the table.  Running a date again replaces
    only that date's rows, also by none."""
    t = load_tables(spark, location)
    base = params or default_params()
    table = RunTable(spark, output or table_location(spark, "churn_report_snapshots", location))
    for when in times:
        report = reports.churn_report(t, base.at(when).resolve())
        table.write(report.select(F.lit(when.date()).alias("snapshot_date"), *report.columns), f"snapshot_date={when.date()}")
    return table.read()


# Analyses --------------------------------------------------------------------

def shared_account_keys(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return insights.shared_account_keys(t, p)


def churn_by_vertical(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return insights.churn_by_vertical(t, p)


def feature_adoption_by_status(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return insights.feature_adoption_by_status(t, p)


def dormant_active_accounts(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return insights.dormant_active_accounts(t, p)


def unmatched_account_keys(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return insights.unmatched_account_keys(t, p)


def admin_usage_summary(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return insights.admin_usage_summary(t, p)


def experiment_monthly_activity(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return insights.experiment_monthly_activity(t, p)


def top_experimenting_accounts(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return insights.top_experimenting_accounts(t, p)


def distinct_experiments_approx(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return insights.distinct_experiments_approx(t, p)


def churn_reason_mix(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return insights.churn_reason_mix(t, p)


def retention_by_start_month(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return insights.retention_by_start_month(t, p)


def cohort_retention_curve(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return insights.cohort_retention_curve(t, p)


def experiment_velocity_trend(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return insights.experiment_velocity_trend(t, p)


def crm_billing_reconciliation(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return insights.crm_billing_reconciliation(t, p)


def source_link_audit(spark: SparkSession, location: str) -> DataFrame:
    return insights.source_link_audit(load_tables(spark, location))


def usage_before_churn(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return insights.usage_before_churn(t, p)


def audience_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return insights.audience_conflicts(streams.latest_versions(scan_table(spark, location, "experiments")))


def linked_account_groups(spark: SparkSession, location: str) -> DataFrame:
    return groups.linked_account_groups(scan_table(spark, location, "accounts"))


def churn_risk_model(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return model.churn_risk_model(t, p)


def churn_forecast_backtest(spark: SparkSession, location: str, params: ReportParams | None = None,
                            times: tuple[datetime, ...] = SNAPSHOT_TIMES) -> DataFrame:
    """Churn scores that a model would have given at past report times.  How well
    they rank the churners is kept as a table of its own."""
    t, p = _setup(spark, location, params)
    scored = materialize(forecast.churn_forecast_backtest(t, times, p))
    _forecast_quality(spark, location).write(forecast.ranking_quality(scored))
    return scored


def churn_forecast_quality(spark: SparkSession, location: str) -> DataFrame:
    """How well churn scores rank the churners of each past report time."""
    churn_forecast_backtest(spark, location)
    return _forecast_quality(spark, location).read()


def _forecast_quality(spark: SparkSession, location: str) -> RunTable:
    return RunTable(spark, table_location(spark, "churn_forecast_quality", location))


def status_at_report_time(spark: SparkSession, location: str,
                          times: tuple[datetime, ...] = SNAPSHOT_TIMES) -> DataFrame:
    """The status that each experiment held at past report times."""
    versions = timeline.experiment_versions(scan_table(spark, location, "experiments"))
    return timeline.status_at(timeline.status_periods(versions), times)


def peak_concurrent_experiments(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return timeline.peak_concurrency(timeline.experiment_versions(t.experiments), p)


def account_survival(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return lifetimes.account_survival(t, p)


def usage_quantiles(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return lifetimes.usage_quantiles(t, p)


def experiment_bursts(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return activity.experiment_bursts(t.experiments, t.projects, params=p).select(
        "admin_account_id", "burst_start", "burst_end", "experiments")


def account_name_matches(spark: SparkSession, location: str) -> DataFrame:
    return names.account_name_matches(scan_table(spark, location, "accounts"))


def report_eligibility(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return audits.report_eligibility(t, p)


def filter_near_misses(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return audits.filter_near_misses(t, p)


def experiment_reach(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    t, p = _setup(spark, location, params)
    return audits.experiment_reach(streams.latest_versions(t.experiments), p)


# Streams and merges ----------------------------------------------------------

def experiment_current_state(spark: SparkSession, location: str) -> DataFrame:
    """Stream the experiment rows into the current-state table and return it."""
    return streams.run_current_state_stream(spark, location).read()


def streaming_feature_usage(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    p = (params or default_params()).resolve()
    return streams.run_feature_usage_stream(spark, location, p).read()


def streaming_daily_experiments(spark: SparkSession, location: str) -> DataFrame:
    return streams.run_daily_experiments_stream(spark, location).read()


def experiment_status_history(spark: SparkSession, location: str) -> DataFrame:
    """Stream the experiment rows into the table of status periods and return it."""
    return streams.run_status_history_stream(spark, location).read()


def idle_admin_alerts(spark: SparkSession, location: str, params: ReportParams | None = None) -> DataFrame:
    """Stream the experiment rows and return the alerts about idle admins."""
    p = (params or default_params()).resolve()
    return streams.run_idle_admins_stream(spark, location, p).read()
