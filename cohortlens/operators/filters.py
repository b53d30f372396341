"""Row filters over the source tables.

All comparisons are exact and case-sensitive, and SQL three-valued logic
applies: a NULL field fails its own test.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import ReportParams

_DEFAULT = ReportParams()


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def premium_plan_condition(params: ReportParams = _DEFAULT) -> Column:
    code = F.col("recurly_plan_code")
    return _any(
        [code.isNull(), code == params.null_plan_code]
        + [code.like(p) for p in params.premium_plan_patterns]
    )


def external_customer_condition(params: ReportParams = _DEFAULT) -> Column:
    kind = F.col("customer_type")
    outside = reduce(lambda a, b: a & b, [~kind.like(p) for p in params.excluded_customer_patterns])
    return kind.isNull() | outside


def premium_plans(accounts: DataFrame, params: ReportParams = _DEFAULT) -> DataFrame:
    """Accounts whose plan code is NULL, the text 'null', or matches a premium
    pattern.  Repeats are kept."""
    return accounts.filter(premium_plan_condition(params))


def external_customers(accounts: DataFrame, params: ReportParams = _DEFAULT) -> DataFrame:
    """Accounts whose customer type is NULL or is neither internal nor partner."""
    return accounts.filter(external_customer_condition(params))


def won_condition(params: ReportParams = _DEFAULT) -> Column:
    return (F.col("stage_name") == params.won_stage) & (
        (F.col("bookings_type") == params.won_bookings_type)
        | (F.col("opportunity_type") == params.won_opportunity_type)
    )


def churn_condition(params: ReportParams = _DEFAULT) -> Column:
    lost_renewal = (
        (F.col("stage_name") == params.lost_stage)
        & F.col("opportunity_type").like(params.renewal_pattern)
        & (F.col("lost_reason") != params.excluded_lost_reason)
        & (F.col("churn_category") != params.excluded_churn_category)
    )
    return (F.col("stage_name") == params.cancelled_stage) | lost_renewal


def won_opportunities(opportunities: DataFrame, params: ReportParams = _DEFAULT) -> DataFrame:
    """Opportunities that opened a subscription: won, and new business or a
    vertical expansion."""
    return opportunities.filter(won_condition(params))


def churn_opportunities(opportunities: DataFrame, params: ReportParams = _DEFAULT) -> DataFrame:
    """Opportunities that record a churn: every cancellation, and lost renewals
    that are neither duplicates nor gap churn (a NULL reason or category fails)."""
    return opportunities.filter(churn_condition(params))


WEB_PROJECT_COLUMNS = (
    "project_id", "admin_account_id", "project_platforms", "project_status",
    "snippet_revision", "include_geotargeting", "include_jquery", "js_file_size",
    "usage_cumulative",
)


def web_projects(projects: DataFrame, params: ReportParams = _DEFAULT) -> DataFrame:
    """Projects whose platform list is exactly the web platform, any status.

    ``account_id`` of the projects table is a project id; it is renamed
    ``project_id`` here.
    """
    return (
        projects.filter(F.col("project_platforms") == params.web_platform)
        .withColumnRenamed("account_id", "project_id")
        .select(*WEB_PROJECT_COLUMNS)
    )


STARTED_EXPERIMENT_COLUMNS = (
    "experiment_id", "project_id", "condition_id", "audiences", "activation_mode",
    "editor_compatibility_mode", "percentage_included", "status", "experiment_type",
    "created_gae",
)


def started_condition(params: ReportParams = _DEFAULT) -> Column:
    return F.col("status") != params.draft_status


def started_experiments(experiments: DataFrame, params: ReportParams = _DEFAULT) -> DataFrame:
    """Experiments that left the draft state; a NULL status is dropped too.

    Repeats and versions are kept.  ``account_id`` of the experiments table is
    the project id; it is renamed ``project_id``.
    """
    return (
        experiments.filter(started_condition(params))
        .withColumnRenamed("account_id", "project_id")
        .select(*STARTED_EXPERIMENT_COLUMNS)
    )
