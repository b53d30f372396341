"""Active and churned account cohorts.

A cohort row has nine columns: account_id, account_name, user_name (the
owner), status ('active' or 'churn'), account_number (the account key),
start_date, end_date, vertical and mrr (rounded revenue).  Rows are distinct
over all nine; two rows of one account that differ, e.g. in revenue, stay two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import ReportParams
from cohortlens.functions.columns import account_key, rounded_mrr, timestamp_ntz_literal
from cohortlens.operators.facts import account_facts
from cohortlens.operators.filters import external_customer_condition, premium_plan_condition
from cohortlens.operators.joins import with_owner_and_industry
from cohortlens.sources.tables import Tables

COHORT_COLUMNS = (
    "account_id", "account_name", "user_name", "status", "account_number",
    "start_date", "end_date", "vertical", "mrr",
)

ACTIVE, CHURN = "active", "churn"


def qualified_accounts(t: Tables, params: ReportParams, *, territory: bool,
                       churn: bool) -> DataFrame:
    """Premium external account rows with owner, industry and their facts.

    Adds boolean columns ``is_active`` and, when ``churn`` is set,
    ``is_churned``; with ``territory`` both already include the territory test.
    """
    accounts = t.accounts.filter(premium_plan_condition(params) & external_customer_condition(params))
    accounts = with_owner_and_industry(accounts, t.users, t.industries)
    facts = account_facts(
        t.subscriptions, t.billing_customers, t.plans,
        t.team_members if territory else None, t.users if territory else None,
        t.opportunities, params,
    )
    rows = accounts.join(facts, "account_id", "left")

    def flag(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(False))

    undated = F.coalesce(F.col("has_undated"), F.lit(True))
    active = flag("has_active") | ((F.col("recurly_subscriber") == params.subscriber_flag) & undated)
    active = F.coalesce(active, F.lit(False))
    churned = flag("has_churned")
    if territory:
        covered = F.coalesce(
            (flag("has_manager") & F.col("user_role_id").isin(list(params.territory_roles)))
            | flag("has_territory_manager")
            | ((F.col("owner_user_id") == params.override_owner) & (F.col("region") == params.region)),
            F.lit(False),
        )
        active = active & covered
        churned = churned & covered
    rows = rows.withColumn("is_active", active)
    if churn:
        rows = rows.withColumn("is_churned", churned)
    return rows


def _cohort_select(rows: DataFrame, status: Column, end_date: Column) -> DataFrame:
    return rows.select(
        "account_id",
        "account_name",
        "user_name",
        status.alias("status"),
        account_key().alias("account_number"),
        "start_date",
        end_date.alias("end_date"),
        "vertical",
        rounded_mrr().alias("mrr"),
    )


def _as_of(params: ReportParams) -> Column:
    return timestamp_ntz_literal(params.as_of_text)


def active_cohort(t: Tables, params: ReportParams, *, territory: bool = True) -> DataFrame:
    """Active premium external accounts, in the territory or (``territory=False``)
    everywhere.  ``end_date`` is the report time."""
    params = params.resolve()
    rows = qualified_accounts(t, params, territory=territory, churn=False).filter("is_active")
    return _cohort_select(rows, F.lit(ACTIVE), _as_of(params)).distinct()


def active_cohort_global(t: Tables, params: ReportParams) -> DataFrame:
    """The active cohort of every region, without the territory test."""
    return active_cohort(t, params, territory=False)


def churned_cohort(t: Tables, params: ReportParams) -> DataFrame:
    """Churned premium external territory accounts, dated by their last churn
    opportunity at midnight (NULL when unknown)."""
    params = params.resolve()
    rows = qualified_accounts(t, params, territory=True, churn=True).filter("is_churned")
    end = F.col("churn_date").cast("timestamp_ntz")
    return _cohort_select(rows, F.lit(CHURN), end).distinct()


def cohort_union(t: Tables, params: ReportParams) -> DataFrame:
    """Distinct union of the active and churned territory cohorts.

    Both cohorts come from one pass over the qualified accounts: each row emits
    one cohort row per status it qualifies for, then one DISTINCT removes
    repeats.  An account both active and churned appears once per status.
    """
    params = params.resolve()
    rows = qualified_accounts(t, params, territory=True, churn=True)
    statuses = F.array(
        F.when(F.col("is_active"), F.lit(ACTIVE)), F.when(F.col("is_churned"), F.lit(CHURN))
    )
    rows = rows.withColumn("_status", F.explode(statuses)).filter(F.col("_status").isNotNull())
    end = F.when(F.col("_status") == ACTIVE, _as_of(params)).otherwise(
        F.col("churn_date").cast("timestamp_ntz")
    )
    return _cohort_select(rows, F.col("_status"), end).distinct()


def account_lifecycle(t: Tables, params: ReportParams) -> DataFrame:
    """One row per CRM account id: first won start, churn date, and whether
    billing shows it active (with the subscriber fallback) or churned, over
    every region and plan.  Opportunities of unknown accounts are ignored."""
    params = params.resolve()
    facts = account_facts(t.subscriptions, t.billing_customers, t.plans, None, None,
                          t.opportunities, params)
    accounts = t.accounts.select(
        "account_id", (F.col("recurly_subscriber") == params.subscriber_flag).alias("_flag")
    ).groupBy("account_id").agg(F.bool_or(F.coalesce(F.col("_flag"), F.lit(False))).alias("flag_y"))
    rows = accounts.join(facts, "account_id", "left")
    undated = F.coalesce(F.col("has_undated"), F.lit(True))
    active = F.coalesce(F.col("has_active"), F.lit(False)) | (F.col("flag_y") & undated)
    return rows.select(
        "account_id",
        "start_date",
        "churn_date",
        active.alias("active_subscriber"),
        F.coalesce(F.col("has_churned"), F.lit(False)).alias("churned_subscriber"),
    )
