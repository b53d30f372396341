"""Per-account facts that decide cohort membership and lifecycle dates.

The reports join each account to its team seats and to its subscription chain,
which fans rows out, and then undo the fan-out with DISTINCT.  Only whether
some seat or some subscription qualifies matters, so each source is reduced to
boolean facts per account instead.  The three sources (billing chain, team
seats, opportunities) are unioned and aggregated by ``account_id`` in a single
grouping: one shuffle of partial aggregates instead of three fan-out joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import ReportParams
from cohortlens.operators.filters import churn_condition, won_condition
from cohortlens.operators.joins import team_seats

_DEFAULT = ReportParams()


def billing_customer_states(billing_customers: DataFrame, plans: DataFrame,
                            params: ReportParams = _DEFAULT) -> DataFrame:
    """Per billing customer id: whether one of its records is on a paying plan
    (listed in ``plans``) in an active state, and whether one is in a churned
    state.  Customers with no such record are absent."""
    paying = plans.select(F.col("subscription_id").alias("plan_id")).filter(
        F.col("plan_id").isin(list(params.plan_ids))
    )
    state = F.col("current_subscription_state_id")
    return (
        billing_customers.join(
            paying, F.col("current_subscription_id") == F.col("plan_id"), "left_semi"
        )
        .groupBy("customer_id")
        .agg(
            F.bool_or(F.coalesce(state.isin(list(params.active_states)), F.lit(False))).alias("pays"),
            F.bool_or(F.coalesce(state.isin(list(params.churn_states)), F.lit(False))).alias("lapsed"),
        )
    )


def billing_facts(subscriptions: DataFrame, billing_customers: DataFrame, plans: DataFrame,
                  params: ReportParams = _DEFAULT) -> DataFrame:
    """One row per subscription record: account id, whether the record has no
    id, and whether its billing customer pays or has lapsed."""
    states = billing_customer_states(billing_customers, plans, params)
    return subscriptions.select("account_id", "subscription_id", "account_code").join(
        states, F.col("account_code") == F.col("customer_id"), "left"
    ).select(
        "account_id",
        F.lit(True).alias("has_subscription"),
        F.col("subscription_id").isNull().alias("has_undated"),
        F.coalesce(F.col("pays"), F.lit(False)).alias("has_active"),
        F.coalesce(F.col("lapsed"), F.lit(False)).alias("has_churned"),
    )


def team_facts(team_members: DataFrame, users: DataFrame,
               params: ReportParams = _DEFAULT) -> DataFrame:
    """One row per team seat: whether it is a success-manager seat, and whether
    that seat's holder has a territory role."""
    seats = team_seats(team_members, users)
    manager = F.coalesce(F.col("team_member_role") == params.manager_role, F.lit(False))
    territory = F.coalesce(F.col("member_role_id").isin(list(params.territory_roles)), F.lit(False))
    return seats.select(
        "account_id",
        manager.alias("has_manager"),
        (manager & territory).alias("has_territory_manager"),
    )


def opportunity_facts(opportunities: DataFrame, params: ReportParams = _DEFAULT) -> DataFrame:
    """One row per opportunity: its start date when it is a won opening, its
    close date when it records a churn, and churn flags for the undated test."""
    won = F.coalesce(won_condition(params), F.lit(False))
    churned = F.coalesce(churn_condition(params), F.lit(False))
    return opportunities.select(
        "account_id",
        won.alias("is_won"),
        F.when(won, F.col("subscription_start_date")).alias("won_start"),
        churned.alias("is_churn"),
        (churned & F.col("close_date").isNull()).alias("is_undated_churn"),
        F.when(churned, F.col("close_date")).alias("churn_close"),
    )


def account_facts(subscriptions: DataFrame | None, billing_customers: DataFrame | None,
                  plans: DataFrame | None, team_members: DataFrame | None,
                  users: DataFrame | None, opportunities: DataFrame | None,
                  params: ReportParams = _DEFAULT) -> DataFrame:
    """Facts per account id from whichever sources are given (None skips one).

    Columns: account_id, has_subscription, has_undated, has_active,
    has_churned, has_manager, has_territory_manager, has_won, start_date,
    has_churn_opportunity, churn_date.  A fact whose source has no row for the
    account is NULL.  ``start_date`` is the earliest dated won opening;
    ``churn_date`` the latest churn close date, NULL when any churn record of
    the account is undated.
    """
    parts = []
    if subscriptions is not None:
        parts.append(billing_facts(subscriptions, billing_customers, plans, params))
    if team_members is not None:
        parts.append(team_facts(team_members, users, params))
    if opportunities is not None:
        parts.append(opportunity_facts(opportunities, params))
    if not parts:
        raise ValueError("account_facts needs at least one source")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    aggs = []
    names = set(rows.columns)
    for flag in ("has_subscription", "has_undated", "has_active", "has_churned",
                 "has_manager", "has_territory_manager"):
        if flag in names:
            aggs.append(F.bool_or(F.col(flag)).alias(flag))
    if "is_won" in names:
        aggs += [
            F.bool_or(F.col("is_won")).alias("has_won"),
            F.min("won_start").alias("start_date"),
            F.bool_or(F.col("is_churn")).alias("has_churn_opportunity"),
            F.when(~F.bool_or(F.col("is_undated_churn")), F.max("churn_close")).alias("churn_date"),
        ]
    return rows.groupBy("account_id").agg(*aggs)
