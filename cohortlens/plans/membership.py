"""Which accounts qualify: subscribers, churned subscribers, territory
coverage.  Each returns distinct account ids over all accounts (no plan-code,
customer-type or region filter beyond its own test)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import ReportParams
from cohortlens.operators.facts import account_facts
from cohortlens.operators.joins import with_owner_and_industry
from cohortlens.sources.tables import Tables


def active_subscribers(t: Tables, params: ReportParams) -> DataFrame:
    """Accounts paying on a qualifying plan in an active billing state, or
    flagged as subscribers with no dated subscription record."""
    facts = account_facts(t.subscriptions, t.billing_customers, t.plans, None, None, None, params)
    rows = t.accounts.select("account_id", "recurly_subscriber").join(facts, "account_id", "left")
    undated = F.coalesce(F.col("has_undated"), F.lit(True))
    ok = F.coalesce(F.col("has_active"), F.lit(False)) | F.coalesce(
        (F.col("recurly_subscriber") == params.subscriber_flag) & undated, F.lit(False)
    )
    return rows.filter(ok).select("account_id").distinct()


def churned_subscribers(t: Tables, params: ReportParams) -> DataFrame:
    """Accounts with a billing record on a qualifying plan in a churned state."""
    facts = account_facts(t.subscriptions, t.billing_customers, t.plans, None, None, None, params)
    return (
        t.accounts.select("account_id")
        .join(facts.filter(F.col("has_churned")), "account_id", "left_semi")
        .distinct()
    )


def territory_accounts(t: Tables, params: ReportParams) -> DataFrame:
    """Accounts covered by the territory team: a success-manager seat whose
    holder, or the account's owner, has a territory role; or the override
    owner's accounts in the region."""
    facts = account_facts(None, None, None, t.team_members, t.users, None, params)
    accounts = with_owner_and_industry(t.accounts, t.users, t.industries)
    rows = accounts.join(facts, "account_id", "left")
    manager = F.coalesce(F.col("has_manager"), F.lit(False))
    covered = (
        (manager & F.coalesce(F.col("user_role_id").isin(list(params.territory_roles)), F.lit(False)))
        | F.coalesce(F.col("has_territory_manager"), F.lit(False))
        | F.coalesce(
            (F.col("owner_user_id") == params.override_owner) & (F.col("region") == params.region),
            F.lit(False),
        )
    )
    return rows.filter(covered).select("account_id").distinct()
