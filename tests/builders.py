"""Small in-memory source tables for hand-worked cases.  All rows are made
up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from cohortlens.sources.tables import SCHEMAS, tables_from_frames

OVERRIDE_OWNER = "00500000023j1rV0IF"
TERRITORY_ROLE = "00E00000023j1rV0IF"


def make_tables(spark, **rows):
    """Tables built from lists of dicts (missing columns are NULL, missing
    tables are empty)."""
    frames = {}
    for name, schema in SCHEMAS.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return tables_from_frames(spark, frames)


def account(account_id, **kw):
    base = dict(account_id=account_id, account_name=f"Account {account_id}",
                recurly_plan_code="Enterprise", customer_type="Direct", region="EMEA",
                recurly_subscriber="Y", owner_id=OVERRIDE_OWNER, industry_id=1,
                monthly_recurring_revenue=Decimal("100.0000"))
    base.update(kw)
    return base


def users():
    return [
        dict(user_id=OVERRIDE_OWNER, user_name="Owner", user_role_id="R-other", is_active=True),
        dict(user_id="u-territory", user_name="Territory", user_role_id=TERRITORY_ROLE, is_active=True),
        dict(user_id="u-plain", user_name="Plain", user_role_id="R-other", is_active=True),
    ]


def plans(*ids):
    return [dict(subscription_id=i, plan_code=f"p{i}", plan_name=f"Plan {i}") for i in ids]


def industries():
    return [dict(industry_id=1, industry_name="Software")]


def won(account_id, start, oid=None):
    return dict(opportunity_id=oid or f"w-{account_id}-{start}", account_id=account_id,
                stage_name="Closed Won", opportunity_type="New", subscription_start_date=start)


def cancelled(account_id, close, oid=None):
    return dict(opportunity_id=oid or f"c-{account_id}-{close}", account_id=account_id,
                stage_name="Cancelled", close_date=close)


def project(pid, admin, platform="web", rev=1, size=10, status="Active", usage=None):
    return dict(account_id=pid, admin_account_id=admin, project_name=f"project {pid}",
                project_platforms=platform, project_status=status, snippet_revision=rev,
                js_file_size=size, usage_cumulative=usage)


def experiment(eid, pid, created, status="Running", mode="immediate", kind="ab"):
    return dict(experiment_id=eid, account_id=pid, experiment_name=f"exp {eid}", status=status,
                activation_mode=mode, experiment_type=kind, created_gae=created,
                last_modified=created or datetime(2016, 1, 1))


__all__ = ["date", "datetime", "Decimal"]
