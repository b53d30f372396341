"""Jobs whose result short SQL can state, compared as bags of rows with that SQL
run by DuckDB over the same stored tables."""

import os

import pytest

from cohortlens import jobs
from cohortlens.plans import sql
from tests.helpers import bag, duck, sql_bag

CASES = {
    "scan_experiments": (jobs.scan_experiments, sql.SCAN_EXPERIMENTS),
    "account_key": (jobs.account_key, sql.ACCOUNT_KEY),
    "rounded_mrr": (jobs.rounded_mrr, sql.ROUNDED_MRR),
    "accounts_without_subscription": (jobs.accounts_without_subscription, sql.ACCOUNTS_WITHOUT_SUBSCRIPTION),
    "admin_usage_summary": (jobs.admin_usage_summary, sql.ADMIN_USAGE_SUMMARY),
    "experiment_monthly_activity": (jobs.experiment_monthly_activity, sql.EXPERIMENT_MONTHLY_ACTIVITY),
    "linked_account_groups": (jobs.linked_account_groups, sql.LINKED_ACCOUNT_GROUPS),
    "experiment_current_state": (jobs.experiment_current_state, sql.EXPERIMENT_CURRENT_STATE),
    "streaming_daily_experiments": (jobs.streaming_daily_experiments, sql.STREAMING_DAILY_EXPERIMENTS),
    "streaming_feature_usage": (jobs.streaming_feature_usage, sql.STREAMING_FEATURE_USAGE),
    "experiment_velocity_trend": (jobs.experiment_velocity_trend, sql.EXPERIMENT_VELOCITY_TREND),
    "crm_billing_reconciliation": (jobs.crm_billing_reconciliation, sql.CRM_BILLING_RECONCILIATION),
    "audience_conflicts": (jobs.audience_conflicts, sql.AUDIENCE_CONFLICTS),
    "source_link_audit": (jobs.source_link_audit, sql.SOURCE_LINK_AUDIT),
}


def _check(spark, location, name):
    job, text = CASES[name]
    df = job(spark, location)
    got = bag(df.collect())
    want = sql_bag(duck(location), text, df.columns)
    assert got == want, f"{name}: {sum(got.values())} rows vs {sum(want.values())} expected"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.01", name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_dirty_rows(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables in the data folder")
    _check(spark, odd, name)
