"""A four-account case worked out by hand from the report definitions.

Accounts a, b, c and d are premium, direct, in the region and owned by the
override owner.  b is both active and churned, so its key is held by two
cohort rows and its counts are inflated (2 projects, 4 experiments).
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cohortlens import ReportParams
from cohortlens.operators import dates, detail, filters, joins
from cohortlens.plans import cohorts, insights, membership, reports
from tests.builders import (account, cancelled, experiment, industries, make_tables, plans,
                            project, users, won)

AS_OF = datetime(2016, 3, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def golden(spark):
    subs = [
        dict(subscription_id="s-a", account_id="a", account_code="ca"),
        dict(subscription_id="s-b1", account_id="b", account_code="cb1"),
        dict(subscription_id="s-b2", account_id="b", account_code="cb2"),
        dict(subscription_id="s-c", account_id="c", account_code="cc"),
    ]
    billing = [
        dict(customer_id="ca", current_subscription_id=5, current_subscription_state_id=1),
        dict(customer_id="cb1", current_subscription_id=5, current_subscription_state_id=1),
        dict(customer_id="cb2", current_subscription_id=5, current_subscription_state_id=2),
        dict(customer_id="cc", current_subscription_id=5, current_subscription_state_id=2),
    ]
    for b in billing:
        b["created_at"] = datetime(2015, 1, 1)
    return make_tables(
        spark,
        accounts=[
            account("a", account_number="k1", monthly_recurring_revenue=Decimal("1234.5")),
            account("b", recurly_account_code="k2", monthly_recurring_revenue=Decimal("10000.5")),
            account("c", account_number="k3", monthly_recurring_revenue=None),
            account("d", monthly_recurring_revenue=Decimal("0")),
        ],
        users=users(), plans=plans(5), industries=industries(),
        subscriptions=subs, billing_customers=billing,
        opportunities=[
            won("a", date(2015, 1, 31)), won("a", None, oid="w-a-null"),
            won("b", date(2015, 11, 1)), cancelled("b", date(2016, 1, 1)),
            won("c", date(2015, 6, 1)), cancelled("c", date(2015, 9, 1)),
            cancelled("c", None, oid="c-c-null"),
        ],
        projects=[
            project("p1", "k1", rev=7, size=100), project("p2", "k1", "ios", rev=99, size=999),
            project("p3", "k2", rev=3, size=50), project("p4", "k3", rev=1, size=None),
        ],
        experiments=[
            experiment(1, "p1", datetime(2016, 3, 1, 0), "Running", "conditional", "multivariate"),
            experiment(2, "p1", datetime(2016, 1, 30, 12), "Running", "manual", "multipage"),
            experiment(3, "p1", datetime(2016, 1, 29, 12), "Paused", "immediate", "ab"),
            experiment(4, "p1", datetime(2016, 2, 1, 0), "Not started", "manual", "ab"),
            experiment(5, "p1", datetime(2016, 2, 1, 0), None, "manual", "ab"),
            experiment(6, "p3", datetime(2015, 12, 22, 0), "Running", "manual", "ab"),
            experiment(7, "p4", datetime(2015, 8, 1, 0), "Archived", "immediate", "ab"),
        ],
    )


# (account, status): key, start, end, mrr, age, web projects, max revision,
# max size, experiments, per month, running, conditional, manual,
# multivariate, multipage, buckets 1-6
EXPECTED = {
    ("a", "active"): ("k1", date(2015, 1, 31), AS_OF, "   1235", 13, 1, 7, 100, 3, 0, 2, 1, 1, 1, 1,
                      (1, 1, 0, 0, 0, 0)),
    ("b", "active"): ("k2", date(2015, 11, 1), AS_OF, "11000", 4, 2, 3, 50, 4, 1, 4, 0, 4, 0, 0,
                      (2, 0, 2, 0, 0, 0)),
    ("d", "active"): (None, None, AS_OF, "      0", None, 0, None, None, 0, 0, 0, 0, 0, 0, 0,
                      (0, 0, 0, 0, 0, 0)),
    ("b", "churn"): ("k2", date(2015, 11, 1), datetime(2016, 1, 1), "11000", 2, 2, 3, 50, 4, 2, 4, 0,
                     4, 0, 0, (2, 0, 2, 0, 0, 0)),
    ("c", "churn"): ("k3", date(2015, 6, 1), None, None, None, 1, 1, None, 1, 0, 0, 0, 0, 0, 0,
                     (0, 0, 0, 0, 0, 0)),
}


def test_churn_report(golden):
    params = ReportParams(as_of=AS_OF)
    rows = reports.churn_report(golden, params).collect()
    got = {}
    for r in rows:
        got[(r.account_id, r.status)] = (
            r.account_number, r.start_date, r.end_date, r.mrr, r.age, r.number_of_web_projects,
            r.max_snippet_revisions, r.max_js_size, r.number_of_experiments,
            r.average_number_of_experiments_per_month, r.number_of_active_experiments,
            r.conditionally_activated_experiments, r.manually_activated_experiments,
            r.multivariate_experiments, r.multipage_experiments,
            tuple(r[f"number_of_active_experiments_{n}"] for n in range(1, 7)),
        )
    assert len(rows) == 5
    assert got == EXPECTED


def test_feature_usage_report(golden):
    params = ReportParams(as_of=AS_OF)
    rows = reports.feature_usage_report(golden, params).collect()
    got = {r.account_id: (r.number_of_experiments, r.conditionally_activated_experiments,
                          r.manually_activated_experiments, r.multivariate_experiments,
                          r.multipage_experiments) for r in rows}
    assert got == {"a": (3, 1, 1, 1, 1), "b": (1, 0, 1, 0, 0), "d": (0, 0, 0, 0, 0)}
    assert len(rows) == 3


def test_order_positions(golden):
    params = ReportParams(as_of=AS_OF)
    rows = reports.churn_report_order(golden, params).orderBy("position").collect()
    assert [(r.position, r.account_id, r.status) for r in rows] == [
        (1, "a", "active"), (2, "b", "active"), (3, "d", "active"),
        (4, "b", "churn"), (5, "c", "churn"),
    ]


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


P = ReportParams(as_of=AS_OF)


def test_membership(golden):
    ids = lambda df: sorted(r.account_id for r in df.collect())
    assert ids(membership.active_subscribers(golden, P)) == ["a", "b", "d"]
    assert ids(membership.churned_subscribers(golden, P)) == ["b", "c"]
    assert ids(joins.without_subscription(golden.accounts, golden.subscriptions)) == ["d"]
    assert ids(membership.territory_accounts(golden, P)) == ["a", "b", "c", "d"]
    assert ids(filters.premium_plans(golden.accounts, P)) == ids(filters.external_customers(golden.accounts, P)) == ["a", "b", "c", "d"]


def test_territory_needs_an_exact_seat_and_region(spark):
    seat = lambda account_id, user, role: dict(team_member_id=f"t-{account_id}", account_id=account_id, user_id=user, team_member_role=role)
    manager = "Customer Success Manager"
    t = make_tables(
        spark, users=users(), industries=industries(),
        accounts=[account("region", region="EMEA "), account("unknown", owner_id="gone"), *(account(x, owner_id="u-plain") for x in ("seat", "case", "role")),
                  account("owner", owner_id="u-territory"), account("owner-seat", owner_id="u-territory")],
        team_members=[seat("seat", "u-territory", manager), seat("case", "u-territory", manager.lower()), seat("role", "u-plain", manager),
                      seat("owner-seat", "gone", manager)],
    )
    assert _rows(membership.territory_accounts(t, P), "account_id") == [("owner-seat",), ("seat",)]
    assert _rows(joins.account_team(t.accounts, t.team_members, t.users), "account_id", "team_member_role", "member_user_id", "member_role_id")[0] == (
        "case", manager.lower(), "u-territory", "00E00000023j1rV0IF")


def test_lookups(golden):
    owners = joins.account_owner_industry(golden.accounts, golden.users, golden.industries)
    assert _rows(owners, "account_id", "user_name", "user_role_id", "vertical") == [(x, "Owner", "R-other", "Software") for x in "abcd"]
    billing = joins.account_billing_state(golden.accounts, golden.subscriptions, golden.billing_customers, golden.plans)
    assert _rows(billing, "account_id", "subscription_id", "customer_id", "plan_id", "state_id") == [
        ("a", "s-a", "ca", 5, 1), ("b", "s-b1", "cb1", 5, 1), ("b", "s-b2", "cb2", 5, 2), ("c", "s-c", "cc", 5, 2), ("d", None, None, None, None)]


def test_dates_and_opportunities(golden):
    first, last = dates.first_won_date(golden.opportunities, P), dates.last_churn_date(golden.opportunities, P)
    assert _rows(first, "account_id", "start_date") == [("a", date(2015, 1, 31)), ("b", date(2015, 11, 1)), ("c", date(2015, 6, 1))]
    assert _rows(last, "account_id", "end_date") == [("b", date(2016, 1, 1)), ("c", None)]
    assert filters.won_opportunities(golden.opportunities, P).count() == 4
    assert filters.churn_opportunities(golden.opportunities, P).count() == 3
    assert _rows(cohorts.account_lifecycle(golden, P), "account_id", "churn_date", "active_subscriber", "churned_subscriber") == [
        ("a", None, True, False), ("b", date(2016, 1, 1), True, True), ("c", None, False, True), ("d", None, True, False)]


def test_products_and_details(golden):
    assert _rows(filters.web_projects(golden.projects, P), "project_id") == [("p1",), ("p3",), ("p4",)]
    assert _rows(filters.started_experiments(golden.experiments, P), "experiment_id") == [(1,), (2,), (3,), (6,), (7,)]
    cohort = reports.report_cohort(golden, P)
    pairs = detail.cohort_projects(cohort, golden.projects, P)
    assert _rows(pairs, "account_number", "project_id") == [("k1", "p1"), ("k2", "p3"), ("k2", "p3"), ("k3", "p4")]
    expected = [("k1", 1), ("k1", 2), ("k1", 3), *[("k2", 6)] * 4, ("k3", 7)]
    assert _rows(detail.experiment_detail(cohort, pairs, golden.experiments, P), "account_number", "experiment_id") == expected
    assert _rows(detail.owned_experiments(cohort, pairs, golden.experiments, P), "account_number", "experiment_id") == expected


def test_analyses(golden):
    assert _rows(insights.shared_account_keys(golden, P), "account_number", "cohort_rows", "accounts", "statuses") == [("k2", 2, 1, 2)]
    assert _rows(insights.churn_by_vertical(golden, P), "vertical", "active_accounts", "churned_accounts", "active_mrr") == [
        ("Software", 3, 2, Decimal(11236))]
    assert _rows(insights.feature_adoption_by_status(golden, P), "status", "accounts", "with_experiments", "conditional_users", "manual_users",
                 "multivariate_users", "multipage_users") == [("active", 3, 2, 1, 2, 1, 1), ("churn", 2, 2, 0, 1, 0, 0)]
    assert _rows(insights.unmatched_account_keys(golden, P), "account_id", "reason") == [("d", "no key")]
    assert _rows(insights.top_experimenting_accounts(golden, P), "rank", "account_number", "number_of_experiments") == [
        (1, "k2", 4), (2, "k1", 3), (3, "k3", 1)]
    assert insights.dormant_active_accounts(golden, P).count() == 0
    later = ReportParams(as_of=datetime(2017, 3, 1, 12))
    # The churned row that shares key k2 still has a recent experiment before its own end.
    assert _rows(insights.dormant_active_accounts(golden, later), "account_id") == [("a",)]


def test_churn_reasons_count_copies_once(spark):
    row = cancelled("a", date(2016, 2, 1), oid="o1")
    t = make_tables(spark, accounts=[account("a")], industries=industries(), opportunities=[row, row, cancelled("a", date(2016, 3, 1), oid="o2"), cancelled("x", None)])
    assert _rows(insights.churn_reason_mix(t, P), "vertical", "quarter", "churn_records", "accounts") == [
        ("Software", date(2016, 1, 1), 2, 1), (None, None, 1, 1)]


def test_retention(spark, golden):
    assert _rows(insights.retention_by_start_month(golden, P), "start_month", "accounts", "undated_churn", "measurable_6m", "retained_6m", "measurable_12m") == [
        (date(2015, 1, 1), 1, 0, 1, 1, 1), (date(2015, 11, 1), 1, 0, 0, 0, 0), (date(2015, 6, 1), 0, 1, 0, 0, 0)]
    curve = {}
    for r in insights.cohort_retention_curve(golden, P).orderBy("months_since_start").collect():
        curve.setdefault(r.cohort_month, []).append((r.accounts, r.undated_churn, r.retained, r.retention))
    assert curve == {
        date(2015, 1, 1): [(1, 0, 1, 1.0)] * 14, date(2015, 6, 1): [(0, 1, 0, None)] * 9,
        date(2015, 11, 1): [(1, 0, 1, 1.0)] * 3 + [(1, 0, 0, 0.0)],
    }
    # A churn before the start belongs to an earlier subscription.
    t = make_tables(spark, accounts=[account("e")], opportunities=[won("e", date(2015, 12, 5)), cancelled("e", date(2015, 1, 1))])
    assert {r.retained for r in insights.cohort_retention_curve(t, P).collect()} == {1}


def test_usage_before_churn(golden):
    rows = insights.usage_before_churn(golden, ReportParams(as_of=AS_OF)).collect()
    got = {(r.status, r.months_before_end): (r.accounts, r.experimenting_accounts, r.experiments, r.mean_experiments) for r in rows}
    # a created one experiment in each of the two last months, b one in the
    # third; b's churn came ten days after that one.  c has no churn date.
    want = {("active", n): (3, int(n <= 3), int(n <= 3), 1 / 3 if n <= 3 else 0.0) for n in range(1, 7)}
    want |= {("churn", n): (1, int(n == 1), int(n == 1), float(n == 1)) for n in range(1, 7)}
    assert len(rows) == 12 and got == want


def test_source_link_audit_of_empty_tables(spark):
    rows = insights.source_link_audit(make_tables(spark)).collect()
    assert len({r.link for r in rows}) == 11 and all(set(r[1:]) == {0} for r in rows)
