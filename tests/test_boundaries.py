"""Boundary cases of the operators, on rows built by the tests."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cohortlens import ReportParams
from cohortlens.functions import columns as C
from cohortlens.operators import filters
from cohortlens.plans import cohorts, membership, reports
from cohortlens.operators.usage import key_usage
from tests.builders import (OVERRIDE_OWNER, TERRITORY_ROLE, account, cancelled, experiment,
                            industries, make_tables, plans, project, users, won)

P = ReportParams(as_of=datetime(2016, 3, 1, 12))


def _ids(df, col="account_id"):
    return sorted(r[col] for r in df.collect())


def test_null_subscription_id_keeps_subscriber_active(spark):
    t = make_tables(spark, accounts=[account("a"), account("b", recurly_subscriber="y")],
                    subscriptions=[dict(subscription_id=None, account_id="a", account_code="x"),
                                   dict(subscription_id=None, account_id="b", account_code="x")],
                    users=users(), plans=plans(5), industries=industries())
    assert _ids(membership.active_subscribers(t, P)) == ["a"]


def test_plan_missing_from_plans_is_not_active(spark):
    t = make_tables(spark, accounts=[account("a", recurly_subscriber="N")],
                    subscriptions=[dict(subscription_id="s", account_id="a", account_code="c")],
                    billing_customers=[dict(customer_id="c", current_subscription_id=7,
                                            current_subscription_state_id=1,
                                            created_at=datetime(2015, 1, 1))],
                    users=users(), plans=plans(5), industries=industries())
    assert _ids(membership.active_subscribers(t, P)) == []


def test_premium_plan_patterns(spark):
    codes = [None, "null", "x_d1m", "Enterprise", "x_dm", "x-d1-m", "ENTERPRISE", "", "Platinum "]
    t = make_tables(spark, accounts=[account(str(i), recurly_plan_code=c) for i, c in enumerate(codes)])
    kept = {codes[int(i)] for i in _ids(filters.premium_plans(t.accounts))}
    assert kept == {None, "null", "x_d1m", "Enterprise", "Platinum "}


def test_external_customer_patterns(spark):
    kinds = [None, "INTERNAL", "Internal", "Solution Partner", "direct", "Reseller"]
    t = make_tables(spark, accounts=[account(str(i), customer_type=k) for i, k in enumerate(kinds)])
    kept = {kinds[int(i)] for i in _ids(filters.external_customers(t.accounts))}
    assert kept == {None, "INTERNAL", "direct", "Reseller"}


def _territory(spark, owner, seats, region="EMEA"):
    t = make_tables(spark, accounts=[account("a", owner_id=owner, region=region)],
                    users=users() + [dict(user_id="u-owner-territory", user_name="T",
                                          user_role_id=TERRITORY_ROLE, is_active=True)],
                    team_members=[dict(team_member_id=f"t{i}", account_id="a", user_id=u,
                                       team_member_role=r) for i, (u, r) in enumerate(seats)])
    return _ids(membership.territory_accounts(t, P))


def test_territory_rules(spark):
    csm = "Customer Success Manager"
    # Owner with a territory role but no success-manager seat.
    assert _territory(spark, "u-owner-territory", []) == []
    # Territory member and success manager are different seats, owner has neither.
    assert _territory(spark, "u-plain", [("u-territory", "Sales"), ("u-plain", csm)]) == []
    # Owner in a territory role with a success-manager seat.
    assert _territory(spark, "u-owner-territory", [("u-plain", csm)]) == ["a"]
    # Success-manager seat held by a territory member.
    assert _territory(spark, "u-plain", [("u-territory", csm)]) == ["a"]
    # The override owner in the region, and not outside it.
    assert _territory(spark, OVERRIDE_OWNER, []) == ["a"]
    assert _territory(spark, OVERRIDE_OWNER, [], region="EMEA ") == []
    assert _territory(spark, "u-plain", [("u-territory", csm.lower())]) == []


def test_churn_opportunity_rules(spark):
    opps = [
        dict(opportunity_id="1", account_id="a", stage_name="Closed Lost", opportunity_type="Renewal",
             lost_reason=None, churn_category="Full churn"),
        dict(opportunity_id="2", account_id="a", stage_name="Cancelled", lost_reason=None),
        dict(opportunity_id="3", account_id="a", stage_name="Closed Lost", opportunity_type="Auto-Renewal",
             lost_reason="duplicate", churn_category="Full churn"),
        dict(opportunity_id="4", account_id="a", stage_name="Closed Lost", opportunity_type="Renewal",
             lost_reason="Price", churn_category="Gap churn"),
    ]
    t = make_tables(spark, opportunities=opps)
    assert _ids(filters.churn_opportunities(t.opportunities), "opportunity_id") == ["2", "3"]


def _col(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_mrr_label(spark):
    got = _col(spark, C.mrr_label(F.round(F.col("m"), 0)),
               [(Decimal(x),) for x in ("10000.4", "10000.5", "-42", "0", "1234.5", "-1000000")]
               + [(None,)], "m decimal(18,4)")
    assert got == ["  10000", "11000", "    -42", "      0", "   1235", "-######", None]


def test_tenure_months(spark):
    pairs = [
        (datetime(2015, 1, 31), datetime(2015, 2, 28), 0),
        (datetime(2015, 12, 30, 6), datetime(2016, 3, 1), 2),
        (datetime(2015, 11, 1), datetime(2016, 1, 1), 2),
        (datetime(2015, 1, 31), datetime(2016, 3, 1, 12), 13),
        (datetime(2016, 3, 1), datetime(2015, 12, 30, 6), -2),
        (None, datetime(2016, 1, 1), None),
        (datetime(2016, 1, 1), None, None),
    ]
    got = _col(spark, C.tenure_months(F.col("s"), F.col("e")), [(s, e) for s, e, _ in pairs],
               "s timestamp_ntz, e timestamp_ntz")
    assert got == [want for _, _, want in pairs]


def test_per_month_rate(spark):
    got = _col(spark, C.per_month_rate(F.col("n"), F.col("m")),
               [(5, 2), (7, 2), (5, -2), (5, 0), (5, None)], "n bigint, m bigint")
    assert got == [2, 4, -2, 0, 0]


def test_top_code(spark):
    assert _col(spark, C.top_code(F.col("x"), 20), [(20,), (21,), (500,), (None,)], "x bigint") == [
        20, 21, 21, None]


def test_recency_bucket_edges(spark):
    end = datetime(2016, 7, 1, 12)
    ages = [-1, 0, 1, 31, 32, 186, 187]
    t = make_tables(
        spark,
        projects=[project("p", "k")],
        experiments=[experiment(i + 1, "p", datetime(2016, 7, 1, 12) - __import__("datetime").timedelta(days=d))
                     for i, d in enumerate(ages)]
        + [experiment(None, "p", datetime(2016, 6, 20))],
    )
    cohort = spark.createDataFrame([("k", end)], "account_number string, end_date timestamp_ntz")
    row = key_usage(cohort, t.projects, t.experiments, P.at(end)).collect()[0]
    buckets = [row[f"number_of_active_experiments_{n}"] for n in range(1, 7)]
    assert buckets == [2, 1, 0, 0, 0, 1]
    assert row.number_of_experiments == 8


def test_shared_project_counts_for_both_keys(spark):
    t = make_tables(
        spark,
        projects=[project("p", "k1"), project("p", "k2")],
        experiments=[experiment(1, "p", datetime(2016, 1, 1), mode="manual")],
    )
    end = datetime(2016, 7, 1, 12)
    cohort = spark.createDataFrame([("k1", end), ("k2", end)], "account_number string, end_date timestamp_ntz")
    rows = {r.account_number: (r.number_of_experiments, r.manually_activated_experiments)
            for r in key_usage(cohort, t.projects, t.experiments, P.at(end), histogram=False).collect()}
    assert rows == {"k1": (2, 1), "k2": (2, 1)}


def test_billing_records_repeat_report_rows(spark):
    t = make_tables(
        spark, accounts=[account("a", account_number="k")], users=users(), plans=plans(5),
        industries=industries(),
        billing_customers=[dict(customer_id="k", current_subscription_id=1,
                                current_subscription_state_id=3, created_at=datetime(2015, 1, i))
                           for i in (1, 2)],
        opportunities=[won("a", date(2015, 1, 1))],
    )
    rows = reports.churn_report(t, P).collect()
    assert len(rows) == 2 and rows[0] == rows[1]


def test_last_churn_date_undated_wins(spark):
    t = make_tables(spark, opportunities=[cancelled("a", date(2015, 9, 1)), cancelled("a", None, "n"),
                                          cancelled("b", date(2015, 9, 1)), cancelled("b", date(2016, 1, 2), "m")])
    from cohortlens.operators.dates import last_churn_date
    got = {r.account_id: r.end_date for r in last_churn_date(t.opportunities).collect()}
    assert got == {"a": None, "b": date(2016, 1, 2)}


def test_cohort_rows_distinct_over_nine_columns(spark):
    rows = [account("a"), account("a"), account("a", monthly_recurring_revenue=Decimal("7"))]
    t = make_tables(spark, accounts=rows, users=users(), plans=plans(5), industries=industries())
    assert len(cohorts.active_cohort(t, P).collect()) == 2


def test_union_cohorts_keeps_one_row_per_status(spark):
    from cohortlens.operators.shape import union_cohorts
    a = spark.createDataFrame([("x", "active", datetime(2016, 7, 1, 12))] * 2,
                              "account_id string, status string, end_date timestamp_ntz")
    c = spark.createDataFrame([("x", "churn", date(2016, 1, 1))],
                              "account_id string, status string, end_date date")
    rows = sorted((r.status, r.end_date) for r in union_cohorts(a, c).collect())
    assert rows == [("active", datetime(2016, 7, 1, 12)), ("churn", datetime(2016, 1, 1))]


def test_placeholders_and_record_keep_positions(spark):
    from cohortlens.operators.shape import cohort_record, placeholder_columns
    df = spark.createDataFrame([("a", "k", 3)], "account_id string, account_number string, n int")
    out = placeholder_columns(cohort_record(df, ["account_id", "account_number"]), {"n": "p"})
    assert out.columns == ["account_id", "account_number", "n", "p"]
    row = out.collect()[0]
    assert tuple(row.account_number) == ("a", "k") and row.p == 1
