"""Checks that explain the reports: who is in them, which rows their filters
miss by a letter's case, and what share of visitors experiments take."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import ReportParams
from cohortlens.operators.filters import external_customers, premium_plans
from cohortlens.plans.cohorts import cohort_union
from cohortlens.plans.membership import active_subscribers, churned_subscribers, territory_accounts
from cohortlens.sources.tables import Tables

TESTS = ("subscribed", "premium_plan", "external", "in_territory", "reported")


def report_eligibility(t: Tables, params: ReportParams) -> DataFrame:
    """Which of the churn report's tests each account passes, and whether it is
    reported.  The tests' results are united and grouped once by account."""
    params = params.resolve()
    passed = [
        ("subscribed", active_subscribers(t, params)), ("subscribed", churned_subscribers(t, params)),
        ("premium_plan", premium_plans(t.accounts, params)), ("external", external_customers(t.accounts, params)),
        ("in_territory", territory_accounts(t, params)), ("reported", cohort_union(t, params)), ("known", t.accounts),
    ]
    rows = reduce(DataFrame.unionByName, [rows.select("account_id", F.lit(test).alias("test")) for test, rows in passed])
    flags = rows.groupBy("account_id").agg(*(F.bool_or(F.col("test") == test).alias(test) for test in (*TESTS, "known")))
    return flags.filter("known").select("account_id", *TESTS)


def expected_values(params: ReportParams) -> dict[str, dict[str, tuple[str, ...]]]:
    """The values that the reports compare columns with, by table and column."""
    return {
        "accounts": {"region": (params.region,), "recurly_subscriber": (params.subscriber_flag,), "recurly_plan_code": (params.null_plan_code,)},
        "team_members": {"team_member_role": (params.manager_role,)},
        "opportunities": {
            "stage_name": (params.won_stage, params.lost_stage, params.cancelled_stage), "opportunity_type": (params.won_opportunity_type,),
            "bookings_type": (params.won_bookings_type,), "lost_reason": (params.excluded_lost_reason,), "churn_category": (params.excluded_churn_category,),
        },
        "projects": {"project_platforms": (params.web_platform,)},
        "experiments": {
            "status": (params.draft_status, params.running_status), "activation_mode": params.activation_modes, "experiment_type": params.experiment_types,
        },
    }


def filter_near_misses(t: Tables, params: ReportParams) -> DataFrame:
    """Stored values that differ from an expected one only in the case of A-Z or
    in white space at the ends, and how many rows hold them.  Each table is read
    once, and only near misses leave the scan."""
    found = []
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    for table, columns in expected_values(params).items():
        tests = [
            F.when(
                (F.translate(F.trim(F.col(column), F.lit(" \t\r\n")), capitals, small) == value.lower()) & (F.col(column) != value),
                F.struct(F.lit(f"{table}.{column}").alias("source_column"), F.lit(value).alias("expected"), F.col(column).alias("stored")),
            )
            for column, values in columns.items() for value in values
        ]
        found.append(t.table(table).select(F.explode(F.array_compact(F.array(*tests))).alias("miss")).select("miss.*"))
    return reduce(DataFrame.unionByName, found).groupBy("source_column", "expected", "stored").agg(F.count(F.lit(1)).alias("stored_rows"))


def experiment_reach(current: DataFrame, params: ReportParams) -> DataFrame:
    """The share of visitors that each running experiment takes, for each of its
    audiences; without audiences, for all visitors of the project.  Takes the
    current state of the experiments."""
    ids = F.array_distinct(F.regexp_extract_all(F.coalesce("audiences", F.lit("")), F.lit("([0-9]+)")))
    running = current.filter(F.col("status") == params.running_status)
    return running.select(
        F.col("account_id").alias("project_id"), F.explode_outer(ids).alias("audience_id"), "experiment_id",
        (F.col("percentage_included") / 10000).alias("share"),
    )
