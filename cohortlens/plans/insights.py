"""Analyses built on the cohorts, the reports and the product tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import ReportParams
from cohortlens.functions.columns import account_key, tenure_months, whole_days
from cohortlens.operators.dates import first_won_date, last_churn_date
from cohortlens.operators.filters import churn_opportunities, started_experiments, web_projects
from cohortlens.operators.ranking import top_k
from cohortlens.operators.usage import bucket_columns, key_usage
from cohortlens.plans.cohorts import ACTIVE, CHURN, active_cohort_global, cohort_union
from cohortlens.plans.reports import churn_features, churn_report, report_cohort
from cohortlens.sources.tables import Tables

KEY = "account_number"


def churn_key_usage(t: Tables, params: ReportParams) -> DataFrame:
    """Usage metrics per distinct non-NULL key of the churn-report cohort."""
    params = params.resolve()
    return key_usage(report_cohort(t, params), t.projects, t.experiments, params)


def shared_account_keys(t: Tables, params: ReportParams) -> DataFrame:
    """Keys held by two or more churn-report cohort rows, which inflate the
    report's counts: rows, distinct accounts and distinct statuses per key."""
    cohort = cohort_union(t, params)
    return (
        cohort.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("cohort_rows"),
            F.countDistinct("account_id").alias("accounts"),
            F.countDistinct("status").alias("statuses"),
        )
        .filter(F.col("cohort_rows") >= 2)
    )


def churn_by_vertical(t: Tables, params: ReportParams) -> DataFrame:
    """Territory cohort sizes per vertical: active and churned accounts and the
    active accounts' rounded revenue."""
    cohort = cohort_union(t, params)
    active = F.col("status") == ACTIVE
    return cohort.groupBy("vertical").agg(
        F.countDistinct(F.when(active, F.col("account_id"))).alias("active_accounts"),
        F.countDistinct(F.when(F.col("status") == CHURN, F.col("account_id"))).alias("churned_accounts"),
        F.coalesce(F.sum(F.when(active, F.col("mrr"))), F.lit(0)).cast("decimal(25,0)").alias("active_mrr"),
    )


def feature_adoption_by_status(t: Tables, params: ReportParams) -> DataFrame:
    """How widely active versus churned territory accounts used experiments and
    their advanced features: distinct accounts per status with each metric
    above zero."""
    feats = churn_features(t, params)

    def users_of(metric: str) -> F.Column:
        return F.countDistinct(F.when(F.col(metric) > 0, F.col("account_id")))

    return feats.groupBy("status").agg(
        F.countDistinct("account_id").alias("accounts"),
        users_of("number_of_experiments").alias("with_experiments"),
        users_of("conditionally_activated_experiments").alias("conditional_users"),
        users_of("manually_activated_experiments").alias("manual_users"),
        users_of("multivariate_experiments").alias("multivariate_users"),
        users_of("multipage_experiments").alias("multipage_users"),
    )


def dormant_active_accounts(t: Tables, params: ReportParams) -> DataFrame:
    """Active territory accounts that have experimented but created nothing in
    the last six experiment months: an early churn signal."""
    params = params.resolve()
    report = churn_report(t, params)
    quiet = F.lit(True)
    for c in bucket_columns(params):
        quiet = quiet & (F.col(c) == 0)
    return (
        report.filter((F.col("status") == ACTIVE) & (F.col("number_of_experiments") > 0) & quiet)
        .select("account_id", "account_name", KEY, "number_of_experiments")
        .distinct()
    )


def unmatched_account_keys(t: Tables, params: ReportParams) -> DataFrame:
    """Active accounts whose key reaches no product data (NULL key, or no
    project under it in any platform or status), so their usage reads as zero."""
    cohort = active_cohort_global(t, params).select("account_id", KEY).distinct()
    # Distinct, since Spark cannot split the right side of an anti join.
    admins = t.projects.select("admin_account_id").filter(F.col("admin_account_id").isNotNull()).distinct()
    return cohort.join(admins, F.col(KEY) == F.col("admin_account_id"), "left_anti").select(
        "account_id", KEY,
        F.when(F.col(KEY).isNull(), F.lit("no key")).otherwise(F.lit("no product")).alias("reason"),
    )


def admin_projects(projects: DataFrame, params: ReportParams) -> DataFrame:
    """Distinct (admin_account_id, project_id) pairs of projects with an admin,
    and whether any row of the pair is a web project."""
    return (
        projects.filter(F.col("admin_account_id").isNotNull())
        .groupBy("admin_account_id", F.col("account_id").alias("project_id"))
        .agg(F.bool_or(F.coalesce(F.col("project_platforms") == params.web_platform, F.lit(False)))
             .alias("is_web"))
    )


def admin_usage_summary(t: Tables, params: ReportParams) -> DataFrame:
    """Product usage of every admin account, CRM-linked or self-serve:
    projects, web projects, experiments (any status, as stored), running
    experiments and the latest creation time.

    Experiments are aggregated per project before the join, so a project with
    a large share of all rows is combined map-side.
    """
    pairs = admin_projects(t.projects, params)
    per_project = t.experiments.groupBy(F.col("account_id").alias("project_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == params.running_status).alias("n_running"),
        F.max("created_gae").alias("last_created"),
    )
    rows = pairs.join(per_project, "project_id", "left")
    zero = F.lit(0).cast("bigint")
    return rows.groupBy("admin_account_id").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count_if(F.col("is_web")).alias("web_projects"),
        F.coalesce(F.sum("n"), zero).alias("experiments"),
        F.coalesce(F.sum("n_running"), zero).alias("running"),
        F.max("last_created").alias("last_created"),
    )


def experiment_monthly_activity(t: Tables, params: ReportParams) -> DataFrame:
    """Started experiments created per admin account and calendar month on web
    projects, over the whole history."""
    pairs = (
        web_projects(t.projects, params)
        .filter(F.col("admin_account_id").isNotNull())
        .select("admin_account_id", "project_id")
        .distinct()
    )
    per_month = (
        started_experiments(t.experiments, params)
        .filter(F.col("created_gae").isNotNull())
        .groupBy("project_id", F.trunc(F.to_date("created_gae"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.join(per_month, "project_id").groupBy("admin_account_id", "month").agg(
        F.sum("n").alias("experiments")
    )


def top_experimenting_accounts(t: Tables, params: ReportParams, k: int = 20) -> DataFrame:
    """The ``k`` churn-report keys with the most experiment rows, ties by key."""
    counts = churn_key_usage(t, params).select(KEY, "number_of_experiments")
    order = [F.col("number_of_experiments").desc(), F.col(KEY).asc()]
    return top_k(counts, order, k).select("rank", KEY, "number_of_experiments")


def distinct_experiments_approx(t: Tables, params: ReportParams, lg_config_k: int = 14) -> DataFrame:
    """Approximate number of distinct experiment ids per admin account.

    Each project is summarised by a mergeable HyperLogLog sketch (computed with
    partial aggregation), the sketches of an admin's projects are unioned, and
    the union is estimated.  With ``lg_config_k`` 14 the relative standard
    error is under 1%; small sets are counted exactly.
    """
    pairs = admin_projects(t.projects, params).select("admin_account_id", "project_id")
    sketches = t.experiments.groupBy(F.col("account_id").alias("project_id")).agg(
        F.hll_sketch_agg("experiment_id", lg_config_k).alias("sketch")
    )
    return (
        pairs.join(sketches, "project_id")
        .groupBy("admin_account_id")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("admin_account_id", F.hll_sketch_estimate("sketch").alias("distinct_experiments"))
    )


def churn_reason_mix(t: Tables, params: ReportParams) -> DataFrame:
    """Churn records per vertical, quarter of the close date, churn category
    and lost reason: how many records and how many distinct accounts.

    Each account's vertical comes from its industry; an account whose rows
    name two industries counts under both.  Undated records fall in a NULL
    quarter; accounts missing from ``accounts`` have a NULL vertical.  Copies
    of an opportunity count once.
    """
    verticals = (
        t.accounts.select("account_id", "industry_id").distinct()
        .join(t.industries, "industry_id", "left")
        .select("account_id", F.col("industry_name").alias("vertical"))
        .distinct()
    )
    churn = churn_opportunities(t.opportunities, params).dropDuplicates(["opportunity_id"]).select( "account_id", "churn_category", "lost_reason",
        F.trunc("close_date", "quarter").alias("quarter"),
    )
    return churn.join(verticals, "account_id", "left").groupBy(
        "vertical", "quarter", "churn_category", "lost_reason"
    ).agg(
        F.count(F.lit(1)).alias("churn_records"),
        F.countDistinct("account_id").alias("accounts"),
    )


def _start_and_churn(t: Tables, params: ReportParams) -> DataFrame:
    """Per account of ``accounts`` with a start date: ``start_date``,
    ``churn_date`` and whether its churn date is unknown (``undated``).

    A churn before the start belongs to an earlier subscription and does not
    count."""
    starts = first_won_date(t.opportunities, params).filter(F.col("start_date").isNotNull())
    ends = last_churn_date(t.opportunities, params).select(
        "account_id", F.to_date("end_date").alias("churn_date"), F.col("end_date").isNull().alias("undated")
    )
    known = t.accounts.select("account_id").distinct().join(starts, "account_id").join(ends, "account_id", "left")
    return known.select(
        "account_id", "start_date", F.when(F.col("churn_date") >= F.col("start_date"), F.col("churn_date")).alias("churn_date"),
        F.coalesce("undated", F.lit(False)).alias("undated"),
    )


def retention_by_start_month(t: Tables, params: ReportParams,
                             horizons: tuple[int, ...] = (6, 12, 24)) -> DataFrame:
    """Accounts still without a churn n months after their first won start, per
    start month.

    ``accounts`` counts the accounts whose history is dated and
    ``undated_churn`` those with a churn of unknown date, which no horizon
    counts.  An account is retained at n months when it has no churn after its
    start or a later one than the start plus n months; one whose start plus n
    months is after the report date is not yet measurable.
    """
    params = params.resolve()
    report_day = F.to_date(F.lit(params.as_of_text).cast("timestamp_ntz"))
    dated = ~F.col("undated")
    cols = []
    for n in horizons:
        horizon = F.add_months(F.col("start_date"), n)
        measurable = dated & (horizon <= report_day)
        kept = measurable & (F.col("churn_date").isNull() | (F.col("churn_date") > horizon))
        cols += [
            F.count_if(measurable).alias(f"measurable_{n}m"),
            F.count_if(kept).alias(f"retained_{n}m"),
        ]
    return _start_and_churn(t, params).groupBy(F.trunc("start_date", "month").alias("start_month")).agg(
        F.count_if(dated).alias("accounts"), F.count_if("undated").alias("undated_churn"), *cols
    )


def cohort_retention_curve(t: Tables, params: ReportParams) -> DataFrame:
    """Share of each start-month cohort still active after every whole number
    of months up to the report month.

    Accounts with a churn of unknown date are counted apart, as
    ``undated_churn``.  An account is retained at n months if it has no churn
    after its start or completed n months before it.
    """
    params = params.resolve()
    report_month = F.trunc(F.lit(params.as_of_text).cast("timestamp_ntz"), "month")
    tenure = tenure_months(F.col("start_date").cast("timestamp_ntz"), F.col("churn_date").cast("timestamp_ntz"))
    lived = _start_and_churn(t, params).select(
        F.trunc("start_date", "month").alias("cohort_month"), "undated", tenure.cast("int").alias("lived")
    )
    # One row per cohort and number of months lived: a few hundred months each.
    sums = lived.groupBy("cohort_month", "undated", "lived").agg(F.count(F.lit(1)).alias("n"))
    cohorts = sums.groupBy("cohort_month").agg(
        F.sum(F.when(F.col("undated"), 0).otherwise(F.col("n"))).alias("accounts"),
        F.sum(F.when(F.col("undated"), F.col("n")).otherwise(0)).alias("undated_churn"),
        F.collect_list(F.when(~F.col("undated") & F.col("lived").isNotNull(), F.struct("lived", "n"))).alias("churned"),
    )
    months = F.months_between(report_month, F.col("cohort_month")).cast("int")
    points = cohorts.filter(months >= 1).select("*", F.explode(F.sequence(F.lit(0), months - 1)).alias("months_since_start"))
    lost = F.aggregate(
        "churned", F.lit(0).cast("long"),
        lambda total, c: total + F.when(c["lived"] < F.col("months_since_start"), c["n"]).otherwise(0),
    )
    return points.withColumn("retained", F.col("accounts") - lost).select(
        "cohort_month", "months_since_start", "accounts", "undated_churn", "retained",
        F.when(F.col("accounts") > 0, F.col("retained") / F.col("accounts")).alias("retention"),
    )


def experiment_velocity_trend(t: Tables, params: ReportParams) -> DataFrame:
    """Started experiments per admin account and month, with the change against
    the calendar month before.

    A month without experiments has a row only right after one with some, and
    no row lies after the latest month of any admin account.
    """
    activity = experiment_monthly_activity(t, params)
    latest = activity.agg(F.max("month").alias("latest"))
    here = activity.select("admin_account_id", "month", "experiments", F.lit(0).cast("long").alias("previous"))
    after = activity.select("admin_account_id", F.add_months("month", 1).alias("month"), F.lit(0).cast("long"), "experiments")
    months = here.union(after).groupBy("admin_account_id", "month").agg(
        F.sum("experiments").alias("experiments"), F.sum("previous").alias("previous_experiments")
    )
    # The latest month is one row.
    return months.join(F.broadcast(latest), F.col("month") <= F.col("latest")).select(
        "admin_account_id", "month", "experiments", "previous_experiments",
        (F.col("experiments") - F.col("previous_experiments")).alias("change"),
    )


def crm_billing_reconciliation(t: Tables, params: ReportParams) -> DataFrame:
    """Accounts whose subscriber flag and billing state disagree, with the
    largest revenue among the account's rows."""
    paying = t.billing_customers.filter(F.col("current_subscription_state_id").isin(list(params.active_states)))
    billed = t.subscriptions.join(paying, F.col("account_code") == F.col("customer_id"), "left_semi").select("account_id").distinct()
    accounts = t.accounts.groupBy("account_id").agg(
        F.coalesce(F.max(F.col("recurly_subscriber") == params.subscriber_flag), F.lit(False)).alias("flagged"),
        F.max("monthly_recurring_revenue").alias("monthly_recurring_revenue"),
    )
    joined = accounts.join(billed.withColumn("billed", F.lit(True)), "account_id", "left")
    has_billing = F.coalesce("billed", F.lit(False))
    return joined.filter(F.col("flagged") != has_billing).select(
        "account_id", F.when(F.col("flagged"), "flagged, not billed").otherwise("billed, not flagged").alias("issue"),
        "monthly_recurring_revenue",
    )


def audience_conflicts(current: DataFrame) -> DataFrame:
    """Running experiments of one project that name the same audience, with the
    number of the others.  ``current`` holds each experiment's latest version."""
    targets = current.filter(F.col("status") == "Running").select(
        F.col("account_id").alias("project_id"),
        F.explode(F.array_distinct(F.regexp_extract_all("audiences", F.lit("[0-9]+"), 0))).alias("audience_id"), "experiment_id",
    )
    # Counted before the join, so a large project's rows combine map-side.
    shared = targets.groupBy("project_id", "audience_id").agg((F.count(F.lit(1)) - 1).alias("other_experiments")).filter("other_experiments > 0")
    return targets.join(
        shared.withColumnsRenamed({"project_id": "_project", "audience_id": "_audience"}),
        F.col("project_id").eqNullSafe(F.col("_project")) & (F.col("audience_id") == F.col("_audience")),
    ).select("project_id", "audience_id", "experiment_id", "other_experiments")


#: Links between the source tables: source column, then target column.
SOURCE_LINKS = (
    ("accounts.owner_id", "users.user_id"),
    ("accounts.industry_id", "industries.industry_id"),
    ("accounts.account_key", "billing_customers.customer_id"),
    ("accounts.account_key", "projects.admin_account_id"),
    ("team_members.account_id", "accounts.account_id"),
    ("team_members.user_id", "users.user_id"),
    ("subscriptions.account_id", "accounts.account_id"),
    ("subscriptions.account_code", "billing_customers.customer_id"),
    ("billing_customers.current_subscription_id", "plans.subscription_id"),
    ("opportunities.account_id", "accounts.account_id"),
    ("experiments.account_id", "projects.account_id"),
)


def source_link_audit(t: Tables) -> DataFrame:
    """How many rows each link between the source tables loses or multiplies:
    one row per link, also over empty tables.

    Every value is counted on both sides of its link in one grouping, so no
    tables are joined and a frequent value is combined before the shuffle.
    """
    def values(column: str, link: str, sides: tuple[int, int]) -> DataFrame:
        table, name = column.split(".")
        value = account_key() if name == "account_key" else F.col(name)
        return t.table(table).select(
            F.lit(link).alias("link"), value.cast("string").alias("value"),
            *[F.lit(n).cast("bigint").alias(side) for n, side in zip(sides, ("sources", "targets"))],
        )

    names = [f"{source} > {target}" for source, target in SOURCE_LINKS]
    every = t.spark.range(1).select(
        F.explode(F.array(*map(F.lit, names))).alias("link"), F.lit(None).cast("string").alias("value"),
        F.lit(0).cast("bigint").alias("sources"), F.lit(0).cast("bigint").alias("targets"),
    )
    sides = [values(column, name, side) for name, link in zip(names, SOURCE_LINKS)
             for column, side in zip(link, ((1, 0), (0, 1)))]
    counts = reduce(DataFrame.unionByName, sides, every).groupBy("link", "value").agg(
        F.sum("sources").alias("sources"), F.sum("targets").alias("targets")
    )
    known = F.col("value").isNotNull()
    lost = known & (F.col("targets") == 0) & (F.col("sources") > 0)
    return counts.groupBy("link").agg(
        F.sum("sources").alias("source_rows"),
        F.sum(F.when(~known, F.col("sources")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(lost, F.col("sources")).otherwise(0)).alias("unmatched_rows"),
        F.count_if(lost).alias("unmatched_values"),
        F.sum(F.when(known, F.col("sources") * F.col("targets")).otherwise(0)).alias("matched_pairs"),
    )


def usage_before_churn(t: Tables, params: ReportParams) -> DataFrame:
    """Experimenting in each of the months before the end date, churned against
    active territory accounts: does usage decline before accounts leave?

    A month has ``days_per_month`` whole days, counted back from the account's
    end date.  An account counts each of its experiments once a month, however
    many rows, projects or keys lead to it; accounts without a known end date
    are left out.
    """
    params = params.resolve()
    months = params.recency_buckets
    member = ["account_id", "status"]
    rows = report_cohort(t, params).filter(F.col("end_date").isNotNull())
    sizes = rows.groupBy("status").agg(F.countDistinct("account_id").alias("accounts"))
    keys = rows.select(*member, "end_date", KEY).distinct()
    owned = keys.join(
        web_projects(t.projects, params).select("admin_account_id", "project_id").distinct(),
        F.col(KEY) == F.col("admin_account_id"),
    ).select(*member, "end_date", "project_id").distinct()
    # Repeated rows go after the join, when only the cohort's are left.
    created = started_experiments(t.experiments, params).select("project_id", "experiment_id", "created_gae")
    month = F.ceil(whole_days("end_date", "created_gae") / F.lit(params.days_per_month)).cast("int")
    used = (
        created.join(owned, "project_id")
        .select(*member, "experiment_id", month.alias("months_before_end"))
        .filter(F.col("months_before_end").between(1, months) & F.col("experiment_id").isNotNull())
        .distinct()
        .groupBy("status", "months_before_end")
        .agg(F.countDistinct("account_id").alias("experimenting_accounts"), F.count(F.lit(1)).alias("experiments"))
    )
    grid = sizes.withColumn("months_before_end", F.explode(F.sequence(F.lit(1), F.lit(months))))
    zero = F.lit(0).cast("bigint")
    experiments = F.coalesce("experiments", zero)
    return grid.join(used, ["status", "months_before_end"], "left").select(
        "status", "months_before_end", "accounts",
        F.coalesce("experimenting_accounts", zero).alias("experimenting_accounts"),
        experiments.alias("experiments"), (experiments / F.col("accounts")).alias("mean_experiments"),
    )
