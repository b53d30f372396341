"""The per-key metrics, computed from aggregates, against the same metrics
counted directly from the row-level detail joins, on made-up data with heavy
skew: one key owns a third of the web projects, one project holds a third of
the experiments, keys are shared by several cohort rows with different end
dates, and some projects sit under two keys."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cohortlens import ReportParams
from cohortlens.operators.detail import cohort_projects, experiment_detail, owned_experiments
from cohortlens.operators.usage import bucket_columns, key_usage
from tests.builders import experiment, make_tables, project

AS_OF = datetime(2016, 7, 1, 12)


def _data(spark, churn_days=None):
    rnd = random.Random(11)
    keys = [f"k{i}" for i in range(12)]
    projects = []
    for i in range(90):
        admin = "k0" if i % 3 == 0 else rnd.choice(keys)
        platform = "web" if i == 0 else rnd.choice(["web", "web", "web", "ios", "web,ios"])
        projects.append(project(f"p{i}", admin, platform, rev=rnd.randint(0, 50),
                                size=rnd.choice([None, rnd.randint(1, 999)]),
                                status=rnd.choice(["Active", "Archived"]),
                                usage=rnd.choice([None, rnd.randint(0, 100)])))
    # Projects under a second key, and repeated project rows.
    projects += [project("p1", "k5"), project("p2", "k0"), projects[4], projects[4]]
    experiments = []
    for j in range(1500):
        pid = "p0" if j % 3 == 0 else f"p{rnd.randint(0, 95)}"
        created = AS_OF - timedelta(days=rnd.randint(-5, 400), hours=rnd.randint(0, 23))
        experiments.append(experiment(
            rnd.choice([None] + [j] * 20), pid, rnd.choice([None] + [created] * 30),
            status=rnd.choice([None, "Running", "running", "Paused", "Not started"]),
            mode=rnd.choice([None, "conditional", "manual", "immediate"]),
            kind=rnd.choice([None, "multivariate", "multipage", "ab"])))
    churn_days = churn_days or [datetime(2016, 1, 1), datetime(2015, 11, 20), None]
    # Rows on a bucket edge of k0's churn end date: 31 whole days before it
    # when counted to the microsecond, 32 by calendar date.
    edge = churn_days[0] - timedelta(days=32) + timedelta(hours=1)
    experiments += [experiment(5000 + i, "p0", edge) for i in range(5)]
    t = make_tables(spark, projects=projects, experiments=experiments)
    cohort_rows = []
    for n, k in enumerate(keys + ["k0", "k0", "k3", None]):
        cohort_rows.append((f"a{n}", "active", k, AS_OF))
        if n % 2 == 0:
            cohort_rows.append((f"a{n}", "churn", k, churn_days[n % 3]))
    cohort = spark.createDataFrame(
        cohort_rows, "account_id string, status string, account_number string, end_date timestamp_ntz")
    return t, cohort


def test_metrics_match_row_level_counts(spark):
    _check(spark, *_data(spark))


def test_metrics_match_with_end_dates_at_any_time(spark):
    odd_times = [datetime(2016, 1, 1, 6, 30, 15), datetime(2015, 11, 20, 23, 59, 59, 5), None]
    _check(spark, *_data(spark, odd_times))


def _check(spark, t, cohort):
    params = ReportParams(as_of=AS_OF)
    got = {r.account_number: r.asDict() for r in
           key_usage(cohort, t.projects, t.experiments, params).collect()}

    cp = cohort_projects(cohort, t.projects, params)
    detail = experiment_detail(cohort, cp, t.experiments, params)
    owned = owned_experiments(cohort, cp, t.experiments, params)
    keys = cohort.filter(F.col("account_number").isNotNull()).select("account_number").distinct()
    project_side = cp.groupBy("account_number").agg(
        F.count(F.lit(1)).alias("number_of_web_projects"),
        F.count_if(F.col("project_status") == "Active").alias("number_of_active_web_projects"),
        F.max("snippet_revision").alias("max_snippet_revisions"),
        F.max("js_file_size").alias("max_js_size"),
        F.sum("usage_cumulative").alias("usage_cumulative"),
    )
    detail_side = detail.groupBy("account_number").agg(
        F.count_if(F.col("status") == "Running").alias("number_of_active_experiments"),
        F.count_if(F.col("activation_mode") == "conditional").alias("conditionally_activated_experiments"),
        F.count_if(F.col("activation_mode") == "manual").alias("manually_activated_experiments"),
        F.count_if(F.col("experiment_type") == "multivariate").alias("multivariate_experiments"),
        F.count_if(F.col("experiment_type") == "multipage").alias("multipage_experiments"),
        *[F.count_if(F.col("experiment_id").isNotNull() & (F.col("age_in_months") > n - 1)
                     & (F.col("age_in_months") <= n)).alias(c)
          for n, c in enumerate(bucket_columns(params), start=1)],
    )
    owned_side = owned.groupBy("account_number").agg(F.count(F.lit(1)).alias("number_of_experiments"))
    want = keys.join(project_side, "account_number", "left").join(
        detail_side, "account_number", "left").join(owned_side, "account_number", "left")
    counts = [c for c in want.columns if c not in ("account_number", "max_snippet_revisions",
                                                   "max_js_size", "usage_cumulative")]
    want = want.fillna(0, subset=counts)
    expected = {r.account_number: r.asDict() for r in want.collect()}
    assert set(got) == set(expected)
    for k in expected:
        assert {c: got[k][c] for c in expected[k]} == expected[k], k
    assert got["k0"]["number_of_experiments"] > 0
