"""Properties that hold on the stored tables."""

from pyspark.sql import functions as F

from cohortlens import jobs, load_tables
from cohortlens.plans import cohorts, reports
from cohortlens.sources.tables import tables_from_frames, TABLE_NAMES
from tests.helpers import bag


def _tables(spark, location, change=None):
    t = load_tables(spark, location)
    frames = {n: t.table(n) for n in TABLE_NAMES}
    if change:
        frames.update(change(frames))
    return tables_from_frames(spark, frames)


def test_row_order_and_partitions_do_not_matter(spark, data_dir):
    loc = f"{data_dir}/sf0.001"
    p = jobs.default_params()
    base = bag(reports.churn_report(_tables(spark, loc), p).collect())
    shuffled = _tables(spark, loc, lambda f: {n: f[n].repartition(5, F.rand(7)) for n in f})
    assert bag(reports.churn_report(shuffled, p).collect()) == base


def test_repeated_team_and_subscription_rows_do_not_change_cohorts(spark, data_dir):
    loc = f"{data_dir}/sf0.01"
    p = jobs.default_params()
    base = bag(cohorts.cohort_union(_tables(spark, loc), p).collect())
    doubled = _tables(spark, loc, lambda f: {
        "team_members": f["team_members"].unionByName(f["team_members"]),
        "subscriptions": f["subscriptions"].unionByName(f["subscriptions"]),
    })
    assert bag(cohorts.cohort_union(doubled, p).collect()) == base


def test_territory_cohort_is_within_global_cohort(spark, data_dir):
    loc = f"{data_dir}/sf0.01"
    p = jobs.default_params()
    t = _tables(spark, loc)
    assert cohorts.active_cohort(t, p).exceptAll(cohorts.active_cohort_global(t, p)).isEmpty()


def test_buckets_never_exceed_experiment_count(spark, data_dir):
    rows = jobs.churn_features(spark, f"{data_dir}/sf0.01").collect()
    assert rows
    for r in rows:
        total = sum(r[f"number_of_active_experiments_{n}"] for n in range(1, 7))
        assert total <= r.number_of_experiments


def test_session_time_zone_does_not_matter(spark, data_dir):
    loc = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append((bag(jobs.churn_features(spark, loc).collect()),
                            bag(jobs.experiment_detail(spark, loc).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert all(r == results[0] for r in results)
