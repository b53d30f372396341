"""Streaming jobs: the experiment feed split into ordered files arrives over
several micro-batches, the query fails twice and restarts from its checkpoint, and the result equals the batch computation: no row lost or
counted twice, late rows included."""

import re
import tempfile
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from pyspark.sql import functions as F

from cohortlens import jobs, load_tables
from cohortlens.sources.tables import table_path
from cohortlens.streaming import jobs as streams
from cohortlens.plans import activity, timeline
from cohortlens.streaming.batches import BatchTable
from tests.builders import experiment, make_tables, project
from tests.helpers import bag


def _feed(spark, data_dir, parts=4):
    """A copy of sf0.001 whose experiments are split into ``parts`` files in
    stored order, plus the folder for the stream's state."""
    src = f"{data_dir}/sf0.001"
    root = tempfile.mkdtemp(prefix="feed-")
    loc = f"{root}/tables"
    for name in ("projects",):
        spark.read.parquet(table_path(src, name)).write.parquet(table_path(loc, name))
    e = spark.read.parquet(table_path(src, "experiments")).withColumn("_i", F.monotonically_increasing_id())
    n = e.count()
    out = table_path(loc, "experiments")
    for k in range(parts):
        chunk = e.filter((F.col("_i") >= k * n // parts) & (F.col("_i") < (k + 1) * n // parts))
        chunk.drop("_i").coalesce(1).write.mode("append").parquet(out)
    return loc, f"{root}/state"


def _restarted(run, spark, loc, state, monkeypatch):
    """Run the stream with a failure in the third batch before the table is
    written and, after a restart, one right after, before the stream notes the
    batch as done."""
    add, calls = BatchTable.add, []

    def failing(after):
        def broken(table, rows, batch_id):
            if batch_id == 2 and not after:
                raise RuntimeError("made to fail")
            add(table, rows, batch_id)
            calls.append(batch_id)
            if batch_id == 2:
                raise RuntimeError("made to fail")
        return broken

    for after in (False, True):
        monkeypatch.setattr(BatchTable, "add", failing(after))
        with pytest.raises(StreamingQueryException):
            run(spark, loc, max_files_per_trigger=1, folder=state)
    assert calls == [0, 1, 2]
    monkeypatch.setattr(BatchTable, "add", add)
    return run(spark, loc, max_files_per_trigger=1, folder=state).read()


def test_feature_usage_stream_restarts_exactly(spark, data_dir, monkeypatch):
    loc, state = _feed(spark, data_dir)
    p = jobs.default_params()
    run = lambda s, l, **kw: streams.run_feature_usage_stream(s, l, p, **kw)
    got = _restarted(run, spark, loc, state, monkeypatch)
    t = load_tables(spark, loc)
    pairs = activity.web_project_pairs(t.projects, p)
    want = streams.feature_usage_counts(t.experiments, pairs, p)
    assert bag(got.select(*want.columns).collect()) == bag(want.collect())


def test_daily_experiments_stream_restarts_exactly(spark, data_dir, monkeypatch):
    loc, state = _feed(spark, data_dir)
    got = _restarted(streams.run_daily_experiments_stream, spark, loc, state, monkeypatch)
    e = load_tables(spark, loc).experiments
    want = (e.filter(F.col("created_gae").isNotNull())
            .groupBy(F.col("account_id").alias("project_id"), F.to_date("created_gae").alias("day"))
            .agg(F.countDistinct("experiment_id").alias("created")))
    assert bag(got.select(*want.columns).collect()) == bag(want.collect())


def test_current_state_is_order_independent(spark, data_dir, monkeypatch):
    loc, state = _feed(spark, data_dir)
    got = _restarted(streams.run_current_state_stream, spark, loc, state, monkeypatch)
    e = load_tables(spark, loc).experiments
    want = streams.latest_versions(e.orderBy(F.rand(3)))
    assert bag(got.select(*want.columns).collect()) == bag(want.collect())
    assert got.count() == e.select("experiment_id").distinct().count()


def test_more_rows_make_more_tasks_not_larger_ones(spark, monkeypatch):
    """Neither table sorts its rows before they are dealt to tasks by experiment."""
    monkeypatch.setattr(streams, "ROWS_PER_TASK", 50)
    made_up = make_tables(spark, experiments=[experiment(i, "p", None) for i in range(340)]).experiments
    periods = made_up.selectExpr("experiment_id", "status", "last_modified AS valid_from", "1 AS known")
    for newest in (streams.latest_versions(made_up), streams.newest_periods(periods)):
        above, dealt, below = newest._jdf.queryExecution().executedPlan().toString().partition("Exchange hashpartitioning(experiment_id")
        assert re.match(r"#\d+L?, 7\)", below) and "Sort" in above and "Sort" not in below and "Exchange" not in above + below
        assert newest.count() == 340


def test_rows_are_dealt_to_few_enough_tasks_to_be_written_unsorted(spark, monkeypatch):
    monkeypatch.setattr(streams, "ROWS_PER_TASK", 1)
    made_up = make_tables(spark, experiments=[experiment(i, "p", None) for i in range(340)]).experiments
    assert streams.by_experiment(made_up).rdd.getNumPartitions() == 200


def _sums(spark):
    return BatchTable(spark, tempfile.mkdtemp(prefix="add-") + "/t", "k string, n bigint",
                       lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))


def test_replayed_batch_is_added_once(spark):
    table = _sums(spark)
    assert table.read().count() == 0
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    table.add(rows, 0)
    table.add(rows, 0)
    table.add(spark.createDataFrame([("a", 5)], "k string, n bigint"), 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 6), ("b", 2)]


def test_a_batch_writes_only_its_own_rows(spark):
    table = _sums(spark)
    runs = [set()]
    for i in range(5):
        table.add(spark.createDataFrame([(f"k{i % 3}", 1)], "k string, n bigint"), i)
        runs.append(set(table.changes.runs()))
    assert all(old < new and len(new - old) == 1 for old, new in zip(runs, runs[1:]))
    assert sum(r.n for r in table.read().collect()) == 5


def test_status_history_restarts_exactly(spark, data_dir, monkeypatch):
    loc, state = _feed(spark, data_dir)
    got = _restarted(streams.run_status_history_stream, spark, loc, state, monkeypatch)
    versions = timeline.experiment_versions(load_tables(spark, loc).experiments)
    want = timeline.status_periods(versions)
    assert bag(got.select(*want.columns).collect()) == bag(want.collect())


def test_idle_alerts_restart_exactly(spark, data_dir, monkeypatch):
    loc, state = _feed(spark, data_dir)
    p = jobs.default_params()
    run = lambda s, l, **kw: streams.run_idle_admins_stream(s, l, p, **kw)
    got = _restarted(run, spark, loc, state, monkeypatch)
    t = load_tables(spark, loc)
    synced = t.experiments.agg(F.max("last_modified")).first()[0]
    days = activity.creation_days(t.experiments, activity.web_project_pairs(t.projects))
    want = activity.idle_times(days).filter(F.col("alert_at") <= F.lit(synced).cast("timestamp_ntz"))
    assert want.count() and bag(got.select(*want.columns).collect()) == bag(want.collect())


def _in_batches(spark, run, batches, schema_of, projects=None):
    """The table after a stream over made-up experiments, one file a batch."""
    root = tempfile.mkdtemp(prefix="made-up-")
    table = make_tables(spark, projects=projects or [])
    table.projects.write.parquet(table_path(root, "projects"))
    for rows in batches:
        make_tables(spark, experiments=rows).experiments.coalesce(1).write.mode("append").parquet(table_path(root, "experiments"))
        result = run(spark, root, folder=f"{root}/state").read()
    return sorted((tuple(r) for r in result.select(*schema_of).collect()), key=str)


def test_late_versions_correct_stored_periods(spark):
    """Made-up versions in several orders; each run of the stream is a restart."""
    day = lambda n: datetime(2016, 1, n)
    version = lambda n, status: experiment(1, "p", day(1), status) | {"last_modified": day(n)}
    a, b, c, d, e = version(1, "Running"), version(2, "Paused"), version(3, "Running"), version(4, "Running"), version(5, None)
    columns = ["experiment_id", "status", "valid_from", "valid_to", "versions"]
    want = [(1, "Paused", day(2), day(3), 1), (1, "Running", day(1), day(2), 1), (1, "Running", day(3), day(5), 2), (1, None, day(5), None, 1)]
    for batches in ([[a, c, d], [b], [e, e]], [[e], [d, b], [a, c], [b]], [[d], [c], [b], [a, e]]):
        assert _in_batches(spark, streams.run_status_history_stream, batches, columns) == sorted(want, key=str)


def test_late_creation_withdraws_an_alert(spark):
    created = lambda i, month, day=1: experiment(i, "p", datetime(2016, month, day))
    run = lambda s, l, **kw: streams.run_idle_admins_stream(s, l, jobs.default_params(), **kw)
    columns, projects = ["admin_account_id", "last_created", "alert_at"], [project("p", "admin")]
    first = [[created(1, 1)], [created(2, 6)]]
    assert _in_batches(spark, run, first, columns, projects) == [("admin", datetime(2016, 1, 1), datetime(2016, 3, 1))]
    late = [*first, [created(3, 2, 20)], [created(4, 4, 10), created(5, 2, 25)]]
    assert _in_batches(spark, run, late, columns, projects) == []
