"""The streaming jobs: feature usage per admin, distinct experiments per
project and day, the current state and the status history of every experiment,
and alerts about admins that stopped experimenting."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.config import ReportParams
from cohortlens.operators.filters import started_experiments
from cohortlens.plans.activity import creation_days, idle_times, web_project_pairs
from cohortlens.plans.timeline import history_periods
from cohortlens.sources.storage import RunTable, materialize, shared_root
from cohortlens.sources.tables import SCHEMAS, scan_table
from cohortlens.streaming.batches import BatchTable
from cohortlens.streaming.sources import stream_table

EXPERIMENT_COLUMNS = (
    "experiment_id", "account_id", "experiment_name", "status", "activation_mode",
    "experiment_type", "created_gae", "last_modified", "condition_id", "audiences",
    "editor_compatibility_mode", "percentage_included",
)

#: Rows that a task sorts at once.
ROWS_PER_TASK = 200_000
#: Spark hands rows to up to so many tasks as it reads them.  For more tasks it
#: first sorts whole input splits in memory, which takes far more than larger tasks.
MOST_TASKS = 200

# Version of each stream's query and state layout.  A checkpoint only fits the
# query that wrote it, so a change to a stream's logic takes a new version
# (and with it fresh state) instead of failing on restart.
STATE_VERSIONS = {"feature_usage": 4, "daily_experiments": 3, "current_state": 3, "status_history": 1, "idle_admins": 1}


def state_folder(spark: SparkSession, job: str, location: str) -> str:
    """Folder of one streaming job's checkpoint and result table for one
    source location and state version."""
    tag = hashlib.sha1(location.encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/streams/{job}-v{STATE_VERSIONS[job]}/{tag}"


def feature_usage_counts(experiments: DataFrame, pairs: DataFrame,
                         params: ReportParams) -> DataFrame:
    """Started experiments on web projects counted per admin account, with the
    conditional, manual, multivariate and multipage counts.  Works on a
    stream (stateful aggregation) or a batch."""
    cond, manual = params.activation_modes
    mv, mp = params.experiment_types
    e = started_experiments(experiments, params).join(pairs, "project_id")
    return e.groupBy("admin_account_id").agg(
        F.count(F.lit(1)).alias("experiments"),
        F.count_if(F.col("activation_mode") == cond).alias("conditional"),
        F.count_if(F.col("activation_mode") == manual).alias("manual"),
        F.count_if(F.col("experiment_type") == mv).alias("multivariate"),
        F.count_if(F.col("experiment_type") == mp).alias("multipage"),
    )


def created_experiments(experiments: DataFrame) -> DataFrame:
    """Distinct (project_id, day, experiment_id) of experiments with a creation
    time."""
    return experiments.filter(F.col("created_gae").isNotNull()).select(
        F.col("account_id").alias("project_id"), F.to_date("created_gae").alias("day"), "experiment_id"
    ).distinct()


def daily_counts(created: DataFrame) -> DataFrame:
    """Created experiments per project and day."""
    return created.groupBy("project_id", "day").agg(F.count(F.lit(1)).alias("created"))


def by_experiment(rows: DataFrame) -> DataFrame:
    """``rows`` with each experiment in one partition of about
    ``ROWS_PER_TASK`` rows, so that more rows make more tasks, not larger ones,
    up to ``MOST_TASKS``."""
    tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    return rows.repartition(min(max(1, tasks), MOST_TASKS), "experiment_id")


def latest_versions(rows: DataFrame) -> DataFrame:
    """The row with the greatest ``last_modified`` per ``experiment_id``.

    Rows equal in both are copies, so the maximum of the (last_modified, row)
    record is the latest version.  Spark sorts the rows for such a maximum, so
    they are dealt out first: a sort of whole input splits takes far more memory.
    """
    others = [c for c in EXPERIMENT_COLUMNS if c not in ("experiment_id", "last_modified")]
    latest = by_experiment(rows.select(*EXPERIMENT_COLUMNS)).groupBy("experiment_id").agg(
        F.max(F.struct("last_modified", *others)).alias("_v")
    )
    return latest.select(
        "experiment_id", *[F.col(f"_v.{c}").alias(c) for c in EXPERIMENT_COLUMNS[1:]]
    ).select(*EXPERIMENT_COLUMNS)


def _keep_current(stream: DataFrame, folder: str, table, add: Callable[[DataFrame, int], None], wait: bool, mode: str = "append"):
    """Pass each micro-batch of ``stream`` to ``add``, which updates ``table``."""
    query = (
        stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(add)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
        return table
    return table, query


def run_feature_usage_stream(spark: SparkSession, location: str, params: ReportParams, *,
                             max_files_per_trigger: int | None = None,
                             folder: str | None = None, wait: bool = True):
    """Stream experiments from ``location`` and keep per-admin feature usage
    current.  Returns the result table (and the query when ``wait`` is off).

    Each micro-batch is first counted per project (partial counts combine
    before any shuffle, so a project with a large share of the rows is never a
    hot partition), then joined to the web-project pairs and counted per admin.
    """
    folder = folder or state_folder(spark, "feature_usage", location)
    pairs = materialize(web_project_pairs(scan_table(spark, location, "projects"), params))
    cond, manual = params.activation_modes
    mv, mp = params.experiment_types
    counted = ("experiments", "conditional", "manual", "multivariate", "multipage")

    def totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy("admin_account_id").agg(*[F.sum(c).alias(c) for c in counted])

    def changes(batch: DataFrame) -> DataFrame:
        per_project = started_experiments(batch, params).groupBy("project_id").agg(
            F.count(F.lit(1)).alias("experiments"),
            F.count_if(F.col("activation_mode") == cond).alias("conditional"),
            F.count_if(F.col("activation_mode") == manual).alias("manual"),
            F.count_if(F.col("experiment_type") == mv).alias("multivariate"),
            F.count_if(F.col("experiment_type") == mp).alias("multipage"),
        )
        return totals(per_project.join(pairs, "project_id"))

    schema = "admin_account_id string, " + ", ".join(f"{c} bigint" for c in counted)
    table = BatchTable(spark, f"{folder}/table", schema, totals)
    stream = stream_table(spark, location, "experiments", max_files_per_trigger)
    return _keep_current(stream, folder, table, lambda batch, i: table.add(changes(batch), i), wait)


def run_daily_experiments_stream(spark: SparkSession, location: str, *,
                                 max_files_per_trigger: int | None = None,
                                 folder: str | None = None, wait: bool = True):
    """Stream experiments and keep distinct created experiments per project
    and day current.  The table holds the distinct experiments, so late rows
    count whenever they arrive and the stream itself keeps no state."""
    folder = folder or state_folder(spark, "daily_experiments", location)
    table = BatchTable(spark, f"{folder}/table", "project_id string, day date, experiment_id bigint",
                       lambda rows: daily_counts(rows.distinct()))
    stream = stream_table(spark, location, "experiments", max_files_per_trigger)
    return _keep_current(stream, folder, table, lambda batch, i: table.add(created_experiments(batch), i), wait)


def run_current_state_stream(spark: SparkSession, location: str, *,
                             max_files_per_trigger: int | None = None,
                             folder: str | None = None, wait: bool = True):
    """Stream experiment rows and keep each experiment's latest version."""
    folder = folder or state_folder(spark, "current_state", location)
    declared = SCHEMAS["experiments"]
    schema = ", ".join(f"{c} {declared[c].dataType.simpleString()}" for c in EXPERIMENT_COLUMNS)
    table = BatchTable(spark, f"{folder}/table", schema, latest_versions)
    stream = stream_table(spark, location, "experiments", max_files_per_trigger)
    return _keep_current(stream, folder, table, lambda batch, i: table.add(latest_versions(batch), i), wait)


def newest_periods(rows: DataFrame) -> DataFrame:
    """The periods that rest on the most versions of their experiment."""
    known = F.max("known").over(Window.partitionBy("experiment_id"))
    newest = by_experiment(rows).withColumn("newest", known).filter(F.col("known") == F.col("newest"))
    return newest.drop("known", "newest").distinct()


def run_status_history_stream(spark: SparkSession, location: str, *,
                              max_files_per_trigger: int | None = None,
                              folder: str | None = None, wait: bool = True):
    """Stream experiment rows and keep the status history of every experiment.

    The stream's state holds the distinct versions of each experiment.  A batch
    rewrites the whole history of just those experiments that it has rows for,
    so a late version splits, lengthens or merges periods stored earlier.  As
    versions only ever join an experiment, the history with the most is the
    newest, whatever order the batches are read in.
    """
    folder = folder or state_folder(spark, "status_history", location)
    schema = "experiment_id bigint, status string, valid_from timestamp_ntz, valid_to timestamp_ntz, versions bigint, known int"
    table = BatchTable(spark, f"{folder}/table", schema, newest_periods)
    stream = stream_table(spark, location, "experiments", max_files_per_trigger)
    histories = stream.groupBy("experiment_id").agg(F.collect_set(F.struct("last_modified", "status")).alias("history"))

    return _keep_current(histories, folder, table, lambda changed, i: table.add(history_periods(changed), i), wait, mode="update")


def run_idle_admins_stream(spark: SparkSession, location: str, params: ReportParams, idle_days: int = 60, *,
                           max_files_per_trigger: int | None = None,
                           folder: str | None = None, wait: bool = True):
    """Stream experiments and keep the alerts about admins that created none for
    ``idle_days``.

    Each batch adds the days on which admins created experiments, then writes
    the alerts anew from all days so far.  A late row that fills a pause
    thereby withdraws its alert, and a replayed batch writes the same alerts.
    The clock is the latest ``last_modified`` that has arrived, kept in the rows
    without an admin.
    """
    folder = folder or state_folder(spark, "idle_admins", location)
    pairs = materialize(web_project_pairs(scan_table(spark, location, "projects"), params))
    schema = "admin_account_id string, day date, first timestamp_ntz, last timestamp_ntz"
    days = BatchTable(spark, f"{folder}/days", schema, lambda rows: rows.groupBy("admin_account_id", "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    ))
    alerts = RunTable(spark, f"{folder}/alerts", StructType.fromDDL("admin_account_id string, last_created timestamp_ntz, alert_at timestamp_ntz"))
    clock = [F.lit(None).cast("string").alias("admin_account_id"), F.lit(None).cast("date").alias("day")]

    def add(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.agg(F.min("last_modified").alias("first"), F.max("last_modified").alias("last")).select(*clock, "first", "last")
        days.add(creation_days(batch, pairs, params=params).unionByName(arrived), batch_id)
        known = days.read()
        now = known.filter("admin_account_id is null").first()["last"]
        idle = idle_times(known.filter("admin_account_id is not null"), idle_days)
        alerts.write(idle.filter(F.col("alert_at") <= F.lit(now).cast("timestamp_ntz")))

    stream = stream_table(spark, location, "experiments", max_files_per_trigger)
    return _keep_current(stream, folder, alerts, add, wait)
