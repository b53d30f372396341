"""Declared schemas, report tables kept as runs, and snapshot replacement."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import jobs, scan_table
from cohortlens.sources.storage import RunTable
from cohortlens.sources.tables import SchemaMismatch, check_schema, SCHEMAS


def test_scan_reads_declared_schema(spark, data_dir):
    df = scan_table(spark, f"{data_dir}/sf0.001", "experiments")
    assert df.schema == SCHEMAS["experiments"]
    assert dict(df.dtypes)["created_gae"] == "timestamp_ntz"


def test_missing_or_mistyped_column_fails():
    declared = SCHEMAS["plans"]
    stored = T.StructType([f for f in declared.fields if f.name != "plan_code"])
    with pytest.raises(SchemaMismatch, match="missing column plan_code"):
        check_schema("plans", stored, declared)
    retyped = T.StructType([T.StructField("subscription_id", T.LongType())] + declared.fields[1:])
    with pytest.raises(SchemaMismatch, match="subscription_id is bigint"):
        check_schema("plans", retyped, declared)


def test_scan_fails_on_missing_column(spark):
    root = tempfile.mkdtemp(prefix="bad-")
    spark.createDataFrame([(1,)], "subscription_id int").write.parquet(f"{root}/plans.parquet")
    with pytest.raises(SchemaMismatch):
        scan_table(spark, root, "plans")


def test_rerun_replaces_its_part_only(spark):
    path = tempfile.mkdtemp(prefix="runs-") + "/t"
    table = RunTable(spark, path)
    table.write(spark.createDataFrame([(1, "x"), (1, "y")], "d int, v string"), "d=1")
    table.write(spark.createDataFrame([(2, "z")], "d int, v string"), "d=2")
    table.write(spark.createDataFrame([(1, "new")], "d int, v string"), "d=1")
    assert sorted(tuple(r) for r in table.read().select("d", "v").collect()) == [(1, "new"), (2, "z")]


def test_snapshot_rerun_replaces_only_its_date(spark, data_dir):
    loc = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="snap-") + "/snapshots"
    first = jobs.churn_report_snapshots(spark, loc, output=out)
    counts = {r.snapshot_date: r["count"] for r in first.groupBy("snapshot_date").count().collect()}
    again = jobs.churn_report_snapshots(spark, loc, times=jobs.SNAPSHOT_TIMES[:1], output=out)
    assert {r.snapshot_date: r["count"] for r in again.groupBy("snapshot_date").count().collect()} == counts
    assert sorted(counts) == [t.date() for t in jobs.SNAPSHOT_TIMES]


def test_empty_rerun_replaces_report(spark):
    path = tempfile.mkdtemp(prefix="runs-") + "/report"
    table = RunTable(spark, path)
    table.write(spark.createDataFrame([(1,)], "v int"))
    table.write(spark.createDataFrame([], "v int"))
    assert table.read().count() == 0


def test_empty_snapshot_replaces_the_old_one(spark):
    table = RunTable(spark, tempfile.mkdtemp(prefix="runs-") + "/t")
    table.write(spark.createDataFrame([(1, "x")], "d int, v string"), "d=1")
    table.write(spark.createDataFrame([(2, "z")], "d int, v string"), "d=2")
    table.write(spark.createDataFrame([], "d int, v string"), "d=1")
    assert [tuple(r) for r in table.read().collect()] == [(2, "z")]


def test_failed_rerun_leaves_the_old_report(spark):
    table = RunTable(spark, tempfile.mkdtemp(prefix="runs-") + "/t")
    table.write(spark.createDataFrame([(1,)], "v int"))
    with pytest.raises(Exception, match="made to fail"):
        table.write(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("int").alias("v")))
    assert [r.v for r in table.read().collect()] == [1]


@pytest.mark.parametrize("short_first", [True, False])
def test_scan_fails_if_any_file_lacks_a_column(spark, short_first):
    path = tempfile.mkdtemp(prefix="bad-") + "/plans.parquet"
    whole = spark.createDataFrame([(1, "p", "Plan")], SCHEMAS["plans"])
    for rows in (whole.drop("plan_code"), whole)[::1 if short_first else -1]:
        rows.write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column plan_code"):
        scan_table(spark, path.removesuffix("/plans.parquet"), "plans")
