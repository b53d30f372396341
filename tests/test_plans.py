"""Plan checks: the reports run on JVM expressions only, without cartesian
products, and all their counts come from one scan of the experiments."""

import re
from dataclasses import replace

from cohortlens import jobs, load_tables
from cohortlens.operators import usage
from cohortlens.operators.filters import web_projects
from cohortlens.operators.usage import started_in
from cohortlens.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_or_cartesian_nodes(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    p = jobs.default_params()
    for df in (reports.churn_report(t, p), reports.feature_usage_report(t, p)):
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
            assert node not in plan


def test_experiments_are_scanned_once(spark, data_dir, monkeypatch):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    p = jobs.default_params().resolve()
    def scans(params):
        reads = []
        counted = usage.started_in

        def count(*args):
            reads.append(args)
            return counted(*args)

        monkeypatch.setattr(usage, "started_in", count)
        plan = _plan(reports.churn_report(t, params))
        monkeypatch.setattr(usage, "started_in", counted)
        return len(reads) + len(re.findall(r"experiments\.parquet", plan))
    assert scans(p) == scans(replace(p, recency_buckets=12)) == 1


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    plan = _plan(started_in(t.experiments, web_projects(t.projects)))
    scan = [line for line in plan.splitlines() if "experiments.parquet" in line][0]
    assert re.search(r"PushedFilters: \[[^\]]*Not\(EqualTo\(status,Not started\)\)", scan)
    read = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    assert "experiment_name" not in read and "audiences" not in read
    web = _plan(jobs.web_projects(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(project_platforms,web\)", web)
