"""Run one job from the command line.

    python -m cohortlens churn_report /data/tables --as-of "2016-07-01 12:00:00"
    spark-submit --py-files cohortlens.zip cohortlens/__main__.py feature_usage_report /data/tables --output /data/out/usage

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (including ``spark.checkpoint.dir``) come from the submit command.
With ``--output`` the result is written as a new run of the table at
that folder; otherwise the row count is printed.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from pyspark.sql import SparkSession

from cohortlens import jobs
from cohortlens.sources.storage import RunTable


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "location"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("location", help="folder holding <table>.parquet for each source table")
    parser.add_argument("--as-of", help="report time, 'YYYY-MM-DD HH:MM:SS' (default: the jobs' report time)")
    parser.add_argument("--now", action="store_true", help="use the current time as report time")
    parser.add_argument("--output", help="folder of the table to write the result to")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cohortlens {args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    kwargs = {}
    if "params" in inspect.signature(job).parameters and (args.as_of or args.now):
        params = jobs.default_params()
        params = params.at(datetime.fromisoformat(args.as_of)) if args.as_of else params.at(None)
        kwargs["params"] = params.resolve()
    result = job(spark, args.location, **kwargs)
    if args.output:
        RunTable(spark, args.output).write(result)
        print(f"wrote a run to {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
