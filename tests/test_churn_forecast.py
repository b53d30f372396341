"""The replayed churn forecasts on small made-up tables."""

import random
from datetime import date, datetime, timedelta

import pytest

from cohortlens import jobs
from tests.builders import account, cancelled, experiment, project, won

TIME = datetime(2016, 1, 1, 12)


def closed(row, day):
    return row | {"close_date": day}


def history(seed=3):
    """Accounts that stop experimenting churn within half a year; others stay."""
    rng = random.Random(seed)
    rows = {"accounts": [], "opportunities": [], "projects": [], "experiments": []}
    for i in range(240):
        name, leaves = f"a{i:03}", datetime(2014, 1, 1) + timedelta(days=rng.randrange(1000)) if i % 2 else None
        rows["accounts"].append(account(name, account_number=f"k{i}"))
        rows["opportunities"].append(closed(won(name, date(2013, 1, 1)), date(2013, 1, 1)))
        if leaves:
            rows["opportunities"].append(cancelled(name, leaves.date()))
        rows["projects"].append(project(f"p{i}", f"k{i}"))
        day = datetime(2013, 2, 1)
        while day < (leaves - timedelta(days=170) if leaves else datetime(2016, 12, 1)):
            rows["experiments"].append(experiment(len(rows["experiments"]), f"p{i}", day))
            day += timedelta(days=rng.randrange(20, 60))
    return rows


def test_job_keeps_the_quality_of_each_report_time(spark, data_dir):
    found = jobs.churn_forecast_quality(spark, f"{data_dir}/odd").collect()
    assert sorted(r["report_time"] for r in found) == list(jobs.SNAPSHOT_TIMES)
