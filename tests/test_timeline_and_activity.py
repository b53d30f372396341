"""Past states, peaks and phases of activity against plain loops over made-up
experiments."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from cohortlens import jobs
from cohortlens.plans import activity, audits, timeline
from cohortlens.streaming import jobs as streams
from tests.builders import experiment, make_tables, project

START = datetime(2016, 1, 1)


@pytest.fixture(scope="module")
def made_up(spark):
    """Versions that often fall on the same instants, of few experiments that
    move between projects; some rows are repeated."""
    rng = random.Random(4)
    rows = {}
    for _ in range(500):
        number, at = rng.randrange(60), START + timedelta(hours=12 * rng.randrange(200))
        status = rng.choice(["Running", "Running", "running", "Paused", "Not started", None])
        created = rng.choice([None, START + timedelta(days=rng.randrange(400), hours=rng.choice([0, 0, 7]))])
        rows[number, at] = experiment(number, f"p{rng.randrange(5)}", created, status) | {"last_modified": at}
    rows = list(rows.values())
    projects = [project("p0", "a"), project("p1", "a"), project("p1", "b"), project("p2", "b"), project("p2", "b"), project("p3", None), project("p4", "c", "ios")]
    return rows, projects, make_tables(spark, experiments=rows + rows[::3], projects=projects)


def spans(rows):
    """(experiment, project, status, from, to) of every version."""
    versions = defaultdict(list)
    for r in rows:
        versions[r["experiment_id"]].append((r["last_modified"], r["account_id"], r["status"]))
    for number, own in versions.items():
        own.sort(key=lambda v: v[0])
        for (at, where, status), until in zip(own, [v[0] for v in own[1:]] + [None], strict=True):
            yield number, where, status, at, until


def test_periods_have_no_gaps_and_no_equal_neighbours(made_up):
    rows, _, t = made_up
    periods = defaultdict(list)
    for r in timeline.status_periods(timeline.experiment_versions(t.experiments)).orderBy("valid_from").collect():
        periods[r["experiment_id"]].append(r)
    assert sum(p["versions"] for own in periods.values() for p in own) == len(rows)
    for own in periods.values():
        assert own[-1]["valid_to"] is None
        assert all(a["valid_to"] == b["valid_from"] and a["status"] != b["status"] for a, b in zip(own, own[1:], strict=False))


def test_status_at_times_equals_a_plain_search(made_up):
    rows, _, t = made_up
    times = [START - timedelta(days=1), START, START + timedelta(days=40), START + timedelta(days=40, hours=1), START + timedelta(days=900)]
    periods = timeline.status_periods(timeline.experiment_versions(t.experiments))
    found = timeline.status_at(periods, [*times, times[1]]).collect()
    want = {(at, n): status for at in times for n, _, status, low, high in spans(rows) if low <= at and (high is None or at < high)}
    assert len(found) == len(want) and {(r["report_time"], r["experiment_id"]): r["status"] for r in found} == want
    assert all(r["since"] <= r["report_time"] for r in found)
    assert timeline.status_at(periods, []).count() == 0


def test_peaks_equal_counting_at_every_instant(made_up):
    rows, _, t = made_up
    running = [s for s in spans(rows) if s[2] == "Running"]
    want = {}
    for where in {s[1] for s in running}:
        own = [s for s in running if s[1] == where]
        counts = {at: sum(low <= at and (high is None or at < high) for *_, low, high in own) for *_, at, _ in own}
        want[where] = max(counts.values()), min(at for at, n in counts.items() if n == max(counts.values()))
    found = timeline.peak_concurrency(timeline.experiment_versions(t.experiments)).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == want


def creations(rows, projects):
    """(creation, experiment) of started experiments per admin of web projects."""
    found = defaultdict(set)
    for r in rows:
        for p in projects:
            if r["account_id"] == p["account_id"] and p["project_platforms"] == "web" and p["admin_account_id"]:
                if r["created_gae"] and r["status"] not in (None, "Not started"):
                    found[p["admin_account_id"]].add((r["created_gae"], r["experiment_id"]))
    return found


def test_bursts_and_idle_times_equal_plain_loops(made_up):
    rows, projects, t = made_up
    bursts, idle = set(), set()
    for admin, created in creations(rows, projects).items():
        times = sorted({c for c, _ in created})
        following = dict(zip(times, times[1:], strict=False))
        idle |= {(admin, c, c + timedelta(days=9)) for c in times if c not in following or following[c] >= c + timedelta(days=9)}
        low = times[0]
        for at in times:
            if at not in following or following[at] - at >= timedelta(days=3):
                bursts.add((admin, low, at, len({e for c, e in created if low <= c <= at})))
                low = following.get(at)
    found = activity.experiment_bursts(t.experiments, t.projects, quiet_days=3)
    assert {tuple(r) for r in found.collect()} == bursts and found.count() == len(bursts) > 20
    days = activity.creation_days(t.experiments, activity.web_project_pairs(t.projects))
    found = activity.idle_times(days, 9).collect()
    assert {tuple(r) for r in found} == idle and len(found) == len(idle) > 5


def test_present_statuses_agree_with_the_current_state(spark, data_dir):
    folder = f"{data_dir}/odd"
    at_end = {r["experiment_id"]: r["status"] for r in jobs.status_at_report_time(spark, folder, (datetime(2030, 1, 1),)).collect()}
    current = jobs.experiment_current_state(spark, folder).select("experiment_id", "account_id", "status").collect()
    assert at_end == {r["experiment_id"]: r["status"] for r in current}
    peaks = {r["project_id"]: r["peak"] for r in jobs.peak_concurrent_experiments(spark, folder).collect()}
    now = defaultdict(int)
    for r in current:
        now[r["account_id"]] += r["status"] == "Running"
    assert all(peaks.get(p, 0) >= n for p, n in now.items())


def test_reach_sorts_experiments_only_after_dealing_them(made_up, monkeypatch):
    monkeypatch.setattr(streams, "ROWS_PER_TASK", 100)
    reach = audits.experiment_reach(streams.latest_versions(made_up[2].experiments), jobs.default_params())
    plan = reach._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.partition("Exchange hashpartitioning(experiment_id")[2] and "Sort" in plan
