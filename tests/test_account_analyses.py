"""Survival, similar names, quantiles and audits on small made-up tables."""

import random
from collections import Counter
from datetime import date

import pytest

from cohortlens import jobs
from cohortlens.plans import audits, lifetimes, names
from tests.builders import account, cancelled, experiment, industries, make_tables, plans, users, won


def test_survival_of_a_case_worked_by_hand(spark):
    """Lives of 0, 1+, 2, 2, 2+ and 4+ months (+: not churned)."""
    lives = [(0, True), (1, False), (2, True), (2, True), (2, False), (4, False)]
    found = lifetimes.survival_curve(spark.createDataFrame(lives, "months int, churned boolean")).collect()
    assert [tuple(r)[:3] for r in found] == [(0, 6, 1), (1, 5, 0), (2, 4, 2), (3, 1, 0), (4, 1, 0)]
    assert [r["survival"] for r in found] == pytest.approx([5 / 6, 5 / 6, 5 / 12, 5 / 12, 5 / 12])
    assert lifetimes.survival_curve(spark.createDataFrame([], "months int, churned boolean")).count() == 0


def test_which_lives_count(spark):
    opportunities = [
        won("open", date(2016, 1, 1)), won("late", date(2016, 8, 1)), won("gone", date(2015, 1, 15)), cancelled("gone", date(2015, 3, 14)),
        won("undated", date(2015, 1, 1)), cancelled("undated", date(2015, 3, 1)), cancelled("undated", None),
        won("before", date(2016, 6, 1)), cancelled("before", date(2016, 5, 1)), won("after", date(2016, 6, 1)), cancelled("after", date(2016, 7, 2)),
        won("same day", date(2016, 7, 1)), cancelled("same day", date(2016, 7, 1)), won("unknown account", date(2015, 1, 1)),
    ]
    ids = ["open", "open", "late", "gone", "undated", "before", "after", "same day", "no opportunity"]
    t = make_tables(spark, accounts=[account(i) for i in ids], opportunities=opportunities)
    found = {r[0]: tuple(r)[1:] for r in lifetimes.observed_lives(t, jobs.default_params()).collect()}
    assert found == {"open": (6, False), "gone": (1, True), "before": (1, False), "after": (1, False), "same day": (0, True)}


def similarity(a, b):
    def trigrams(name):
        text = f" {' '.join(name.lower().replace(chr(9), ' ').split(' ')).strip()} "
        while "  " in text:
            text = text.replace("  ", " ")
        return Counter(text[i:i + 3] for i in range(len(text) - 2)) if text.strip() else Counter()

    a, b = trigrams(a), trigrams(b)
    return sum((a & b).values()) / sum((a | b).values()) if a and b else 0


def test_name_matches_equal_comparing_all_pairs(spark, data_dir):
    stored = jobs.scan_table(spark, f"{data_dir}/sf0.01", "accounts").select("account_id", "account_name").distinct().limit(250).collect()
    made_up = ["Acme Ltd", " ACME  ltd ", "Acme\tLtd.", "acme limited", "aaaaaaaaaa", "aaaaaaaaaaaa", "aaa", "", "  ", "é", "e", "E", "Über AG", "Uber AG", "x" * 500, "x" * 380]
    rows = [tuple(r) for r in stored] + [(f"m{i:02}", n) for i, n in enumerate(made_up)] + [("m00", "Other name"), ("m05", "Über AG"), ("m00", "Acme Ltd")]
    want = {}
    for i, a in rows:
        for j, b in rows:
            if i < j and (s := similarity(a, b)) >= 0.7:
                want[i, j] = max(s, want.get((i, j), 0))
    t = make_tables(spark, accounts=[account(i, account_name=n) for i, n in rows])
    found = names.account_name_matches(t.accounts).collect()
    assert len(found) == len(want) > 5 and {(r[0], r[1]): r[2] for r in found} == pytest.approx(want)


def test_long_names_equal_comparing_all_pairs(spark, monkeypatch):
    """Made-up names of 40 to 130 letters, in several blocks and runs of columns."""
    monkeypatch.setattr(names, "BLOCK", 15)
    monkeypatch.setattr(names, "COLUMNS", 32)
    words, pick = ["global", "retail", "brand", "store", "online", "europe"], random.Random(4)
    rows = [(f"m{i:02}", " ".join(pick.choices(words, k=pick.randint(6, 20)))) for i in range(60)]
    want = {(i, j): s for i, a in rows for j, b in rows if i < j and (s := similarity(a, b)) >= 0.7}
    found = names.account_name_matches(make_tables(spark, accounts=[account(i, account_name=n) for i, n in rows]).accounts).collect()
    assert len(found) == len(want) > 5 and {(r[0], r[1]): r[2] for r in found} == pytest.approx(want)


def test_no_names_are_sent_whole_to_every_task(spark):
    t = make_tables(spark, accounts=[account(f"m{i}", account_name=f"Made up {i}") for i in range(30)])
    plan = names.account_name_matches(t.accounts)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_quantiles_lie_within_the_allowed_rank_error(spark, data_dir):
    folder = f"{data_dir}/odd"
    report = jobs.feature_usage_report(spark, folder).select("vertical", "account_id", "number_of_experiments").collect()
    values = {}
    for vertical, account_id, n in report:
        own = values.setdefault(vertical, {})
        own[account_id] = max(n, own.get(account_id, 0))
    found = jobs.usage_quantiles(spark, folder).collect()
    assert {r["vertical"]: r["accounts"] for r in found} == {v: len(own) for v, own in values.items()}
    for r in found:
        own = list(values[r["vertical"]].values())
        for q, value in ((0.5, r["median"]), (0.9, r["p90"])):
            assert value in own and sum(v < value for v in own) / len(own) <= q + 0.01 and sum(v <= value for v in own) / len(own) >= q - 0.01


def test_eligibility_explains_the_cohort(spark, data_dir):
    rows = jobs.report_eligibility(spark, f"{data_dir}/odd").collect()
    reported = {r[0] for r in jobs.cohort_union(spark, f"{data_dir}/odd").select("account_id").collect()}
    assert {r["account_id"] for r in rows if r["reported"]} == reported and len({r["account_id"] for r in rows}) == len(rows)
    assert all(all(tuple(r)[1:5]) for r in rows if r["reported"])
    assert all(None not in r for r in rows)


def test_eligibility_of_an_account_whose_rows_pass_only_together(spark):
    rows = [account("whole"), account("split", customer_type="Partner"), account("split", recurly_plan_code="basic"), account("basic", recurly_plan_code="basic")]
    t = make_tables(spark, accounts=rows, users=users(), industries=industries(), plans=plans(5))
    found = {r[0]: tuple(r)[1:] for r in audits.report_eligibility(t, jobs.default_params()).collect()}
    assert found == {"whole": (True,) * 5, "split": (True, True, True, True, False), "basic": (True, False, True, True, False)}


def test_near_misses_of_exact_filters(spark):
    accounts = [account("a", region=r, recurly_plan_code=c) for r, c in [("emea ", "NULL"), ("emea ", "null"), ("EMEA", None), ("E MEA", "\tnull\n"), (" EMEA", "x")]]
    experiments = [experiment(i, "p", None, status=s, mode=None) for i, s in enumerate(["running", "Running", " Not Started", None])]
    found = audits.filter_near_misses(make_tables(spark, accounts=accounts, experiments=experiments), jobs.default_params()).collect()
    assert sorted(map(tuple, found)) == [
        ("accounts.recurly_plan_code", "null", "\tnull\n", 1), ("accounts.recurly_plan_code", "null", "NULL", 1), ("accounts.region", "EMEA", "emea ", 2),
        ("experiments.status", "Not started", " Not Started", 1), ("experiments.status", "Running", "running", 1),
    ]


def test_reach_per_audience(spark):
    rows = [(1, '["07", "7", "07"]', 2500), (2, None, 0), (3, "[]", None), (4, "", 12000), (5, "none", 10000)]
    made = [experiment(i, "p", None) | {"audiences": a, "percentage_included": s} for i, a, s in rows] + [experiment(6, "p", None, "Paused")]
    found = audits.experiment_reach(make_tables(spark, experiments=made).experiments, jobs.default_params()).collect()
    want = [("p", "07", 1, 0.25), ("p", "7", 1, 0.25), ("p", None, 2, 0.0), ("p", None, 3, None), ("p", None, 4, 1.2), ("p", None, 5, 1.0)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
