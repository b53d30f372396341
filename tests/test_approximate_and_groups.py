"""Checks for queries without a reference SQL: the approximate distinct count
against the exact count, and account groups against a brute-force
union-find on the driver over small data."""

from collections import defaultdict

from pyspark.sql import functions as F

from cohortlens import jobs, load_tables
from cohortlens.plans.groups import linked_account_groups
from tests.builders import account, make_tables


def test_distinct_experiments_within_error_bounds(spark, data_dir):
    loc = f"{data_dir}/sf0.01"
    t = load_tables(spark, loc)
    approx = {r.admin_account_id: r.distinct_experiments
              for r in jobs.distinct_experiments_approx(spark, loc).collect()}
    pairs = (t.projects.filter(F.col("admin_account_id").isNotNull())
             .select("admin_account_id", F.col("account_id").alias("project_id")).distinct())
    exact = {r.admin_account_id: r.c for r in
             pairs.join(t.experiments.withColumnRenamed("account_id", "project_id"), "project_id")
             .groupBy("admin_account_id").agg(F.countDistinct("experiment_id").alias("c")).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - c) / c for k, c in exact.items()]
    assert max(errors) <= 0.10
    assert sum(errors) / len(errors) <= 0.03


def _brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = defaultdict(list)
    for r in rows:
        parent.setdefault(r["account_id"], r["account_id"])
        for v in (r.get("account_number"), r.get("recurly_account_code")):
            if v:
                by_value[v].append(r["account_id"])
    for ids in by_value.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(set)
    for x in parent:
        members[find(x)].add(x)
    return {x: (min(members[find(x)]), len(members[find(x)])) for x in parent}


def test_linked_groups_match_union_find(spark):
    # A chain a-b-c-d through alternating columns, a separate pair, a loner,
    # an empty-string key that links nothing, and a repeated account row.
    rows = [
        account("d", account_number="k3"),
        account("a", account_number="k1"),
        account("b", account_number="k1", recurly_account_code="k2"),
        account("c", recurly_account_code="k2", account_number="k3"),
        account("x", account_number=""), account("y", account_number=""),
        account("p", recurly_account_code="z"), account("q", account_number="z"),
        account("q", account_number="z"), account("lone"),
    ]
    t = make_tables(spark, accounts=rows)
    got = {r.account_id: (r.group_id, r.group_size) for r in linked_account_groups(t.accounts).collect()}
    assert got == _brute_force(rows)
    assert got["d"] == ("a", 4)


def test_linked_groups_on_dirty_rows(spark, data_dir):
    loc = f"{data_dir}/odd"
    rows = [r.asDict() for r in load_tables(spark, loc).accounts
            .select("account_id", "account_number", "recurly_account_code").collect()]
    got = {r.account_id: (r.group_id, r.group_size) for r in jobs.linked_account_groups(spark, loc).collect()}
    assert got == _brute_force(rows)


def test_long_chain_is_one_group(spark):
    # A chain of 40 accounts, each sharing one key with the next, stored in
    # shuffled order.
    rows = [account(f"c{i:02d}", account_number=f"v{i}", recurly_account_code=f"v{i + 1}")
            for i in range(40)]
    rows = rows[::3] + rows[1::3] + rows[2::3]
    t = make_tables(spark, accounts=rows)
    got = {r.account_id: (r.group_id, r.group_size) for r in linked_account_groups(t.accounts).collect()}
    assert got == _brute_force(rows)
    assert set(got.values()) == {("c00", 40)}
