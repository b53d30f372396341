"""Lookups from accounts into users, industries, team seats and billing.

No join here forces a broadcast.  ``users``, ``plans`` and ``industries`` are
small dimension tables, and Spark broadcasts them by its own size check
(``spark.sql.autoBroadcastJoinThreshold``, and again at run time with
adaptive execution); should one outgrow the threshold, the join falls back to
a shuffle join instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_owner_and_industry(accounts: DataFrame, users: DataFrame,
                            industries: DataFrame) -> DataFrame:
    """Each account row with its owner's name and role and its industry name
    (``vertical``).  Unknown owners or industries give NULLs; rows are never
    dropped."""
    owners = users.select(
        F.col("user_id").alias("owner_user_id"), "user_name", "user_role_id"
    )
    inds = industries.select(
        F.col("industry_id").alias("ind_id"), F.col("industry_name").alias("vertical")
    )
    return (
        accounts.join(owners, F.col("owner_id") == F.col("owner_user_id"), "left")
        .join(inds, F.col("industry_id") == F.col("ind_id"), "left")
        .drop("ind_id")
    )


def account_owner_industry(accounts: DataFrame, users: DataFrame,
                           industries: DataFrame) -> DataFrame:
    return with_owner_and_industry(accounts, users, industries).select(
        "account_id", "owner_id", "user_name", "user_role_id", "industry_id", "vertical"
    )


def team_seats(team_members: DataFrame, users: DataFrame) -> DataFrame:
    """Team seats with the seat holder's user id and role (NULL if the user is
    unknown)."""
    members = users.select(
        F.col("user_id").alias("member_user_id"), F.col("user_role_id").alias("member_role_id")
    )
    return team_members.join(
        members, F.col("user_id") == F.col("member_user_id"), "left"
    )


def with_account_team(accounts: DataFrame, team_members: DataFrame,
                      users: DataFrame) -> DataFrame:
    """Each account row times each of its team seats, with the seat holder's
    role.  Accounts without seats appear once with NULL seat fields."""
    seats = team_seats(team_members, users).select(
        F.col("account_id").alias("seat_account_id"), "team_member_role",
        "member_user_id", "member_role_id",
    )
    return accounts.join(seats, F.col("account_id") == F.col("seat_account_id"), "left").drop(
        "seat_account_id"
    )


def account_team(accounts: DataFrame, team_members: DataFrame, users: DataFrame) -> DataFrame:
    return with_account_team(accounts.select("account_id"), team_members, users).select(
        "account_id", "team_member_role", "member_user_id", "member_role_id"
    )


def billing_chain(subscriptions: DataFrame, billing_customers: DataFrame,
                  plans: DataFrame) -> DataFrame:
    """Subscription records through billing customers to plans.

    ``plan_id`` is the plan's id as found in ``plans`` (NULL when the plan is
    absent there); ``state_id`` is the billing state.
    """
    billing = billing_customers.select(
        "customer_id", "current_subscription_id",
        F.col("current_subscription_state_id").alias("state_id"),
    )
    plan_ids = plans.select(F.col("subscription_id").alias("plan_id"))
    return (
        subscriptions.join(billing, F.col("account_code") == F.col("customer_id"), "left")
        .join(plan_ids, F.col("current_subscription_id") == F.col("plan_id"), "left")
        .drop("current_subscription_id")
    )


def with_billing_state(accounts: DataFrame, subscriptions: DataFrame,
                       billing_customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Each account row times its subscription records, billing customers and
    plans; a missing match leaves that hop and the later ones NULL."""
    chain = billing_chain(subscriptions, billing_customers, plans).withColumnRenamed(
        "account_id", "sub_account_id"
    )
    return accounts.join(chain, F.col("account_id") == F.col("sub_account_id"), "left").drop(
        "sub_account_id"
    )


def account_billing_state(accounts: DataFrame, subscriptions: DataFrame,
                          billing_customers: DataFrame, plans: DataFrame) -> DataFrame:
    return with_billing_state(
        accounts.select("account_id"), subscriptions, billing_customers, plans
    ).select("account_id", "subscription_id", "account_code", "customer_id", "plan_id", "state_id")


def without_subscription(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Distinct account ids with no subscription record, or with at least one
    record that lacks an id.  Wider than an anti join on the account id."""
    undated = (
        subscriptions.groupBy("account_id")
        .agg(F.bool_or(F.col("subscription_id").isNull()).alias("has_undated"))
    )
    ids = accounts.select("account_id").distinct()
    return (
        ids.join(undated, "account_id", "left")
        .filter(F.coalesce(F.col("has_undated"), F.lit(True)))
        .select("account_id")
    )


def billing_copies(cohort: DataFrame, billing_customers: DataFrame,
                   key: str = "account_number") -> DataFrame:
    """Each cohort row with ``copies``: how many billing customer records share
    its key, or 1 when none does or the key is NULL.

    The counts are aggregated per customer id before the join, so a key with
    many billing records never fans out rows in the shuffle.
    """
    counts = billing_customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        cohort.join(counts, F.col(key) == F.col("customer_id"), "left")
        .withColumn("copies", F.coalesce(F.col("_copies"), F.lit(1)).cast("bigint"))
        .drop("customer_id", "_copies")
    )


def repeat_by_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times (a left join to a repeated key)."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))).drop(
        "_copy"
    )
