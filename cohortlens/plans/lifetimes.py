"""How long customers stay, and how much the customers of a vertical experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import ReportParams
from cohortlens.functions.columns import tenure_months, timestamp_ntz_literal
from cohortlens.operators.dates import first_won_date, last_churn_date
from cohortlens.plans.reports import feature_usage_report
from cohortlens.sources.tables import Tables


def observed_lives(t: Tables, params: ReportParams) -> DataFrame:
    """Completed months from each account's start to its churn, or to the report
    time if it hasn't churned by then.  Accounts without a known start up to the
    report time are left out, and those with an undated churn record."""
    params = params.resolve()
    as_of = timestamp_ntz_literal(params.as_of_text)
    started = first_won_date(t.opportunities, params).select("account_id", F.col("start_date").cast("timestamp_ntz").alias("start"))
    ended = last_churn_date(t.opportunities, params).select(
        "account_id", F.col("end_date").cast("timestamp_ntz").alias("end"), F.lit(True).alias("has_churn_record")
    )
    accounts = t.accounts.select("account_id").distinct().join(started.filter(F.col("start") <= as_of), "account_id")
    accounts = accounts.join(ended, "account_id", "left").filter(F.col("has_churn_record").isNull() | F.col("end").isNotNull())
    churned = F.coalesce(F.col("end").between(F.col("start"), as_of), F.lit(False))
    life = tenure_months(F.col("start"), F.when(churned, F.col("end")).otherwise(as_of))
    return accounts.select("account_id", life.cast("int").alias("months"), churned.alias("churned"))


def survival_curve(lives: DataFrame) -> DataFrame:
    """The product-limit estimate: the share of accounts still without churn
    after each month.  An account that hasn't churned counts as at risk through
    the last month for which it was observed.

    The accounts are counted per month of life first, so the running sums see
    one row a month."""
    months = lives.groupBy("months").agg(F.count(F.lit(1)).alias("ending"), F.count_if("churned").alias("churned"))
    longest = months.agg(F.max("months").alias("longest")).filter("longest is not null")
    every = longest.select(F.explode(F.sequence(F.lit(0), "longest")).alias("months"))
    months = every.join(months, "months", "left").fillna(0, ["ending", "churned"])
    from_here = Window.orderBy("months").rowsBetween(0, Window.unboundedFollowing)
    until_here = Window.orderBy("months").rowsBetween(Window.unboundedPreceding, 0)
    months = months.withColumn("at_risk", F.sum("ending").over(from_here))
    staying = 1 - F.col("churned") / F.col("at_risk")
    return months.select("months", "at_risk", "churned", F.product(staying).over(until_here).alias("survival"))


def account_survival(t: Tables, params: ReportParams) -> DataFrame:
    return survival_curve(observed_lives(t, params))


def usage_quantiles(t: Tables, params: ReportParams, rank_error: float = 0.001) -> DataFrame:
    """Median and 90th percentile of the number of experiments per account, for
    each vertical.  Quantile summaries are built where the rows are and merged,
    so a vertical with most accounts isn't gathered; a result is off by at most
    ``rank_error`` in rank."""
    report = feature_usage_report(t, params)
    accounts = report.groupBy("vertical", "account_id").agg(F.max("number_of_experiments").alias("experiments"))
    quantiles = F.percentile_approx("experiments", [0.5, 0.9], round(1 / rank_error))
    found = accounts.groupBy("vertical").agg(F.count(F.lit(1)).alias("accounts"), quantiles.alias("q"))
    return found.select("vertical", "accounts", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90"))
