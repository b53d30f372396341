"""Lifecycle dates from opportunities: first won start and last churn date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import ReportParams
from cohortlens.operators.filters import churn_opportunities, won_opportunities

_DEFAULT = ReportParams()


def first_won_date(opportunities: DataFrame, params: ReportParams = _DEFAULT) -> DataFrame:
    """Per account with a won opening: the earliest dated subscription start
    (NULL when every won row is undated).  A top-1 ascending lookup where NULLs
    sort last, which is exactly ``min``."""
    return (
        won_opportunities(opportunities, params)
        .groupBy("account_id")
        .agg(F.min("subscription_start_date").alias("start_date"))
    )


def last_churn_date(opportunities: DataFrame, params: ReportParams = _DEFAULT) -> DataFrame:
    """Per account with a churn record: the latest close date, or NULL when any
    churn record is undated.  A top-1 descending lookup where NULLs sort first,
    so one undated record wins; not a plain ``max``."""
    return (
        churn_opportunities(opportunities, params)
        .groupBy("account_id")
        .agg(
            F.when(F.count("close_date") == F.count(F.lit(1)), F.max("close_date")).alias("end_date")
        )
    )
