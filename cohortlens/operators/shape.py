"""Operators that shape report rows: the whole-record column, placeholder
columns, experiment ages, top-coding, cohort union and report order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import months_of_days, top_code, whole_days


def cohort_record(df: DataFrame, columns: list[str], name: str = "account_number",
                  renames: dict[str, str] | None = None) -> DataFrame:
    """Replace column ``name`` with a record (struct) of ``columns``, in the
    same position.  ``renames`` maps a field name to the column that supplies
    it."""
    renames = renames or {}
    record = F.struct(*[F.col(renames.get(c, c)).alias(c) for c in columns])
    return df.select(*[record.alias(name) if c == name else F.col(c) for c in df.columns])


def placeholder_columns(df: DataFrame, after: dict[str, str], value: int = 1) -> DataFrame:
    """Insert constant columns: ``after`` maps an existing column to the name
    of the placeholder that follows it."""
    cols = []
    for c in df.columns:
        cols.append(F.col(c))
        if c in after:
            cols.append(F.lit(value).alias(after[c]))
    return df.select(*cols)


def experiment_age(df: DataFrame, end: str = "end_date", created: str = "created_gae",
                   days_per_month: int = 31) -> DataFrame:
    """Add ``age_days`` (whole days from creation to the end date, truncated
    toward zero) and ``age_in_months`` (those days over ``days_per_month``)."""
    days = whole_days(F.col(end), F.col(created))
    return df.select("*", days.alias("age_days"),
                     months_of_days(days, days_per_month).alias("age_in_months"))


def top_coded(df: DataFrame, caps: dict[str, int]) -> DataFrame:
    """Replace each capped column's values above its cap by cap + 1."""
    return df.select(*[top_code(F.col(c), caps[c]).alias(c) if c in caps else F.col(c)
                       for c in df.columns])


def union_cohorts(active: DataFrame, churned: DataFrame) -> DataFrame:
    """Distinct union of two cohorts with the same columns.  End dates are
    brought to one type first."""
    a = active.withColumn("end_date", F.col("end_date").cast("timestamp_ntz"))
    c = churned.withColumn("end_date", F.col("end_date").cast("timestamp_ntz"))
    return a.unionByName(c).distinct()
