"""Scalar column expressions."""

from __future__ import annotations

from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F


def account_key(account_number: Column | str = "account_number",
                billing_code: Column | str = "recurly_account_code") -> Column:
    """The key from CRM into billing and product data.

    The account number, or the billing code when the number is NULL.  An empty
    or space-padded number is a value and does not fall back.
    """
    return F.coalesce(_c(account_number), _c(billing_code))


def rounded_mrr(revenue: Column | str = "monthly_recurring_revenue") -> Column:
    """Revenue rounded to a whole amount, halves away from zero.

    ROUND on a DECIMAL(18,4) rounds half up and yields DECIMAL(15,0).
    """
    return F.round(_c(revenue), 0)


def mrr_label(mrr: Column | str, cap: int = 10000, label: str = "11000",
              width: int = 7) -> Column:
    """Revenue as the churn report prints it.

    Above ``cap`` the flat ``label``; otherwise the whole number right-aligned
    in ``width`` characters, the minus sign directly before the digits.
    Numbers too wide for the field print as '#' marks behind the sign position,
    and NULL stays NULL.
    """
    m = _c(mrr)
    digits = width - 1
    limit = 10 ** digits - 1
    return (
        F.when(m.isNull(), F.lit(None).cast("string"))
        .when(m > cap, F.lit(label))
        .when(m < -limit, F.lit("-" + "#" * digits))
        .when(m > limit, F.lit(" " + "#" * digits))
        .otherwise(F.lpad(m.cast("string"), width, " "))
    )


def time_of_day_micros(ts: Column) -> Column:
    """Microseconds since midnight of a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", F.to_date(ts).cast("timestamp_ntz"), ts)


def micros_of(t: time) -> int:
    return ((t.hour * 60 + t.minute) * 60 + t.second) * 1_000_000 + t.microsecond


def tenure_months(start: Column | str, end: Column | str) -> Column:
    """Completed calendar months from ``start`` to ``end``.

    12 times the year difference plus the month difference, less one when the
    later instant's (day of month, time of day) comes before the earlier one's;
    negated when ``end`` precedes ``start``.  NULL when either is NULL.  Both
    arguments are timestamps without time zone (cast dates first).
    """
    s, e = _c(start), _c(end)
    lo, hi = F.least(s, e), F.greatest(s, e)
    months = (F.year(hi) - F.year(lo)) * 12 + (F.month(hi) - F.month(lo))
    earlier_in_month = (F.dayofmonth(hi) < F.dayofmonth(lo)) | (
        (F.dayofmonth(hi) == F.dayofmonth(lo)) & (time_of_day_micros(hi) < time_of_day_micros(lo))
    )
    count = months - F.when(earlier_in_month, 1).otherwise(0)
    signed = F.when(e < s, -count).otherwise(count)
    return F.when(s.isNull() | e.isNull(), F.lit(None)).otherwise(signed).cast("bigint")


def whole_days(end: Column | str, start: Column | str) -> Column:
    """Whole days elapsed from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", _c(start), _c(end))


def months_of_days(days: Column | str, days_per_month: int = 31) -> Column:
    """An elapsed day count as a fractional number of fixed-length months."""
    return _c(days).cast("double") / F.lit(float(days_per_month))


def per_month_rate(count: Column | str, months: Column | str) -> Column:
    """count / months rounded half to even; 0 when months is 0 or NULL."""
    n, m = _c(count), _c(months)
    rate = F.bround(n.cast("double") / m.cast("double"), 0)
    return F.when(m.isNotNull() & (m != 0), rate).otherwise(F.lit(0.0)).cast("bigint")


def top_code(value: Column | str, cap: int) -> Column:
    """A value above ``cap`` becomes cap + 1; others, and NULL, pass through."""
    v = _c(value)
    return F.when(v > cap, F.lit(cap + 1).cast("bigint")).otherwise(v)


def timestamp_ntz_literal(text: str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def day_class(ts: Column | str, cuts: tuple[time, ...]) -> Column:
    """How many of the sorted times of day ``cuts`` lie strictly before the
    time of day of ``ts``.  Two instants on one date compare across a cut
    exactly when their classes differ."""
    tod = time_of_day_micros(_c(ts))
    expr = F.lit(0)
    for cut in cuts:
        expr = expr + F.when(tod > F.lit(micros_of(cut)), 1).otherwise(0)
    return expr


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
