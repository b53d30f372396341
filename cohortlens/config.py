"""Report parameters.

The two reports hard-code their business rules as literals; here they are
parameters with those literals as defaults.  ``as_of`` is the report time.  It
is resolved once per report so that every row of one run is measured against
the same instant.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, time, timezone


@dataclass(frozen=True)
class ReportParams:
    """Business rules of the churn and feature usage reports."""

    # Report time, a naive UTC timestamp.  None means "now", fixed by resolve().
    as_of: datetime | None = None

    # Billing plans that count as paying plans, and the billing states that
    # mean active (1 active, 4 in trial) and churned (2 expired).
    plan_ids: tuple[int, ...] = (5, 7, 9, 14)
    active_states: tuple[int, ...] = (1, 4)
    churn_states: tuple[int, ...] = (2,)

    # Subscriber flag value that lets an account without a dated subscription in.
    subscriber_flag: str = "Y"

    # Plan-code tests for premium accounts: NULL, the literal text 'null', or any
    # of these LIKE patterns (case-sensitive; only the first underscore of the
    # first pattern is escaped, the second one matches any single character).
    null_plan_code: str = "null"
    premium_plan_patterns: tuple[str, ...] = (r"%\_d%_m%", "%nterprise%", "%latinum%")

    # Customer types containing either fragment are internal or partner accounts.
    excluded_customer_patterns: tuple[str, ...] = ("%nternal%", "%artner%")

    # Territory: the team seat role that carries coverage, the user role ids of
    # the territory, and the owner whose accounts in the region are always in.
    manager_role: str = "Customer Success Manager"
    territory_roles: tuple[str, ...] = (
        "00E00000023j1rV0IF",
        "00E0001dXliYrH0OWw",
        "00E0003H5VNNggVmlc",
        "00E0004udF2CW60B0J",
    )
    override_owner: str = "00500000023j1rV0IF"
    region: str = "EMEA"

    # Opportunity rules: won openings and churn records.
    won_stage: str = "Closed Won"
    won_bookings_type: str = "Vertical Expansion"
    won_opportunity_type: str = "New"
    cancelled_stage: str = "Cancelled"
    lost_stage: str = "Closed Lost"
    renewal_pattern: str = "%enewal%"
    excluded_lost_reason: str = "Duplicate"
    excluded_churn_category: str = "Gap churn"

    # Product rules.
    web_platform: str = "web"
    draft_status: str = "Not started"
    running_status: str = "Running"
    active_project_status: str = "Active"
    activation_modes: tuple[str, str] = ("conditional", "manual")
    experiment_types: tuple[str, str] = ("multivariate", "multipage")

    # Report shape: the revenue label, the experiment "month" and its buckets,
    # and the top-coding caps (a value above a cap is reported as cap + 1).
    mrr_cap: int = 10000
    mrr_cap_label: str = "11000"
    mrr_width: int = 7
    days_per_month: int = 31
    recency_buckets: int = 6
    project_cap: int = 20
    bucket_cap: int = 20
    rate_cap: int = 40

    def resolve(self) -> "ReportParams":
        """Return a copy whose ``as_of`` is a concrete naive UTC instant."""
        if self.as_of is not None:
            return self
        now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
        return replace(self, as_of=now)

    def at(self, as_of: datetime) -> "ReportParams":
        """Return a copy with another report time."""
        return replace(self, as_of=as_of)

    @property
    def as_of_text(self) -> str:
        if self.as_of is None:
            raise ValueError("as_of is not resolved; call resolve() first")
        return self.as_of.isoformat(sep=" ")

    def end_times_of_day(self) -> tuple[time, ...]:
        """Times of day that cohort end dates can carry: the report time's, and
        midnight for churn dates."""
        if self.as_of is None:
            raise ValueError("as_of is not resolved; call resolve() first")
        return tuple(sorted({self.as_of.time(), time(0)}))
