"""Customer cohort and product-usage analytics on Spark.

The library reads CRM, billing and product tables, selects active and churned
accounts, dates their lifecycles and measures per-account revenue, tenure,
feature adoption and recent activity.  Every operator is a function from
DataFrames to a DataFrame; the reports in :mod:`cohortlens.plans.reports`
compose them.  :mod:`cohortlens.jobs` holds ready-to-run jobs that take a
session and the folder holding the tables.
"""

from cohortlens.config import ReportParams
from cohortlens.sources.tables import Tables, load_tables, scan_table

__all__ = ["ReportParams", "Tables", "load_tables", "scan_table"]
