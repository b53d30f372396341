"""Pipelines: cohorts, product usage, reports and the analyses built on them."""
