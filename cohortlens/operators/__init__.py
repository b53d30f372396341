"""DataFrame-in, DataFrame-out operators: filters, joins, per-account facts,
per-key usage metrics and ranking."""
