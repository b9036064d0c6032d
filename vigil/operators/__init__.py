"""Distributed operators: exact and approximate group quantiles, bucketed previous-row lookup,
NULL-safe joins, connected components and planted scenarios."""
