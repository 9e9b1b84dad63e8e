"""Spark jobs for equity screening, valuation and market time series, built on stored pages and payloads."""
