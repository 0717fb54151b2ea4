"""Shared column expressions and the distributed exact percentile."""
