"""Reusable DataFrame operators: joins, incremental merge, contracts, quality checks, profiling."""
