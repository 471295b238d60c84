"""Composed profiling plans: table sets, per-table profiles, whole runs."""
