"""Sinks and scans: staged tables, the raw landing table, and fetching."""
