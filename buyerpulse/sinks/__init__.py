"""Idempotent sinks, so that an interrupted or rerun job neither loses nor duplicates data."""
