"""Batch jobs that modify stored tables. Each is safe to interrupt at any point and rerun."""
