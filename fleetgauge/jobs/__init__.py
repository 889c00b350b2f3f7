"""Batch jobs that write reports, cleaned tables and incremental tables."""
