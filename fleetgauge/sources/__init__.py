"""Readers and writers for daily files, Parquet tables, exports and tables that support upserts."""
