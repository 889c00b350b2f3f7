"""Batch analyses. Each takes DataFrames and returns one, so they chain with ``transform``."""
