"""Driving-behaviour analytics for vehicle telemetry, built on Spark DataFrames."""

__version__ = "0.1.0"
