"""Structured Streaming jobs over incoming daily files and the live feed."""
