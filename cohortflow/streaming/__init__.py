"""Structured Streaming jobs over the registers and the correction feed."""
