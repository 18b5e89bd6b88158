"""Structured Streaming jobs over the supplementary feeds."""
