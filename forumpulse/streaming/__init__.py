"""Structured Streaming jobs: streamed scoring and running reports."""
