"""Structured Streaming jobs and the utilities that start, validate and monitor them."""
