"""Structured Streaming versions of the landing and refining jobs."""
