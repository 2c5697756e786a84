"""Structured Streaming versions of the fleet jobs."""
