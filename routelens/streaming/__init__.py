"""Structured Streaming versions of the classification and health jobs."""
