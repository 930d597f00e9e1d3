"""Structured Streaming versions of the profile jobs."""
