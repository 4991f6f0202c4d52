"""Streaming versions of the counts and tables."""
