"""Structured Streaming versions of the live dashboard views."""
