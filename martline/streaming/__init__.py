"""Structured Streaming consumers of the payments topic."""
