"""Structured Streaming jobs that keep running profiles of arriving files."""
