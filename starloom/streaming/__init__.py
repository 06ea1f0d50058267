"""Structured Streaming jobs that keep the fact and its aggregates current."""
