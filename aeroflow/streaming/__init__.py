"""Structured Streaming jobs: the event consumer and its running reports."""
