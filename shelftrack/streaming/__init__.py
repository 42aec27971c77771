"""Structured Streaming jobs that read from landing directories."""
