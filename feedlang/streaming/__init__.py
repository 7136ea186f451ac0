"""Restartable Structured Streaming versions of the parse, index, score and quarantine jobs."""
