"""Structured Streaming jobs that incrementally update events, sessions, verdicts and scores."""
