"""Structured Streaming jobs that update tables incrementally as log files arrive."""
