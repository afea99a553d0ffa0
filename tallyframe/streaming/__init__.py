"""Structured Streaming jobs that keep summaries and landed tables current as files arrive."""
