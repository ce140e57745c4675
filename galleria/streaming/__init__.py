"""Structured Streaming jobs that keep clean tables current as files arrive."""
