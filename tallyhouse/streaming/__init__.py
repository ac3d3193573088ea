"""Structured Streaming jobs that update tables incrementally as source files arrive."""
