"""Structured Streaming jobs that keep tables current as new sales files arrive."""
