"""Structured Streaming jobs over the archives and the collector files, with idempotent
micro-batch merges."""
