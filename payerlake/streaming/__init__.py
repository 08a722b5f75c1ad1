"""Incremental jobs on Structured Streaming: each landed file processed once."""
