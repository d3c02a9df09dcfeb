"""Incremental runs of batch jobs with Structured Streaming."""
