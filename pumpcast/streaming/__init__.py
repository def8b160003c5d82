"""Structured Streaming jobs that incrementally update workspace tables as rows arrive."""
