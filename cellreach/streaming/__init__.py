"""Structured Streaming jobs that incrementally update logs, cell states and reports."""
