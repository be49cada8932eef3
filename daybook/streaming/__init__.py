"""Structured Streaming jobs that incrementally update decisions and totals."""
