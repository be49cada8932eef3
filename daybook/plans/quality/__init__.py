"""Validate stored tables and requests against the declared constraints."""
