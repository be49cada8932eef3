"""Ingestion and export jobs for the stored tables."""
