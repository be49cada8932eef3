"""Estimates, predictions and recommendations from the stored tables and the request log."""
