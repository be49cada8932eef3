"""Spark jobs that apply a log of clinic and marketplace requests to stored tables."""
