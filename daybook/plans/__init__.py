"""Batch jobs and reports.

Each is a function that takes ``(spark, source)`` and returns a DataFrame. Jobs that modify tables
also take ``output``, the output directory. Requests are deduplicated and applied in ``seq``
order.
"""
