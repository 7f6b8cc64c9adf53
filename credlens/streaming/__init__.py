"""Structured Streaming jobs that update warehouse tables with exactly-once semantics.

None of them sets a watermark. Infection dates lag by months and an outlier can be years in the
future, so any watermark would drop valid rows.
"""
