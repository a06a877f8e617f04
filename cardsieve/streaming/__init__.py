"""Structured Streaming jobs that keep warehouse tables up to date.

These jobs accept arbitrarily late data. A watermark cannot guarantee that, and without one Spark's
state store would grow unbounded. State is therefore kept in the warehouse tables, and each
micro-batch reads and rewrites only the day partitions it affects.
"""
