"""Structured Streaming queries: the polling loader, and live views over lines and connections.

No query sets a watermark, because late rows must still be counted. State keyed by device or hotspot
is kept in Spark's state store. State keyed by time would grow unbounded there, so it is kept in
tables partitioned by month, and each batch reads only the days that it affects. Views refreshed
from a loader's store keep all their state in tables.
"""
