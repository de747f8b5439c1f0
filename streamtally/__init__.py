"""streamtally: metric and event stream analytics on Spark.

Plain DataFrame functions that decode broker message logs into typed tables,
sum traffic per label over tumbling and sliding windows, count visits, pings and
words, drop late events, enrich events from a user dimension and write results to
key-value stores, hashes and text folders.  Every transform takes and returns a
DataFrame, so the same code serves batch backfills over a stored log and
Structured Streaming jobs over a live topic.
"""

__all__ = ["schemas", "session"]
