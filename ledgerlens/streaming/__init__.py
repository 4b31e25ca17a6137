"""Streaming jobs that incrementally update tables in a table store.

Bank records can arrive weeks late and must still be processed, so no job uses a watermark.
Long-lived state is kept in bucketed tables instead of executor state. Each micro-batch reads only
the affected buckets and writes only the changed rows. Results do not depend on arrival order,
batch sizes or restarts.
"""
