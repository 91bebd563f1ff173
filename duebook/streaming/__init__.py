"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each ``start_...`` function takes streaming DataFrames and a store, and returns the running query.
Restarting a query on the same store neither loses nor duplicates data.

No job sets a watermark: a payment may arrive years after its due date and must still be counted.
"""
