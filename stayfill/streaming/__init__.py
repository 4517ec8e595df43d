"""Structured Streaming jobs.

Each module exposes ``start``, which takes a streaming DataFrame and returns the running query, and ``results``,
which reads the output written so far. Late data is never dropped, and restarting a job with the same
output directory neither loses nor duplicates rows.
"""
