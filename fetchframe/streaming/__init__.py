"""Streams of requests and exchanges, persisted to tables that survive restarts.

Rows are counted exactly once, even if they are redelivered or arrive arbitrarily late. Streams keep
keyed state in RocksDB, so a late row costs a state lookup rather than a table read. The state grows
with the number of distinct ids unless the stream is given a watermark delay.
"""
