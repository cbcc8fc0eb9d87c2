"""Structured Streaming jobs for feeds that must accept arbitrarily late data.

Rows can arrive days late, so a watermark could not evict state without dropping corrections, and Spark's
state store would grow without bound. These jobs keep state in time-sorted tables instead. Each micro-batch
appends only its partial results, which are merged with earlier ones on read, and looks up stored rows only
near its own timestamps. It commits once, under its batch ID.
"""
