"""Structured Streaming jobs that incrementally update tables from live feeds.

Trades can arrive days late and must still be included, so watermarks cannot be used, and without them Spark's
state store would grow without bound. These jobs keep their state in time-partitioned tables instead, and each
micro-batch reads only the hours it affects. They use the same operators as the batch jobs.
"""
