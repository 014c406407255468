"""Structured Streaming jobs over landing folders.

Every job is restartable from its checkpoint: the file source records which
files each micro-batch consumed, and each sink either uses Spark's
exactly-once file sink or writes a batch in a way that a replay of the same
batch id overwrites or skips, never duplicates.
"""
