"""Structured Streaming jobs.

Each job takes a stream, its table paths, a checkpoint location and a trigger, and returns the
running query. Output is exactly-once across restarts from the same checkpoint.
"""
