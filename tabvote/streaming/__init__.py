"""Structured Streaming jobs that update tables incrementally.

Each ``*_job`` function connects a stream to tables under an output directory. Each ``stream_*`` function runs one of
these jobs over all available input in a data directory and returns the resulting table.
"""
