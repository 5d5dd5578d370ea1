"""Structured Streaming queries over rating messages.

The query functions take decoded events (a stream or a batch) and return a
DataFrame; the job functions in :mod:`cinelytics.streaming.jobs` run them on a
stream source with checkpoints and sinks.
"""
