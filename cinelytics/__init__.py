"""Movie-rating analytics on Spark.

Batch ingest and reports over a movie catalog, per-movie review files, a second
movie metadata table and a ratings log, plus Structured Streaming queries over
live rating messages. Every report is a ``DataFrame -> DataFrame`` function made
of built-in Spark expressions, so Catalyst can prune, push down and plan it.
"""

__version__ = "0.1.0"
