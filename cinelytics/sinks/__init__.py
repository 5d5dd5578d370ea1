"""Writers of ingested tables and of report results."""

from cinelytics.sinks.batch import IndexTarget, publish, write_index, write_json, write_partitioned
from cinelytics.sinks.stream import StreamSinks, publish_stream, run_to_table

__all__ = [
    "IndexTarget",
    "StreamSinks",
    "publish",
    "publish_stream",
    "run_to_table",
    "write_index",
    "write_json",
    "write_partitioned",
]
