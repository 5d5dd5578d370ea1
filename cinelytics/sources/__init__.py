"""Readers of the raw inputs: stored tables, CSV files and the rating topic."""

from cinelytics.sources.events import read_event_stream, read_events, read_kafka_events
from cinelytics.sources.tables import (
    RawTables,
    read_catalog_csv,
    read_meta_csv,
    read_rating_log_csv,
    read_review_files,
    read_stored_catalog,
    read_stored_reviews,
)

__all__ = [
    "RawTables",
    "read_catalog_csv",
    "read_event_stream",
    "read_events",
    "read_kafka_events",
    "read_meta_csv",
    "read_rating_log_csv",
    "read_review_files",
    "read_stored_catalog",
    "read_stored_reviews",
]
