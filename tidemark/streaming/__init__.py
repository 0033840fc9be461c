"""Structured Streaming jobs over the product event stream, and incremental merges."""

from tidemark.streaming.events import (
    daily_event_counts,
    read_event_stream,
    start_daily_event_counts,
    start_event_ingest,
)
from tidemark.streaming.incremental import IncrementalEventTable

__all__ = [
    "daily_event_counts",
    "read_event_stream",
    "start_daily_event_counts",
    "start_event_ingest",
    "IncrementalEventTable",
]
