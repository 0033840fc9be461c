"""Readers and writers: raw inputs, stored tables, views, CSV export and audited loads."""

from tidemark.sources.schemas import RAW_EVENTS, RAW_SUBSCRIPTIONS, RAW_USERS, RAW_SCHEMAS
from tidemark.sources.raw import RawTables, csv_ingest, read_raw, read_raw_tables
from tidemark.sources.sinks import (
    audited_append,
    create_if_absent,
    csv_export,
    old_versions,
    publish_table,
    publish_view,
    warehouse_root,
)

__all__ = [
    "RAW_EVENTS",
    "RAW_SUBSCRIPTIONS",
    "RAW_USERS",
    "RAW_SCHEMAS",
    "RawTables",
    "csv_ingest",
    "read_raw",
    "read_raw_tables",
    "audited_append",
    "create_if_absent",
    "csv_export",
    "old_versions",
    "publish_table",
    "publish_view",
    "warehouse_root",
]
