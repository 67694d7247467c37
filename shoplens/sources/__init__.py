"""Sources and sinks: declared-schema table readers, topics, and keyed tables."""

from shoplens.sources.tables import (
    read_app_logs,
    read_log_lines,
    read_db_changes,
    read_search_requests,
    stream_app_logs,
    stream_db_changes,
    table_path,
)
from shoplens.sources.keyed import KeyedTable

__all__ = [
    "KeyedTable",
    "read_log_lines",
    "read_app_logs",
    "read_db_changes",
    "read_search_requests",
    "stream_app_logs",
    "stream_db_changes",
    "table_path",
]
