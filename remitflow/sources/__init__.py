"""Readers for the service's inputs: dimension extracts as text lines and
broker deliveries, in batch or as a stream."""

from remitflow.sources.tables import (
    read_lines, read_message_stream, read_messages, read_table, table_path,
)

__all__ = ["read_lines", "read_message_stream", "read_messages", "read_table", "table_path"]
