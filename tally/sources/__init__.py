"""Readers: parquet tables, text lines, CSV, JSON Lines, and their streaming forms."""
from tally.sources.streams import file_stream, json_line_stream, line_stream, socket_lines
from tally.sources.tables import read_table

__all__ = [
    "file_stream",
    "json_line_stream",
    "line_stream",
    "read_table",
    "socket_lines",
]
