"""Structured Streaming: live tables and the jobs that keep them."""

from tally.streaming.live import (
    LiveTable,
    append_to_files,
    drain,
    newest_snapshot,
    publish_console,
    publish_memory,
    publish_snapshots,
    publish_top_k,
)

__all__ = [
    "LiveTable",
    "append_to_files",
    "drain",
    "newest_snapshot",
    "publish_console",
    "publish_memory",
    "publish_snapshots",
    "publish_top_k",
]
