"""Sources and sinks: declared schemas, raw-table readers, stored tables and the outbox."""

from feedscope.sources.logs import (
    check_schema, read_experiments, read_feed, read_messages, read_notifications, read_table,
    stream_path, table_path, timed,
)
from feedscope.sources.tables import (
    bounded_broadcast, ensure_table, overwrite_partitions, path_exists, written_partitions,
)

__all__ = [
    "check_schema", "read_experiments", "read_feed", "read_messages", "read_notifications",
    "read_table", "stream_path", "table_path", "timed",
    "bounded_broadcast", "ensure_table", "overwrite_partitions", "path_exists",
    "written_partitions",
]
