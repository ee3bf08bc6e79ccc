"""Sources and sinks: the review feed and the keyed stage-table store."""

from reviewscope.sources.feed import FEED_ORDER, FEED_SCHEMA, read_review_csv, read_review_feed
from reviewscope.sources.tables import (
    STAGE_TABLES,
    TABLE_KEYS,
    TableMissing,
    TableStore,
    default_store,
    latest_per_key,
    table_schema,
)

__all__ = [
    "FEED_ORDER",
    "FEED_SCHEMA",
    "read_review_csv",
    "read_review_feed",
    "STAGE_TABLES",
    "TABLE_KEYS",
    "TableMissing",
    "TableStore",
    "default_store",
    "latest_per_key",
    "table_schema",
]
