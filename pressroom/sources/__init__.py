"""Reading the raw catalog under declared schemas, and publishing snapshots."""

from pressroom.sources.catalog import Catalog, REQUIRED_COLUMNS, SCHEMAS, read_table, load_snapshot
from pressroom.sources.snapshot import publish_snapshot, latest_snapshot

__all__ = ["Catalog", "REQUIRED_COLUMNS", "SCHEMAS", "read_table", "load_snapshot", "publish_snapshot", "latest_snapshot"]
