"""Maintain the current IP reputation list from the providers' change log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakewarden import schemas
from lakewarden.sources.compaction import upsert
from lakewarden.sources.lake import Lake, get_latest_records
from lakewarden.sources.tables import Table

# Withdrawn indicators are kept as tombstones, so a late-arriving older revision cannot reactivate them.
INDICATORS = Table(
    "silver",
    "threat_indicators",
    schemas.FEED_CHANGE,
    key=("indicator_id",),
    newest_by=("revision", "received_at"),
)


def apply_feed_changes(lake: Lake, changes: DataFrame) -> None:
    """Upsert the highest revision of each indicator. Idempotent and independent of batch order."""
    upsert(lake, INDICATORS, get_latest_records(INDICATORS, changes))


def read_active_indicators(lake: Lake) -> DataFrame:
    """Read the indicators that have not been withdrawn."""
    return lake.read(INDICATORS).where(~col("withdrawn")).drop("withdrawn")
