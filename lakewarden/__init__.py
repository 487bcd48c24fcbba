"""Security-log analytics on Spark: ingestion, validation, detection, aggregation and threat hunting."""

from lakewarden.session import build_session
from lakewarden.settings import Rules, Settings
from lakewarden.sources.lake import Lake

__all__ = ["Lake", "Rules", "Settings", "build_session"]
