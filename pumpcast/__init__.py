"""Prepare, forecast and monitor daily pump prices for many series at once, on Spark."""

from pumpcast.config import CsvLayout, FeedLayout, MonitorSettings, Run, Settings
from pumpcast.sources.workspace import Workspace

__all__ = ["CsvLayout", "FeedLayout", "MonitorSettings", "Run", "Settings", "Workspace"]
