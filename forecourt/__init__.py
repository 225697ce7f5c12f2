"""Spark reporting, load, data change and streaming jobs for a used-vehicle dealership chain."""

from forecourt.session import build_session
from forecourt.sources.snapshots import Target
from forecourt.sources.tables import Tables, open_tables

__all__ = ["Tables", "Target", "build_session", "open_tables"]
