"""Readers for the source archive: Parquet exports, JDBC and legacy text."""

from nightwatch.sources.tables import append_jdbc, read_jdbc, read_source, read_sources
from nightwatch.sources.legacy_text import ingest_legacy_text

__all__ = ["append_jdbc", "read_jdbc", "read_source", "read_sources", "ingest_legacy_text"]
