"""Structured Streaming loads and alerts over event extract files."""

from nightwatch.streaming.events import (hourly_counts, read_event_stream, start_hourly_counts,
                                         start_orphan_alerts, start_raw_events_load)

__all__ = ["hourly_counts", "read_event_stream", "start_hourly_counts", "start_orphan_alerts",
           "start_raw_events_load"]
