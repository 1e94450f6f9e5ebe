"""Structured Streaming jobs over arriving arrival-record files."""

from starmart.streaming.jobs import (
    exact_file_glob, stream_arrivals_to_fact, stream_dedupe_records, stream_port_day_counts,
    stream_upsert_latest_records,
)

__all__ = ["exact_file_glob", "stream_arrivals_to_fact", "stream_dedupe_records",
           "stream_port_day_counts", "stream_upsert_latest_records"]
