"""Structured Streaming jobs: validated ingest, running means, unit alerts, revision upserts."""

from airmon.streaming import hourly

__all__ = ["hourly"]
