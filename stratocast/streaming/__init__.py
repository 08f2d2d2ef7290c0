"""Structured Streaming jobs: incremental ingest, quarantine, rollups and serving."""
