"""Structured Streaming jobs: landed-file and broker ingest, the three detectors, ban registries and live counts."""
