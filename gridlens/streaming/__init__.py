"""Structured Streaming jobs: chunk ingestion into the bronze store and continuously maintained hourly figures."""
