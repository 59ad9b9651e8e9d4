"""Structured Streaming jobs: the ingestion pipeline and the monitors that consume the event stream."""
