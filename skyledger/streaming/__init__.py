"""Structured Streaming rollups and the stream-driven economics refresh."""
