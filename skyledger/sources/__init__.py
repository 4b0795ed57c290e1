"""Declared schemas, readers for raw and stored tables, header conforming and sinks."""
