"""Ingestion health monitoring based on the call log and Silver load timestamps."""
