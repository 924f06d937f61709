"""Batch jobs for ingestion, the Bronze, Silver and Gold layers, reporting and orchestration."""
