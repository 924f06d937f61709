"""Incremental jobs that update a stored table using only new rows. All are idempotent."""
