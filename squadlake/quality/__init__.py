"""Data quality: document profiling, data loss checks and audits of Silver rows."""
