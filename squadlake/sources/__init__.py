"""Data sources and sinks: the web API, landing zone, tables and catalog."""
