"""Shared test helpers. All names, keys and malformed payloads they generate are synthetic."""
