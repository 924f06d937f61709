"""Helpers for inspecting a job's output files."""

from pathlib import Path


def get_data_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each data file under ``directory`` to its modification time in nanoseconds."""
    return {file: file.stat().st_mtime_ns for file in directory.rglob("part-*")}
