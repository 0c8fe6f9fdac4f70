"""Disk usage tracking for a local Spark session."""

import os
from pathlib import Path

from pyspark import SparkFiles

from earshot.runtime import get_shared_dir


def _file_sizes(directory: str | Path) -> dict[str, int]:
    sizes = {}
    for parent, _, names in os.walk(directory):
        for name in names:
            try:
                sizes[f"{parent}/{name}"] = os.path.getsize(f"{parent}/{name}")
            except FileNotFoundError:
                continue
    return sizes


class DiskUsageTracker:
    """Measure the bytes currently used by scratch and shuffle files created after the tracker was initialised."""

    def __init__(self, spark):
        self.scratch_folder = get_shared_dir(spark).removeprefix("file:")
        self.shuffle_folder = Path(SparkFiles.getRootDirectory()).parents[1]
        self.known = _file_sizes(self.scratch_folder) | _file_sizes(self.shuffle_folder)

    def scratch(self) -> int:
        return sum(
            size
            for path, size in _file_sizes(self.scratch_folder).items()
            if path not in self.known
        )

    def shuffles(self) -> int:
        files = _file_sizes(self.shuffle_folder).items()
        return sum(
            size
            for path, size in files
            if "/shuffle_" in path and path not in self.known
        )
