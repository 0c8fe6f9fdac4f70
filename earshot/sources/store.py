"""Versioned table storage for job outputs."""

import logging
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from earshot.errors import InputError
from earshot.runtime import resolve_hadoop_path, new_scratch_path

log = logging.getLogger(__name__)


class Store:
    """Versioned tables under a root directory, written so that an interrupted job can safely resume.

    Each write goes to a new directory ``<name>/v<number>`` and is committed once Spark writes the ``_SUCCESS``
    marker. Readers use the latest committed version. Nothing is overwritten or deleted, so a table can be
    rebuilt from itself and a failed write never corrupts the last committed version.

    If ``root`` is omitted, the store uses a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            new_scratch_path(spark, "output") if root is None else str(root).rstrip("/")
        )

    def folder(self, name: str) -> "Store":
        return Store(self.spark, f"{self.root}/{name}")

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory."""
        fs, path = resolve_hadoop_path(self.spark, f"{self.root}/{name}")
        return (
            sorted(entry.getPath().getName() for entry in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def has(self, *names: str) -> bool:
        """Return whether all the named tables have a committed version."""
        return all(any(self._finished(name)) for name in names)

    def path(self, name: str) -> str:
        """Return the path of the latest committed version."""
        for path in self._finished(name):
            return path
        raise InputError(f"There is no finished table '{name}' in {self.root}.")

    def size(self, name: str) -> int:
        """Return the size in bytes of the latest committed version."""
        fs, path = resolve_hadoop_path(self.spark, self.path(name))
        return fs.getContentSummary(path).getLength()

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        format: str = "parquet",
        **options,
    ) -> DataFrame:
        """Read the latest committed version, including any appended rows."""
        paths = [self.path(name), *self._finished(self._additions(name))]
        return self.spark.read.load(paths, format, schema, **options)

    def write(
        self,
        name: str,
        table: DataFrame,
        format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options,
    ) -> str:
        """Write ``table`` as the next version of ``name`` and return its path."""
        next_version = (
            max((int(version[1:]) for version in self._versions(name)), default=0) + 1
        )
        path = f"{self.root}/{name}/v{next_version:05d}"
        table.write.save(
            path, format, partitionBy=list(partition_by) or None, **options
        )
        log.info("wrote %s", path)
        return path

    def save(
        self,
        name: str,
        table: DataFrame,
        format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options,
    ) -> DataFrame:
        """Write ``table`` and return a DataFrame backed by the written files."""
        path = self.write(name, table, format, partition_by, **options)
        stored_table = self.spark.read.load(path, format, table.schema, **options)
        return stored_table.select(*table.columns) if partition_by else stored_table

    def stage(self, name: str, build: Callable[[], DataFrame], **options) -> DataFrame:
        """Read the table ``name``, building and saving it first if it has no committed version."""
        return (
            self.read(name) if self.has(name) else self.save(name, build(), **options)
        )

    def append(
        self, name: str, rows: DataFrame, format: str = "parquet", **options
    ) -> None:
        """Append rows to the latest version without rewriting it.

        Each append gets its own directory, as Spark's append mode would also commit files left by an interrupted one.
        """
        self.write(self._additions(name), rows, format, **options)

    def report(self, name: str, **metrics: float | str | None) -> None:
        """Log metrics and write them as a single-row JSON table."""
        log.info("%s: %s", name, metrics)
        row = self.spark.range(1, numPartitions=1).select(
            *(lit(value).alias(key) for key, value in metrics.items())
        )
        self.write(name, row, "json")

    def figures(self, name: str) -> dict:
        """Read the metrics written by ``report``."""
        return self.read(name, format="json").first().asDict()

    def _versions(self, name: str) -> list[str]:
        return [
            child
            for child in self.children(name)
            if child[0] == "v" and child[1:].isdigit()
        ]

    def _finished(self, name: str) -> Iterator[str]:
        """Yield the paths of committed versions, latest first."""
        for version in reversed(self._versions(name)):
            version_dir = f"{self.root}/{name}/{version}"
            fs, marker = resolve_hadoop_path(self.spark, f"{version_dir}/_SUCCESS")
            if fs.exists(marker):
                yield version_dir

    def _additions(self, name: str) -> str:
        return f"{name}/{self.path(name).rpartition('/')[2]}-added"
