"""A versioned Parquet table in which each write publishes a new snapshot alongside the previous ones."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placecast.sources import folders

_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class SnapshotTable:
    """Versioned snapshots in one directory, supporting a single writer and multiple readers.

    A version is visible only once its commit marker is written, so a failed write leaves the previous
    version current. Old versions are never deleted, so the table can also serve as a log of batches.
    """

    spark: SparkSession
    folder: str

    def path(self, version: int) -> str:
        """Return the directory for ``version``."""
        return f"{self.folder}/v{version}"

    def versions(self, after: int = -1) -> list[int]:
        """Return the published versions greater than ``after``, newest first."""
        return [
            version
            for version in self._started()
            if version > after and self._is_published(version)
        ]

    def latest(self) -> int | None:
        """Return the latest published version, or ``None`` if there is none."""
        return next(filter(self._is_published, self._started()), None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at ``version``, defaulting to the latest."""
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return self.spark.read.parquet(self.path(version))

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Write and commit ``df`` as the next version.

        Streaming jobs pass their micro-batch ID as ``version``, so a retried batch overwrites its earlier output.
        """
        if version is None:
            version = max(self._started(), default=-1) + 1
        df.write.mode("overwrite").parquet(self.path(version))
        folders.touch(self.spark, f"{self.path(version)}/{_PUBLISHED_MARKER}")

    def _started(self) -> list[int]:
        names = folders.list_dir(self.spark, self.folder)
        return sorted(
            (int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)),
            reverse=True,
        )

    def _is_published(self, version: int) -> bool:
        return folders.exists(self.spark, f"{self.path(version)}/{_PUBLISHED_MARKER}")
