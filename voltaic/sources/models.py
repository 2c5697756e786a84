"""A lasting store of numbered model bundles, one of which is published.

A store is a folder that outlives any Spark application. Each version is written to a folder
of its own and never changed afterwards; it counts once its metadata, written last, is
complete. Scoring jobs use the published version, which a small pointer file names, so a new
version takes over in one step and the one before stays loadable.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from voltaic.operators.health import HealthBundle
from voltaic.sources.sinks import current_version, publish_version

PREFIX = "version-"


class ModelStore:
    """Numbered bundles below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self) -> list[str]:
        root = self._path(self.root)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(root)) if self._fs.exists(root) else []

    def folder(self, version: int) -> str:
        return f"{self.root}/{PREFIX}{version:06d}"

    def versions(self) -> list[int]:
        """Numbers of the complete versions."""
        numbers = [int(name.removeprefix(PREFIX)) for name in self._names() if name.startswith(PREFIX)]
        return [n for n in numbers if self._fs.exists(self._path(f"{self.folder(n)}/metadata/_SUCCESS"))]

    def add(self, bundle: HealthBundle) -> int:
        """Save a bundle under the next free number; it isn't published yet."""
        taken = [int(name.removeprefix(PREFIX)) for name in self._names() if name.startswith(PREFIX)]
        version = max(taken, default=0) + 1
        while not self._fs.createNewFile(self._path(f"{self.folder(version)}/_RESERVED")):
            version += 1  # another job took the number in the meantime
        bundle.save(self.folder(version))
        return version

    def load(self, version: int) -> HealthBundle:
        return HealthBundle.load(self.spark, self.folder(version))

    def publish(self, version: int) -> None:
        """Make a complete version the one that scoring jobs use."""
        if version not in self.versions():
            raise LookupError(f"no complete version {version} in {self.root}")
        publish_version(self.spark, self.root, f"{PREFIX}{version:06d}")

    def published(self) -> int | None:
        """Number of the published version, None before the first."""
        if not any(name.startswith("_CURRENT.") for name in self._names()):
            return None
        return int(current_version(self.spark, self.root).rsplit(PREFIX, 1)[1])
