"""Versioned outputs, replaced atomically by committing a new version alongside the old ones.

Each version is written to its own directory and becomes visible only once its commit marker
exists. An interrupted job therefore leaves the previous version current, and nothing is ever
deleted. Concurrent writers to the same output are not supported.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class VersionedFolder:
    """Numbered versions of one output, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._markers = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_published")
        self._files = self._markers.getFileSystem(spark._jsc.hadoopConfiguration())
        self._names = frozenset()

    def versions(self) -> dict[int, str]:
        """Return the directory of each committed version, in ascending version order."""
        markers = (
            self._files.listStatus(self._markers)
            if self._files.exists(self._markers)
            else []
        )
        # Cache the names: fetching each takes JVM calls, and a stream leaves thousands of markers.
        if len(markers) != len(self._names):
            self._names = frozenset(marker.getPath().getName() for marker in markers)
        sorted_versions = sorted(
            (int(name[1:].partition("-")[0]), name) for name in self._names
        )
        return {version: f"{self.path}/{name}" for version, name in sorted_versions}

    def latest_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(self.versions(), default=0)

    def current(self) -> str:
        """Return the directory of the latest version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return versions[max(versions)]

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new output path and commit it if the block exits without an exception."""
        version = self.latest_number() + 1 if version is None else version
        name = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        self._files.create(self._markers.suffix(f"/{name}"), False).close()
        self._names |= {name}


class PinnedFolder(VersionedFolder):
    """A versioned output that keeps its latest version at ``<path>/current`` for external readers.

    Publishing moves the previous version back to its original path, then moves the new one in.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fixed = f"{path}/current"

    def versions(self) -> dict[int, str]:
        pinned_path = self._pinned()
        entries = super().versions().items()
        return {
            version: self._fixed if path == pinned_path else path
            for version, path in entries
        }

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        pinned_path = self._pinned()
        with super().publish(version) as path:
            yield path
        if pinned_path:
            self._rename(self._fixed, pinned_path)
        self._rename(path, self._fixed)

    def _pinned(self) -> str | None:
        """Return the pinned version's original path: the latest version path that is missing."""
        if not self._exists(self._fixed):
            return None
        paths = reversed(super().versions().values())
        return next((path for path in paths if not self._exists(path)), None)

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._to_path(path))

    def _rename(self, src: str, dst: str) -> None:
        if self._exists(dst) or not self._files.rename(
            self._to_path(src), self._to_path(dst)
        ):
            raise OSError(f"could not rename {src} to {dst}")
