"""Non-destructive folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A local or remote folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which the catalog and readers resolve to the same location."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        if not self.exists():
            self._files.mkdirs(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching the glob ``pattern``."""
        return sorted(path.getName() for path in self._glob(pattern))

    def finished(self, pattern: str) -> list[str]:
        """Like :meth:`names`, but return only subfolders with a ``_SUCCESS`` marker."""
        return sorted(
            path.getParent().getName() for path in self._glob(f"{pattern}/_SUCCESS")
        )

    def size_of(self, name: str) -> int:
        """Return the total size in bytes under the relative path ``name``."""
        return self._files.getContentSummary(
            self._new_path(self._path, name)
        ).getLength()

    def modified(self, pattern: str) -> dict[str, int]:
        """Return the modification times of entries matching the glob ``pattern``, keyed by name."""
        statuses = self._files.globStatus(self._new_path(self._path, pattern))
        return {
            status.getPath().getName(): status.getModificationTime()
            for status in statuses or ()
        }

    def _glob(self, pattern: str) -> list:
        statuses = self._files.globStatus(self._new_path(self._path, pattern))
        return [status.getPath() for status in statuses or ()]
