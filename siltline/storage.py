"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Storage:
    """A directory on any Hadoop-compatible file system, accessed with the session's Hadoop configuration.

    All paths passed to its methods are relative to `root`.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(root)
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root: str = self._files.makeQualified(path).toString()

    def locate(self, path: str) -> str:
        """Resolve a relative path to a fully qualified one."""
        return f"{self.root}/{path}"

    def _path(self, path: str):
        return self._path_class(self.locate(path))

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._files.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return sorted(
            map(self._name, self._files.globStatus(self._path(pattern)) or [])
        )

    def last_matching(self, pattern: str) -> str | None:
        """Return the last path matching a glob pattern, or None, without fetching the others from the JVM."""
        statuses = self._files.globStatus(self._path(pattern))
        return self._name(statuses[len(statuses) - 1]) if statuses else None

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.root}/")

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under `path`."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Atomically create a small file. Fails if the path already exists."""
        parent, _, filename = path.rpartition("/")
        temp_path = f"{parent}/.{filename}.{uuid.uuid4().hex}".lstrip("/")
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            self.rename(temp_path, path)
        except OSError:
            self.remove(temp_path)
            raise

    def rename(self, src: str, dst: str) -> None:
        """Move a file or directory, failing if `dst` exists. The check and move are not atomic on object stores."""
        if self.exists(dst):
            raise FileExistsError(self.locate(dst))
        if not self._files.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {self.locate(src)} to {self.locate(dst)}")

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Callers must pass only paths they created in this run."""
        self._files.delete(self._path(path), True)
