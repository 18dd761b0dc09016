"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, in any form that `spark.read` accepts."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def files_and_bytes(self) -> tuple[int, int]:
        """Return this directory's recursive file count and total size in bytes."""
        if not self.exists():
            return 0, 0
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def has_matches(self) -> bool:
        """Return whether this path matches anything when treated as a glob pattern, as in Spark's readers."""
        return bool(self._file_system.globStatus(self._hadoop_path))

    def touch(self) -> None:
        """Create an empty marker file. It has no content, so it can never be partially written."""
        self._file_system.create(self._hadoop_path, True).close()

    def write_note(self, values: list) -> None:
        """Write a short list as JSON. An interrupted write leaves invalid JSON, which reads back as an empty list."""
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(json.dumps(values).encode())
        finally:
            stream.close()

    def read_note(self) -> list:
        if not self.exists():
            return []
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return []
        finally:
            stream.close()

    def write_state(self, state: dict) -> None:
        """Persist a small state dict in this directory.

        Writes alternate between two files, so an interruption leaves either the old or the new state intact.
        """
        version = self._latest_state()[0] + 1
        (self / str(version % 2)).write_note([version, state])

    def read_state(self) -> dict:
        return self._latest_state()[1]

    def _latest_state(self) -> list:
        return max((self / name).read_note() for name in "01") or [0, {}]


class ManagedFolder(Location):
    """A directory created by this process and therefore safe to delete. It is deleted on exit if not removed sooner."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
